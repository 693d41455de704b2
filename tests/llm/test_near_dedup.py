"""SetSketches and near-duplicate groups, against exact similarities. The texts are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from chatmood.llm import near_dedup, queries, setsketch, sql
from chatmood.llm.words import Fingerprints
from chatmood.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_rows_equal, collect_sorted_rows, override_spark_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    create_documents_df,
    generate_random_words,
    split_words,
    add_conflicting_columns,
)


def build_sketches(*hash_sets, n_registers=200):
    return setsketch.compute_sketches(
        Fingerprints(np.concatenate(hash_sets), np.array(list(map(len, hash_sets)))),
        n_registers,
    )


def generate_random_hashes(seed, count):
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def apply_random_edits(words, rng, n_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited_words[position] = f"edit{rng.random()}"
    return edited_words


def brute_force_near_dedup(rows):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            clusters[a] is not clusters[b]
            and 100 * n_shared
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            > 0
        ):
            merged_cluster = clusters[a] | clusters[b]
            for member in merged_cluster:
                clusters[member] = merged_cluster
    for (doc_id, _), shingles, cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        keep_id = min({rows[member][0] for member in cluster} - {None}, default=None)
        yield doc_id, len(shingles), keep_id, doc_id == keep_id


def test_merged_sketches_equal_sketch_of_union():
    hashes = generate_random_hashes(1, 5000)
    first, second, singleton, union, empty = build_sketches(
        hashes[:3000], hashes[2000:-1], hashes[-1:], hashes, hashes[:0]
    )
    assert (setsketch.merge(setsketch.merge(first, second), singleton) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("only_first", "common", "only_second"),
    [(10, 80, 10), (0, 4, 1), (600, 300, 100), (0, 9, 0)],
)
def test_joint_estimate_is_unbiased_and_keeps_pairs_at_threshold(
    only_first, common, only_second
):
    hash_sets = [
        generate_random_hashes(seed, only_first + common + only_second)
        for seed in range(300)
    ]
    first = build_sketches(*(hashes[: only_first + common] for hashes in hash_sets))
    second = build_sketches(*(hashes[only_first:] for hashes in hash_sets))
    sizes = (
        np.full(len(hash_sets), common + n_exclusive)
        for n_exclusive in (only_first, only_second)
    )
    likelihood = setsketch.JointLikelihood(first, second, *sizes)
    true_jaccard = common / len(hash_sets[0])
    assert likelihood.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        likelihood.estimate().std()
        <= 1.15 * (true_jaccard * (1 - true_jaccard) / 200) ** 0.5 + 1e-9
    )
    assert likelihood.may_reach(0.8, 1e-7).tolist() == [true_jaccard >= 0.8] * len(
        hash_sets
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    long_text = generate_random_words(1, 60_000)
    threshold_words = generate_random_words(2, 104)
    edit_chain = [generate_random_words(3, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    # Variants of a high-degree hub document, some too dissimilar to match it but similar to their own variants.
    variants = [
        apply_random_edits(generate_random_words(4, 150), rng, rng.randint(0, 6))
        for _ in range(60)
    ]
    variants += [apply_random_edits(variant, rng, 1) for variant in variants[:30]] + [
        generate_random_words(4, 150)[:size] for size in (100, 121, 140)
    ]
    threshold_docs = [
        threshold_words,
        threshold_words[:84],
        generate_random_words(5, 104),
        generate_random_words(5, 104)[:83],
    ]
    long_docs = [
        long_text,
        apply_random_edits(long_text, rng, 500),
        long_text[:30_000] + generate_random_words(6, 30_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        *map(" ".join, edit_chain + variants + threshold_docs + long_docs),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, "a b"),
        (None, "no id"),
        (7, "same id, other text"),
        *[(900, "twice")] * 2,
    ]
    assert_rows_equal(
        near_dedup.find_near_duplicates(
            add_conflicting_columns(create_documents_df(spark, rows))
        ),
        brute_force_near_dedup(rows),
    )


def test_large_cluster_verifies_few_candidate_pairs_per_document(spark, monkeypatch):
    original_confirm = near_dedup._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = random.Random(5)
    base_words = generate_random_words(7, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(base_words, rng, doc_id % 7)))
        for doc_id in range(700)
    ] + [(0, " ".join(base_words))] * 2
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    with override_spark_conf(spark, {BROADCAST_LIMIT_SETTING: "1"}):
        deduped_df = near_dedup.drop_near_copies(docs)
        assert deduped_df.columns == docs.columns
        assert [row[0] for row in collect_sorted_rows(deduped_df)] == sorted(
            {row[2] for row in brute_force_near_dedup(rows)}
        )
    assert sum(pair_counts) < 5 * len(rows)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        medium_dir,
        "documents",
        sql.NEAR_DUPLICATES_SQL,
    )


def test_empty_input(spark):
    assert_rows_equal(
        near_dedup.find_near_duplicates(create_documents_df(spark, [])), []
    )
