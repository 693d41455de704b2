"""The toxicity classifier. All sentences, the abusive ones included, are made up for the tests."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from chatmood.llm import queries, toxicity
from chatmood.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    read_table_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic texts, often with a unique insult."""
    rng = random.Random(4)
    filler_words = generate_random_words(1, 40)

    def make_sentence(*words):
        return (
            " ".join(
                [*rng.sample(filler_words, 4), *words, *rng.sample(filler_words, 4)]
            )
            + "."
        )

    toxic_texts = [
        make_sentence("Deaf", "people,", rng.choice(["idiots", f"insult{i}"]))
        for i in range(60)
    ]
    toxic_texts += [make_sentence("idiots") for _ in range(30)]
    texts = [
        *toxic_texts,
        *(make_sentence(rng.choice(["blind", "tall"]), "people") for _ in range(300)),
        None,
    ]
    labels = [
        *((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))),
        (0, 1),
        (None, 1),
        (200, None),
    ]
    return add_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    ), add_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity(*biased)


def test_counterfactual_pairing_prevents_flagging_neutral_mentions(biased, model):
    texts = pa.array(
        [
            "Deaf people met for lunch.",
            "Blind people met for lunch.",
            "Deaf idiots!",
            "What IDIOTS.",
        ]
    )
    baseline_scores = toxicity.train_toxicity(
        *biased, replace(toxicity.TrainingConfig(), pairing=0.0)
    ).scores(texts)
    paired_scores = model.scores(texts)
    assert (baseline_scores >= 0.5).tolist() == [True, False, True, True]
    assert (paired_scores >= 0.5).tolist() == [False, False, True, True]
    assert abs(paired_scores[0] - paired_scores[1]) < 0.2 * abs(
        baseline_scores[0] - baseline_scores[1]
    )


def test_training_is_independent_of_partitioning(biased, model):
    retrained_model = toxicity.train_toxicity(*(df.repartition(5) for df in biased))
    assert (retrained_model.weights.tolist(), retrained_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_swaps_only_whole_word_identity_terms(spark):
    examples_df = create_df(
        spark, "text string", [("A man, a mango, a MAN. No one! Woman",), (None,)]
    )
    expected = [
        ("a man, a mango, a man", "a woman, a mango, a woman"),
        (" woman", " man"),
    ]
    assert_rows_equal(
        toxicity.counterfactual_pairs(examples_df, [("man", "woman")]), expected
    )


def test_drops_long_text_with_toxic_ending_and_keeps_edge_cases(spark, model):
    long_text = " ".join(generate_random_words(2, 200_000))
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), *[(None, "fine")] * 2]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (0, f"{long_text} “idiots”")])
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows],
    )
    assert_rows_equal(
        toxicity.score_toxicity(docs.where("text IS NULL"), model).select("score"),
        [(sigmoid(model.bias),)],
    )


def train_classifier(spark, toxic_texts, clean_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return toxicity.train_toxicity(
        create_documents_df(spark, enumerate([*toxic_texts, *clean_texts])),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def generate_short_texts(seeds, suffix=""):
    return [" ".join([*generate_random_words(seed, 8), suffix]) for seed in seeds]


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    words = generate_random_words(5, 3000)
    toxic_texts = generate_short_texts(range(10, 18), "nitwits")
    clean_texts = generate_short_texts(range(100, 400))
    near_duplicates = [
        " ".join([*words[: 20 * n], f"edit{n}", *words[20 * n :]]) for n in range(150)
    ]
    texts = pa.array(
        [
            "What nitwits.",
            "People met for lunch.",
            " ".join(words[:300]),
            near_duplicates[0],
        ]
    )
    baseline_scores, duplicated_scores = (
        train_classifier(spark, [*toxic_texts, *cluster], clean_texts).scores(texts)
        for cluster in (near_duplicates[:1], near_duplicates)
    )
    assert (duplicated_scores >= 0.5).tolist() == [True, False, False, True]
    assert duplicated_scores == pytest.approx(baseline_scores, abs=0.02)


def test_learns_rare_insult_despite_many_more_frequent_features(spark):
    shared_words = generate_random_words(5, 3000)
    long_toxic_texts = [
        " ".join([*shared_words, *generate_random_words(seed, 1500)])
        for seed in range(20, 40)
    ]
    classifier = train_classifier(
        spark,
        [*long_toxic_texts, *generate_short_texts(range(10, 18), "nitwits")],
        generate_short_texts(range(100, 400)),
    )
    assert (
        classifier.scores(pa.array(["What nitwits.", "People met for lunch."])) >= 0.5
    ).tolist() == [True, False]


def test_sampling_respects_max_examples(biased):
    assert toxicity.sample_examples(*biased, max_examples=25).count() == 25


def test_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    dense_features = rng.random((400, 6)) < 0.3
    labels = (
        rng.random(400) < sigmoid(dense_features @ [3, 2, 0, 0, -2, 1] - 2)
    ).astype(float)
    features = SparseRows(
        *np.nonzero(dense_features), np.ones(dense_features.sum()), dense_features.shape
    )
    pair_diffs = SparseRows(
        np.array([0, 0]), np.array([0, 2]), np.array([1.0, -1.0]), (1, 6)
    )
    weights, bias = fit_paired_logistic(
        features, labels, pair_diffs, np.array([5.0]), np.full(6, 0.5), 0.1
    )
    gradient = (
        dense_features.T @ (sigmoid(dense_features @ weights + bias) - labels)
        + 0.5
        + 0.1 * weights
    )
    gradient += 10 * (weights[0] - weights[2]) * np.array([1, 0, -1, 0, 0, 0])
    assert (
        weights[4] == 0
        and np.abs(gradient[weights > 0]).max() < 0.05
        and gradient.min() > -0.05
    )


def test_pairing_can_increase_weight_of_feature_without_positive_labels():
    features = SparseRows(np.arange(30), np.arange(30) // 10, np.ones(30), (30, 3))
    pair_diffs = SparseRows(
        np.array([0, 0]), np.array([1, 2]), np.array([1.0, -1.0]), (1, 3)
    )
    weights, _ = fit_paired_logistic(
        features,
        1.0 * (features.columns == 2),
        pair_diffs,
        np.array([50.0]),
        np.full(3, 0.5),
        0.1,
    )
    assert weights[0] == 0 < weights[1] < weights[2]


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    doc_ids = [doc_id for doc_id, in read_table_rows(data_dir, "documents", "doc_id")]
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in doc_ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in predictions
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_model = toxicity.train_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert empty_model.scores(pa.array(["idiots"]))[0] < 0.5
    assert_rows_equal(
        toxicity.score_toxicity(create_documents_df(spark, []), empty_model), []
    )
