"""Toxicity scoring with a classifier trained using counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns that identity terms are toxic.
To reduce this bias, each labelled sentence containing an identity term is paired with copies that substitute
other terms, and training penalises the score difference within each pair.

The classifier is a sparse logistic regression on binary unigram and bigram features, so an abusive
passage carries the same weight in a long text as in a short one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    col,
    concat,
    explode,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    rint,
    split,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from chatmood.llm.batches import (
    with_computed_columns,
    list_array,
    map_slices,
    get_texts,
)
from chatmood.llm.columns import literal_table, pack_rows, unpack_rows
from chatmood.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from chatmood.llm.near_dedup import sample_group_sizes
from chatmood.llm.words import Fingerprints, hash_words
from chatmood.operators.joins import with_join_hint
from chatmood.operators.sampling import hash_sample
from chatmood.scratch import materialize, release_materialized

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "german",
        "french",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
)

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_SEPARATOR_PATTERN = f"[^{_WORD_CHARS}]+"
_EVIDENCE_Z_SCORE = 2.0
# Quantize sample weights to a power-of-two step so their floating-point sums are order-independent.
_WEIGHT_QUANTIZATION_STEPS = 2**32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses hash samples of at most ``max_examples`` labelled documents and ``max_pairs`` counterfactual
    pairs, and fits a weight for every feature associated with toxicity in the sample. Driver memory therefore
    scales with the sample's vocabulary, not the corpus. ``pairing`` weights the mean squared logit difference
    over the pairs against the mean log loss; ``lasso`` and ``ridge`` are relative to the total loss.
    A false negative costs as much as ``miss_cost`` false positives, which multiplies every text's odds by that factor.
    """

    max_examples: int = 20_000
    max_pairs: int = 100_000
    pairing: float = 1.0
    lasso: float = 0.5
    ridge: float = 0.15
    miss_cost: float = 6.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the fingerprints of features with nonzero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices = _lookup_feature_indices(texts, self.features)
        return sigmoid(
            self.bias
            + np.bincount(indices.owners, self.weights[indices.values], len(texts))
        )


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``text, toxic`` for at most ``max_examples`` labelled IDs, without shuffling the unsampled texts."""
    mean_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
    )
    sampled_labels = materialize(hash_sample(mean_labels, ["doc_id"], max_examples))
    return (
        docs.select("doc_id", "text")
        .join(with_join_hint(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on ``docs.text`` and ``labels.toxic`` (0 or 1), joined on ``doc_id``.

    Null IDs and labels are ignored, and a null text is treated as empty. Exact duplicates are merged and
    their labels averaged. A near-duplicate group also counts as one example: each member keeps its text and
    label, and gets an equal ``share`` of the sample weight. With no examples, every text scores below 0.5.
    """
    labelled = sample_examples(docs, labels, config.max_examples).fillna("", "text")
    deduped = labelled.groupBy("text").agg(avg("toxic").alias("toxic"))
    nodes = materialize(deduped.withColumn("node", monotonically_increasing_id()))
    # The text count can only exceed the number of sampled IDs if IDs are duplicated.
    exceeds_limit = nodes.count() > config.max_examples
    sample = (
        hash_sample(nodes, ["text"], config.max_examples) if exceeds_limit else nodes
    )
    with_group_sizes = sample.join(with_join_hint(sample_group_sizes(sample)), "node")
    examples = with_group_sizes.select(
        "text", "toxic", (1 / col("group_size")).alias("share")
    )

    features, evidence = _select_features(examples)
    matrix, targets, sample_weights = _design_matrix(examples, features)
    deltas, pair_fractions = _counterfactual_deltas(examples, features, config)
    release_materialized(nodes)
    pair_weights = config.pairing * sample_weights.sum() * pair_fractions
    lasso = config.lasso / evidence
    weights, bias = fit_paired_logistic(
        matrix, targets, deltas, pair_weights, lasso, config.ridge, sample_weights
    )
    # Cap the miss-cost adjustment so it cannot flag a text that has none of the model's features.
    bias = min(bias + math.log(config.miss_cost), max(bias, bias / 2))
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text. Runs in the scan stage, without a shuffle.

    A null or empty text gets the model's lowest score. Each input row yields one output row, including
    duplicates, and empty input yields empty output. Other columns pass through; an existing ``score`` is replaced.
    """
    return with_computed_columns(
        docs, lambda batch: {"score": model.scores(get_texts(batch))}, "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return unpack_rows(
        score_toxicity(pack_rows(docs), model).where(col("score") < threshold)
    )


def counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``text, swapped``: each sentence with an identity term, paired with a copy for each alternative term."""
    swaps = [
        (term, other)
        for terms in identity_terms
        for term in terms
        for other in terms
        if other != term
    ]
    alternatives = with_join_hint(
        literal_table(examples.sparkSession, "term string, other string", swaps)
    )
    sentences = examples.select(
        explode(split(lower("text"), r"[.!?\n]+")).alias("text")
    )
    matched_terms = F.filter(
        split("text", _WORD_SEPARATOR_PATTERN),
        lambda word: word.isin(sorted({term for term, _ in swaps})),
    )
    mentions = sentences.select(
        "text", explode(array_distinct(matched_terms)).alias("term")
    ).join(alternatives, "term")
    term_pattern = concat(
        lit(rf"(?<![{_WORD_CHARS}])"), "term", lit(rf"(?![{_WORD_CHARS}])")
    )
    return mentions.select(
        "text", regexp_replace("text", term_pattern, col("other")).alias("swapped")
    )


def _extract_features(texts: pa.StringArray) -> Fingerprints:
    """Return the unigram and bigram fingerprints of each text, including duplicates."""
    words = hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{_WORD_CHARS} ]+", " ")
    )
    return Fingerprints(
        np.column_stack([words.values, words.windows(2).values]).ravel(),
        2 * words.counts,
    )


def _lookup_feature_indices(
    texts: pa.StringArray, features: np.ndarray
) -> Fingerprints:
    """Return the distinct indices of the ``features`` present in each text."""
    ngrams = _extract_features(texts)
    indices = pc.index_in(ngrams.values, pa.array(features)).fill_null(-1).to_numpy()
    return Fingerprints(indices, ngrams.counts).where(indices >= 0).distinct()


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all features with positive evidence of being more common in toxic texts, and their evidence scores.

    The score is a lower confidence bound on the log odds ratio, so a feature needs both a large
    effect size and enough support to avoid a heavy L1 penalty.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        ngrams = _extract_features(get_texts(batch)).distinct()
        row_idx = ngrams.owners
        return {"feature": ngrams.values.view(np.int64)} | {
            name: batch[name].take(row_idx) for name in class_cols
        }

    def sum_class_weights(df: DataFrame, *key_cols: str) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(F.sum(name).alias(name) for name in class_cols)
        )

    class_cols = ("toxic", "clean")
    labels = (col("toxic"), 1 - col("toxic"))
    weights = (
        rint(label * col("share") * _WEIGHT_QUANTIZATION_STEPS)
        / _WEIGHT_QUANTIZATION_STEPS
        for label in labels
    )
    weighted = examples.select("text", *weights).toDF("text", *class_cols)
    n_toxic, n_clean = sum_class_weights(weighted).fillna(0).first()
    counts = sum_class_weights(
        map_slices(weighted, compute, "feature bigint, toxic double, clean double"),
        "feature",
    )
    cells = [
        cell + 0.5
        for cell in (
            counts.toxic,
            counts.clean,
            n_toxic - counts.toxic,
            n_clean - counts.clean,
        )
    ]
    log_odds_ratio = log(cells[0] * cells[3] / (cells[1] * cells[2]))
    evidence = log_odds_ratio - _EVIDENCE_Z_SCORE * sqrt(
        sum(1 / cell for cell in cells)
    )
    selected = counts.select("feature", evidence.alias("evidence")).where(
        "evidence > 0"
    )
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy().view(np.uint64), table["evidence"].to_numpy()


def _design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    def compute(batch: pa.RecordBatch) -> dict:
        indices = _lookup_feature_indices(get_texts(batch), features)
        return {"present": list_array(indices.values, indices.offsets)}

    rows = _collect_sorted(
        with_computed_columns(examples, compute, "present array<int>", drop=["text"])
    )
    return (
        SparseRows.of_ones(rows["present"], len(features)),
        rows["toxic"].to_numpy(),
        rows["share"].to_numpy(),
    )


def _counterfactual_deltas(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> tuple[SparseRows, np.ndarray]:
    """Return the distinct feature deltas caused by identity term swaps, and the fraction of pairs with each."""

    def compute(batch: pa.RecordBatch) -> dict:
        by_column = {
            name: _lookup_feature_indices(batch[name].cast(pa.string()), features)
            for name in ("text", "swapped")
        }
        return {
            name: list_array(indices.values, indices.offsets)
            for name, indices in by_column.items()
        }

    pairs = counterfactual_pairs(examples, config.identity_terms).withColumn(
        "draw", xxhash64("text", "swapped")
    )
    pair_features = with_computed_columns(
        pairs, compute, "text array<int>, swapped array<int>"
    )
    deltas = pair_features.select(
        "draw", array_except("swapped", "text"), array_except("text", "swapped")
    )
    sample = (
        deltas.toDF("draw", "gained", "lost").orderBy("draw").limit(config.max_pairs)
    )
    delta_counts = _collect_sorted(sample.groupBy("gained", "lost").count())
    added, removed = (
        SparseRows.of_ones(delta_counts[name], len(features))
        for name in ("gained", "lost")
    )
    counts = delta_counts["count"].to_numpy()
    return added - removed, counts / max(counts.sum(), 1)


def _collect_sorted(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample, sorted by content hash so that training is deterministic."""
    return (
        sample.withColumn("order", xxhash64(to_json(struct("*"))))
        .toArrow()
        .sort_by("order")
    )
