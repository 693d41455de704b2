"""Predefined corpus queries. Each takes a directory of Parquet tables and processes its entire input table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``pages`` (page_id, url). Tokenizer files are loaded from the directory specified by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from chatmood.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    near_dedup,
    packing,
    quality,
    toxicity,
    url_filter,
)
from chatmood.llm.columns import literal_table
from chatmood.llm.tokens import resolve_tokenizer_path
from chatmood.llm.url_filter import ALLOW, BLOCK

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PAD_ID = 0
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by Jaccard similarity of at least 80% on their four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents, near_dedup.SimilarityConfig(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Compute ``packed_pieces`` for any documents DataFrame. Token ids are reduced to a checksum before any shuffle."""
    pieces = packing.split_into_pieces(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_to_sequences(checksummed, SEQUENCE_TOKENS)


def training_sequences(documents: DataFrame) -> DataFrame:
    """Build the padded sequences described by ``packing_plan``: ``sequence_id, doc_ids, lengths, input_ids``."""
    pieces = packing.split_into_pieces(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return packing.assemble_sequences(
        packing.assign_to_sequences(pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS, PAD_ID
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("n_matches", size("matches").cast("bigint")).drop(
        "matches"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_tripped = bpe.BpeCodec(
        spark, resolve_tokenizer_path(WORD_TOKENIZER)
    ).round_trip(documents)
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    rules = literal_table(spark, "host string, path string, verdict string", URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization and identify the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate line count (detected per source) and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return quality.evaluate_quality(documents).drop("source", "clean_text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with one of four folds held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    profiles = language.train_language_profiles(documents.where(~is_held_out))
    predictions = language.identify_languages(
        documents.select("doc_id", "text"), profiles
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
