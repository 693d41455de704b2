"""Skew-safe exact deduplication using only DataFrame operations.

Texts are compared after collapsing each run of ASCII whitespace to one space; null text is treated
as empty. A text whose digest occurs once is unique, so its content is never shuffled. The rest are
aggregated on their full content in three stages: within each task, within salted digest groups, and
across salts. Even a text that makes up a third of all rows is therefore shuffled once per task and
reaches the final aggregation as at most ``salts`` rows, and hash collisions cannot merge distinct texts.
Results are joined back to the rows with a broadcast join if they fit, and a salted join otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from chatmood.llm.survivors import row_key, select_survivors
from chatmood.operators.joins import join_lookup, build_key_filter
from chatmood.scratch import materialize, release_materialized

NUM_SALTS = 64

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the normalized text's ``digest`` for each input row.

    The smallest ``doc_id`` in each duplicate group is kept, with null IDs ranked last. Identical rows
    each count toward ``group_size`` and get the same result. Other columns are ignored, long texts are
    not truncated, and empty input produces empty output.
    """
    assignments = _assign_duplicate_groups(docs, salts, digest)
    return assignments.select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep exactly one row per normalized text, even among identical rows, preserving all columns."""
    return select_survivors(
        docs,
        _assign_duplicate_groups(docs, salts, sha256).withColumn(
            "group", struct("digest", "variant")
        ),
    )


def _assign_duplicate_groups(docs: DataFrame, salts: int, digest: Digest) -> DataFrame:
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    digests = materialize(_normalize_and_hash(texts, digest).drop("content"))
    duplicate_digests = materialize(
        digests.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidate_keys = materialize(
        join_lookup(digests, duplicate_digests, "digest", "semi").select("row_key")
    )
    candidates = _normalize_and_hash(
        build_key_filter(candidate_keys, ["row_key"])(texts), digest
    )
    groups = materialize(_merge_salted_groups(candidates, salts))
    release_materialized(duplicate_digests)

    # Where there is no hash collision, the digest alone is a sufficient join key.
    assignments = join_lookup(
        digests, groups.where("content IS NULL").drop("content"), "digest", "left"
    )
    collisions = groups.where("content IS NOT NULL")
    if not collisions.isEmpty():
        matched_by_content = candidates.join(collisions, ["digest", "content"]).drop(
            "content"
        )
        assignments = assignments.join(
            collisions.select("digest"), "digest", "anti"
        ).unionByName(matched_by_content)

    keep_id = coalesce("keep_id", "row_key.doc_id")
    is_kept = keep_id.eqNullSafe(col("row_key.doc_id"))
    return assignments.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": is_kept,
        }
    )


def _normalize_and_hash(texts: DataFrame, digest: Digest) -> DataFrame:
    content = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return texts.select("row_key", content.alias("content")).withColumn(
        "digest", digest(col("content"))
    )


def _deduplicate_per_salt(candidates: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per content and salt, deduplicating map-side and merging per salt reduce-side.

    The salt is derived from the partition ID because a per-row salt would defeat map-side aggregation.
    """
    salted = candidates.withColumn("salt", spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    return salted.agg(
        F.min("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _merge_salted_groups(candidates: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct content. ``content`` is null unless its digest has a collision."""
    groups = (
        _deduplicate_per_salt(candidates, salts)
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    digest_window = Window.partitionBy("digest")
    variant = row_number().over(digest_window.orderBy("content"))
    content = when(count("*").over(digest_window) > 1, col("content"))
    return groups.withColumns({"variant": variant, "content": content})
