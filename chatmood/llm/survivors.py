"""Apply deduplication results to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, xxhash64

from chatmood.operators.joins import with_join_hint
from chatmood.scratch import materialize


def row_key(docs: DataFrame) -> Column:
    """Return a composite key that distinguishes documents with duplicate ids. The struct makes joins null-safe."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def select_survivors(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return exactly one row of ``docs`` per duplicate group, given each row's ``row_key``, ``group`` and ``kept``.

    No text is shuffled as long as the ids of the dropped rows can be broadcast.
    """
    by_id = dedup_results.groupBy(col("row_key.doc_id").alias("id"))
    id_stats = by_id.agg(count("*").alias("n_rows"), bool_or("kept").alias("any_kept"))
    dropped_or_ambiguous = materialize(id_stats.where("n_rows > 1 OR NOT any_kept"))
    excluded_ids = with_join_hint(dropped_or_ambiguous.select("id"))
    unambiguous_docs = docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["id"]), "anti"
    )

    ambiguous_ids = dropped_or_ambiguous.where("any_kept")
    if ambiguous_ids.isEmpty():
        return unambiguous_docs
    tied_rows = dedup_results.where("kept").join(
        ambiguous_ids, col("row_key.doc_id").eqNullSafe(col("id")), "semi"
    )
    survivor_keys = with_join_hint(
        materialize(
            tied_rows.groupBy("group")
            .agg(F.min("row_key").alias("winner"))
            .select("winner")
        )
    )
    resolved_docs = docs.join(
        survivor_keys, row_key(docs) == survivor_keys["winner"], "semi"
    )
    return unambiguous_docs.union(resolved_docs.dropDuplicates(["doc_id", "text"]))
