"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input data directory, and processes
the full output of the previous stage. Filters run first to reduce the input to deduplication and
tokenization. All stages except the last preserve their input columns, regardless of column names,
and every stage returns an empty DataFrame for empty input.

The stages share executors, so memory retained by one stage adds to the next stage's peak usage.
Stages that send text to Python workers therefore use ``with_small_arrow_batches`` and return a
DataFrame bound to the session it provides.

``run`` returns the packing plan. ``build``, also used when this file runs as a script, persists each
stage's documents and the final sequences, and can resume after an interruption.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chatmood.llm import exact_dedup, near_dedup, quality, queries, toxicity
from chatmood.llm.batches import with_small_arrow_batches
from chatmood.scratch import materialize, release_materialized
from chatmood.session import build_session, bind_to_session
from chatmood.sources import filesystem


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, empty, short, repetitive and boilerplate-heavy documents."""
    cleaned_df = quality.drop_low_quality(with_small_arrow_batches(docs))
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``sf_dir`` labels. Null text counts as empty."""
    docs = with_small_arrow_batches(docs)
    return toxicity.drop_toxic(
        docs,
        queries.toxicity_model(docs.sparkSession, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are not clustered."""
    return near_dedup.drop_near_copies(with_small_arrow_batches(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece. Null text counts as empty."""
    return queries.packing_plan(with_small_arrow_batches(docs))


def assemble_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the padded sequences planned by ``pack_sequences``, returning one row per sequence."""
    return queries.training_sequences(with_small_arrow_batches(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_df)
    return bind_to_session(spark, docs)


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Write each filter's output and the padded ``sequences`` under ``output_dir``, and return their paths by stage.

    Each stage attempt writes to a new directory; nothing is overwritten or deleted. Stages that already
    have a completion marker are skipped, so use a separate ``output_dir`` for each input dataset.
    """
    stages = [*STAGES[:-1], ("sequences", assemble_sequences)]
    docs = queries.read_table(spark, sf_dir, "documents")
    output_paths = {}
    for name, stage in stages:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        if markers := filesystem.glob(
            spark, f"{filesystem.glob_escape(stage_dir)}/*.finished"
        ):
            output_paths[name] = (
                f"{stage_dir}/{min(markers).rpartition('/')[2].removesuffix('.finished')}"
            )
        else:
            output_paths[name] = f"{stage_dir}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_paths[name])
            filesystem.create_file(spark, f"{output_paths[name]}.finished")
        docs = spark.read.parquet(filesystem.glob_escape(output_paths[name]))
    return output_paths


def main() -> None:
    """Run ``build`` from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, path in build(spark, args.data_dir, args.output_dir).items():
        print(
            name,
            spark.read.parquet(filesystem.glob_escape(path)).count(),
            path,
            sep="\t",
        )


if __name__ == "__main__":
    main()
