"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

The ledger consists of a journal of signed entries and a totals table. Each batch of changes retracts
the existing entries for the affected documents, adds their new counts, and applies the net delta to
the totals. Other documents are not recounted. Commits periodically snapshot per-document balances,
so a batch reads the latest snapshot and subsequent entries instead of the full history.
"""

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from chatmood.operators.joins import build_key_filter
from chatmood.scratch import materialize, release_materialized
from chatmood.sources import filesystem

SNAPSHOT_INTERVAL = 32

_GROUP_KEY = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_ENTRY_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


class _Commit(NamedTuple):
    number: int
    attempt: str
    batch_id: str


def build_upserts(token_counts: DataFrame, tokenizer: str) -> DataFrame:
    """Build change rows that upsert each document's ``source``, ``lang`` and ``n_tokens`` for a tokenizer version."""
    changes = token_counts.select("doc_id", "source", "lang", "n_tokens")
    return changes.withColumns({"tokenizer": lit(tokenizer), "deleted": lit(False)})


def build_deletes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Build change rows that delete documents from a tokenizer version's totals. Only ``doc_id`` is read."""
    tombstones = docs.selectExpr(
        "doc_id",
        "string(NULL) AS source",
        "string(NULL) AS lang",
        "bigint(NULL) AS n_tokens",
    )
    return build_upserts(tombstones, tokenizer).withColumn("deleted", lit(True))


class TokenLedger:
    """A single-writer token count ledger stored in the directory ``path``.

    Each commit attempt writes to a new directory and becomes visible only when an empty marker file
    is created under ``commits``. Failed attempts have no effect, and data is never overwritten.
    Balances are snapshotted every ``balance_every`` commits; the interval can be changed at any time.
    """

    def __init__(
        self, spark: SparkSession, path: str, balance_every: int = SNAPSHOT_INTERVAL
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._balance_every = balance_every

    def batch_ids(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [commit.batch_id for commit in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens`` as of the latest commit, including null groups."""
        return self._read("totals", _TOTALS_SCHEMA, self._commits()[-1:])

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a union of ``build_upserts`` and ``build_deletes`` rows.

        Returns False immediately if ``batch_id`` is already committed. A batch's rows for a document and
        tokenizer replace all earlier ones. Duplicate rows are each counted, a null ID is a regular key,
        a null count is treated as 0, and an upsert takes precedence over a delete in the same batch.
        Empty batches and deletes of unknown documents leave the totals unchanged.
        """
        commits = self._commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        attempt = _Commit(len(commits), uuid.uuid4().hex, batch_id)
        changes = materialize(
            changes.select(
                col("doc_id").cast("bigint"), *_GROUP_KEY, "n_tokens", "deleted"
            )
        )
        snapshotted, recent = self._split_at_balances(commits)
        journal = self._read("balances", _ENTRY_SCHEMA, snapshotted[-1:]).union(
            self._read("entries", _ENTRY_SCHEMA, recent)
        )
        _compute_deltas(changes, journal if commits else None).write.parquet(
            self._folder("entries", attempt)
        )
        release_materialized(changes)

        deltas = self._read("entries", _ENTRY_SCHEMA, [attempt])
        totals = _net_totals(
            self._read("totals", _TOTALS_SCHEMA, commits[-1:]).unionByName(
                deltas.drop("doc_id")
            ),
            *_GROUP_KEY,
        )
        totals.write.parquet(self._folder("totals", attempt))
        if len(recent) + 1 >= self._balance_every:
            _net_totals(journal.union(deltas), "doc_id", *_GROUP_KEY).write.parquet(
                self._folder("balances", attempt)
            )
        if self._commits() != commits:
            raise RuntimeError(
                f"Another writer has changed the ledger {self._path}; commit {batch_id} again."
            )
        marker_name = f"{attempt.number}-{attempt.attempt}-{quote(batch_id, safe='')}"
        filesystem.create_file(self._spark, f"{self._path}/commits/{marker_name}")
        return True

    def writer(self, stream_name: str, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that commits each micro-batch exactly once, even if Spark replays it.

        The checkpoint is stored in the ledger directory, so restarting with the same name resumes the stream.
        """
        sink = changes.writeStream.foreachBatch(
            lambda batch, epoch_id: self.commit(f"{stream_name}/{epoch_id}", batch)
        )
        return sink.option(
            "checkpointLocation", f"{self._path}/streams/{quote(stream_name, safe='')}"
        )

    def _split_at_balances(
        self, commits: list[_Commit]
    ) -> tuple[list[_Commit], list[_Commit]]:
        """Split commits into those up to and including the latest balance snapshot, and those after it."""
        snapshot_ids = set(self._names("balances/*"))
        split_idx = max(
            (
                i
                for i, commit in enumerate(commits, 1)
                if commit.attempt in snapshot_ids
            ),
            default=0,
        )
        return commits[:split_idx], commits[split_idx:]

    def _names(self, pattern: str) -> list[str]:
        paths = filesystem.glob(
            self._spark, f"{filesystem.glob_escape(self._path)}/{pattern}"
        )
        return [path.rpartition("/")[2] for path in paths]

    def _commits(self) -> list[_Commit]:
        fields = (name.split("-", 2) for name in self._names("commits/[0-9]*"))
        return sorted(
            _Commit(int(number), attempt, unquote(batch_id))
            for number, attempt, batch_id in fields
        )

    def _folder(self, table: str, commit: _Commit) -> str:
        return f"{self._path}/{table}/{commit.attempt}"

    def _read(self, table: str, schema: str, commits: list[_Commit]) -> DataFrame:
        paths = (
            filesystem.glob_escape(self._folder(table, commit)) for commit in commits
        )
        return self._spark.read.schema(schema).parquet(*paths)


def _compute_deltas(changes: DataFrame, journal: DataFrame | None) -> DataFrame:
    """Compute the signed entries that move the documents in ``changes`` from their ``journal`` state to the new one."""
    upserts = changes.where("deleted IS NOT TRUE")
    deltas = upserts.select(
        "doc_id",
        *_GROUP_KEY,
        lit(1).alias("n_docs"),
        zeroifnull("n_tokens").alias("n_tokens"),
    )
    if journal is not None:
        key = struct("doc_id", "tokenizer").alias("key")
        changed_keys = changes.select(key)
        existing = build_key_filter(changed_keys, ["key"])(
            journal.select("*", key)
        ).join(changed_keys.distinct(), "key", "semi")
        deltas = deltas.union(
            existing.select("doc_id", *_GROUP_KEY, -col("n_docs"), -col("n_tokens"))
        )
    return _net_totals(deltas, "doc_id", *_GROUP_KEY)


def _net_totals(entries: DataFrame, *key_cols: str) -> DataFrame:
    """Sum entries by key, dropping groups whose counts both net to zero."""
    sums = entries.groupBy(*key_cols).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")
