"""Input configuration and shared derived tables for the predefined queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatmood.jobs.ingest import read_messages
from chatmood.models.linear import word_weight_classifier
from chatmood.models.scoring import Classifier, Scorer, as_scorer, ensure_sentiment
from chatmood.operators import emotes, parsing, profiles
from chatmood.operators.vocabulary import Vocabulary
from chatmood.scratch import HIGH_COMPRESSION_CODEC, materialize
from chatmood.sources.logs import LogFolder
from chatmood.sources.side_files import read_channel_metadata, read_emote_lists
from chatmood.sources.tables import read_table


class MissingInputError(ValueError):
    """Raised when a query's required input was not provided."""


@dataclass(frozen=True)
class Inputs:
    """Input configuration for a query. Each explicit input overrides the corresponding table in ``data_dir``.

    Messages in a ``message_table`` written by ``ingest_chat_logs`` are not parsed or scored again.
    Other text, such as emote names, is scored with ``scorer``, falling back to ``classifier``.
    """

    data_dir: str | None = None
    log_dir: str | None = None
    message_table: str | None = None
    metadata_path: str | None = None
    emote_lists_path: str | None = None
    classifier: Classifier | None = None
    scorer: Scorer | None = None
    escaped_names: bool = False
    multi_line: bool = True


# Either a directory of Parquet tables or an explicit input configuration.
Source = str | Inputs


class Dataset:
    """Lazy views over a source. A query reads only the views it uses.

    With ``store_scores``, scored messages are materialized on first use, for jobs with multiple outputs.
    """

    def __init__(self, spark: SparkSession, source: Source, store_scores: bool = False):
        self._spark = spark
        self._inputs = source if isinstance(source, Inputs) else Inputs(source)
        self._store_scores = store_scores and not self._inputs.message_table

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        spark, inputs = self._spark, self._inputs
        if name in ("chat_lines", "log_files") and inputs.log_dir:
            log_folder = LogFolder(
                spark, inputs.log_dir, escaped_names=inputs.escaped_names
            )
            return log_folder.lines() if name == "chat_lines" else log_folder.files()
        if name == "channel_metadata" and inputs.metadata_path:
            return read_channel_metadata(spark, inputs.metadata_path, inputs.multi_line)
        if name == "emote_lists" and inputs.emote_lists_path:
            return read_emote_lists(spark, inputs.emote_lists_path, inputs.multi_line)
        if not inputs.data_dir:
            raise MissingInputError(
                f"This query needs the table {name}, or an input that takes its place."
            )
        return read_table(spark, inputs.data_dir, name)

    @cached_property
    def messages(self) -> DataFrame:
        """Valid log lines, parsed and pseudonymized. Includes sentiment when read from ``message_table``."""
        if self._inputs.message_table:
            return read_messages(
                self._spark, self._inputs.message_table, with_line_key=True
            )
        return parsing.extract_messages(self.table("chat_lines"))

    @cached_property
    def classifier(self) -> Classifier:
        """The configured classifier, defaulting to the dataset's word-weight model."""
        if self._inputs.scorer and not self._inputs.classifier:
            raise MissingInputError(
                "This query needs a model that gives labels, not only a scorer."
            )
        return self._inputs.classifier or word_weight_classifier(
            self.table("model_weights")
        )

    @cached_property
    def scorer(self) -> Scorer:
        """The configured scorer, defaulting to the signed confidence of the lazily loaded ``classifier``."""
        return self._inputs.scorer or as_scorer(lambda text: self.classifier(text))

    @cached_property
    def scored(self) -> DataFrame:
        """``messages`` with sentiment scores."""
        scored = ensure_sentiment(self.messages, self.scorer)
        return (
            materialize(scored, HIGH_COMPRESSION_CODEC)
            if self._store_scores
            else scored
        )

    @cached_property
    def metadata(self) -> DataFrame:
        """Cleaned channel metadata with audience metrics."""
        return parsing.clean_metadata(self.table("channel_metadata"))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary built from the valid emote lists."""
        return Vocabulary(parsing.parse_emote_lists(self.table("emote_lists")))

    @cached_property
    def channels(self) -> DataFrame:
        """One profile per channel."""
        return profiles.channel_stats(self.scored)

    @cached_property
    def users(self) -> DataFrame:
        """One profile per user."""
        return profiles.user_stats(
            self.scored, stored=self._store_scores or bool(self._inputs.message_table)
        )

    @cached_property
    def emotes(self) -> DataFrame:
        """One profile per emote."""
        messages = self.scored if self._store_scores else self.messages
        return emotes.emote_sentiment(messages, self.vocabulary, self.scorer)
