"""Match message tokens against per-channel emote lists.

A message *contains* an emote if one of its tokens equals an entry in one of its own channel's
lists. Messages are exploded into tokens and joined on ``(channel, emote)``, which costs one
lookup per token regardless of list length. Message-level results regroup the tokens by
``LINE_KEY``, which must uniquely identify the message. When the message text is also needed and
the vocabulary's index is small enough to broadcast, matching runs map-side, without a shuffle.
Per-emote aggregates avoid shuffling messages even with a larger vocabulary:
a Bloom filter selects candidates during the scan, and only their aggregates are joined to the entries.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    sort_array,
    split,
    when,
)

from chatmood.functions.text import distinct_tokens
from chatmood.operators.joins import with_join_hint, fits_broadcast, build_key_filter
from chatmood.operators.list_filter import list_filter
from chatmood.operators.list_matcher import matcher_fits_broadcast, build_list_matcher
from chatmood.operators.parsing import LINE_KEY
from chatmood.scratch import HIGH_COMPRESSION_CODEC, materialize

# Tokens are never empty, so the empty string is a safe sentinel for "any message". Counting it with
# the real emotes gives channel totals without scanning and scoring the messages a second time.
ANY_MESSAGE = ""

_ENTRY_KEY = ["channel", "emote"]
_LONG_MESSAGE_BYTES = 500


class Vocabulary:
    """Per-channel emote vocabulary, built from the output of ``parsing.parse_emote_lists``."""

    def __init__(self, emote_lists: DataFrame):
        self.lists = emote_lists
        self._listings = emote_lists.select("channel", _explode_emotes())

    @cached_property
    def small(self) -> bool:
        """Whether the full vocabulary is small enough to broadcast."""
        return fits_broadcast(self._listings)

    @property
    def indexed(self) -> bool:
        """Whether ``matches`` runs map-side using a broadcast index."""
        return self._find_in_lists is not None

    @property
    def filtered(self) -> bool:
        """Whether the session allows broadcasting the Bloom filter used by ``candidates``."""
        return self._find_candidates is not None

    @cached_property
    def entries(self) -> DataFrame:
        """One row per ``channel`` and ``emote``, with the number of the channel's lists containing it (``n_lists``)."""
        return (
            self._listings.where("channel IS NOT NULL")
            .groupBy(*_ENTRY_KEY)
            .agg(count("*").alias("n_lists"))
        )

    @cached_property
    def known(self) -> DataFrame:
        """Distinct ``emote`` values across all lists, including lists with a null channel."""
        return self._listings.select("emote").distinct()

    def look_up(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to ``entries`` on ``channel`` and ``emote``."""
        return df.join(with_join_hint(self.entries, self.small), _ENTRY_KEY, how)

    def uses(self, messages: DataFrame, any_message: bool = False) -> DataFrame:
        """Return one row per message and matched ``emote``, optionally with an ``ANY_MESSAGE`` row per message."""
        return self._listed(
            self._weed_out(explode_tokens(messages, any_message)), any_message
        )

    def aggregate_uses(
        self,
        messages: DataFrame,
        aggregates: Sequence[Column],
        by: Sequence[str] = (),
        any_message: bool = False,
    ) -> DataFrame:
        """Aggregate ``uses`` by channel, emote and the columns in ``by``, preserving ``n_lists``.

        A small vocabulary is broadcast-joined to the tokens. A large one is joined after the
        tokens have been aggregated, so hot emotes cannot skew the join.
        """
        if self.small:
            return (
                self.uses(messages, any_message)
                .groupBy(*_ENTRY_KEY, "n_lists", *by)
                .agg(*aggregates)
            )
        token_stats = (
            self._weed_out(explode_tokens(messages, any_message))
            .groupBy(*_ENTRY_KEY, *by)
            .agg(*aggregates)
        )
        return self._listed(token_stats, any_message)

    def held(self, messages: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``LINE_KEY``, the columns in ``keep`` and the sorted ``emotes`` for each message with a match."""
        return (
            self.uses(messages)
            .groupBy(*LINE_KEY, *keep)
            .agg(sort_array(collect_list("emote")).alias("emotes"))
        )

    def distinct_texts(self, messages: DataFrame) -> DataFrame:
        """Deduplicate on ``channel`` and ``message`` and add the matched ``emotes``, which may be empty."""
        texts = messages.select("channel", "message").distinct()
        if self._find_in_lists:
            return texts.withColumn(
                "emotes",
                array_distinct(flatten(self._find_in_lists("channel", "message"))),
            )
        texts = materialize(
            texts.withColumn("text", monotonically_increasing_id()),
            HIGH_COMPRESSION_CODEC,
        )
        emotes_by_text = (
            self.uses(texts).groupBy("text").agg(collect_list("emote").alias("emotes"))
        )
        joined = texts.join(emotes_by_text.hint("merge"), "text", "left")
        return joined.select(
            "channel", "message", coalesce("emotes", array()).alias("emotes")
        )

    def matches(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and matching list of its channel, with the matches in ``emotes_in_msg``."""
        if self._find_in_lists:
            return messages.withColumn(
                "emotes_in_msg", explode(self._find_in_lists("channel", "message"))
            )
        return self._matches_by_join(messages)

    def candidates(self, messages: DataFrame) -> DataFrame:
        """Return one row per message that may contain an emote.

        The added ``candidates`` column holds the message's emotes and rare Bloom filter false positives.
        """
        return messages.withColumn(
            "candidates", explode(self._find_candidates("channel", "message"))
        )

    def aggregate_candidates(
        self, candidates: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Compute ``aggregate_uses`` from the output of ``candidates``. The join key is unique on both sides."""
        tokens = candidates.withColumn("emote", explode("candidates"))
        return (
            tokens.groupBy(*_ENTRY_KEY)
            .agg(*aggregates)
            .join(self.entries.hint("merge"), _ENTRY_KEY)
        )

    @cached_property
    def _find_candidates(self) -> Callable[[str, str], Column] | None:
        return list_filter(self._listings.dropna())

    @cached_property
    def _find_in_lists(self) -> Callable[[str, str], Column] | None:
        emotes = array_except("emotes", array(lit(""), lit(None))).alias("emotes")
        emote_lists = self.lists.where("channel IS NOT NULL").select("channel", emotes)
        return (
            build_list_matcher(emote_lists)
            if matcher_fits_broadcast(emote_lists)
            else None
        )

    def _matches_by_join(self, messages: DataFrame) -> DataFrame:
        """Compute ``matches`` with a shuffle join, which supports a vocabulary of any size.

        The text is shuffled with each of its tokens, so the cost is quadratic in message length. Long
        messages instead join on ``ANY_MESSAGE`` to fetch each full list and intersect it with their tokens.
        """
        sentinel = array(lit(ANY_MESSAGE))
        tokens = distinct_tokens("message")
        entries = (
            self.lists.where("channel IS NOT NULL")
            .withColumn(
                "list_no",
                row_number().over(Window.partitionBy("channel").orderBy("emotes")),
            )
            .withColumn("emote", explode(array_union("emotes", sentinel)))
            .select(
                *_ENTRY_KEY,
                "list_no",
                when(is_any_message(), col("emotes")).alias("whole_list")
            )
        )
        is_long = octet_length("message") > _LONG_MESSAGE_BYTES
        probe_df = messages.withColumn(
            "emote", explode(when(is_long, sentinel).otherwise(tokens))
        )
        matched_emotes = when(is_long, array_intersect("whole_list", tokens)).otherwise(
            array("emote")
        )
        return (
            self._weed_out(probe_df)
            .join(with_join_hint(entries, small=False), _ENTRY_KEY)
            .groupBy(*LINE_KEY, "list_no", *messages.drop(*LINE_KEY).columns)
            .agg(
                sort_array(flatten(collect_list(matched_emotes))).alias("emotes_in_msg")
            )
            .where(size("emotes_in_msg") > 0)
            .drop("list_no")
        )

    @cached_property
    def _weed_out(self) -> Callable[[DataFrame], DataFrame]:
        """Prefilter that drops nearly all non-emote tokens before a shuffle join. No-op for a small vocabulary."""
        if self.small:
            return lambda tokens: tokens
        return build_key_filter(self._listings, _ENTRY_KEY, also=is_any_message())

    def _listed(self, df: DataFrame, any_message: bool) -> DataFrame:
        if not any_message:
            return self.look_up(df)
        return self.look_up(df, "left").where(
            col("n_lists").isNotNull() | is_any_message()
        )


def explode_tokens(messages: DataFrame, any_message: bool = False) -> DataFrame:
    """Explode each message into one row per distinct token, stored as the candidate ``emote``."""
    with_sentinel = array_union(split("message", " "), array(lit(ANY_MESSAGE)))
    return messages.withColumn(
        "emote", explode(with_sentinel if any_message else distinct_tokens("message"))
    )


def is_any_message() -> Column:
    """Return a predicate that is true for ``ANY_MESSAGE`` sentinel rows."""
    return col("emote") == ANY_MESSAGE


def _explode_emotes() -> Column:
    return explode(array_except("emotes", array(lit("")))).alias("emote")
