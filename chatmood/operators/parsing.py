"""Parse raw log lines, audience metrics and emote lists into typed rows.

The log line format is ``[DATE TIME] #CHANNEL USER: MESSAGE``. Usernames are hashed in the same step
that extracts them, so no plaintext name reaches a shuffle file or an output.
"""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    lower,
    octet_length,
    replace,
    size,
    split,
    substring_index,
)

from chatmood.functions import text
from chatmood.functions.hashing import pseudonymize

# The space-separated fields before the message, each mapped to the marker character to remove from it.
FIELD_MARKERS = {"log_date": "[", "log_time": "]", "channel": "#", "user": ":"}

LINE_KEY = ("file_name", "line_no")
MESSAGE_FIELDS = ("log_date", "log_time", "channel", "user_hash", "message")
MESSAGE_SCHEMA = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
AUDIENCE_MEASURES = (
    "watchtime",
    "stream_minutes",
    "peak_viewers",
    "average_viewers",
    "followers",
)
AUDIENCE_LABELS = ("mature", "lang")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineCounts:
    """Counts of the valid, invalid and blank lines read by a job."""

    messages: int = 0
    invalid: int = 0
    blank: int = 0

    def __add__(self, other: "LineCounts") -> "LineCounts":
        return LineCounts(
            self.messages + other.messages,
            self.invalid + other.invalid,
            self.blank + other.blank,
        )

    @staticmethod
    def metrics() -> list[Column]:
        """Return the counts as aggregate expressions over ``raw_line``, for use with ``DataFrame.observe``."""
        return [
            count_if(is_message()).alias("messages"),
            count_if(~is_message() & ~is_blank()).alias("invalid"),
            count_if(is_blank()).alias("blank"),
        ]

    def report(self) -> "LineCounts":
        """Log the counts, as a warning if any line was invalid, and return them."""
        level = logging.WARNING if self.invalid else logging.INFO
        log.log(
            level,
            "Read %d messages; dropped %d invalid and %d blank lines.",
            *astuple(self),
        )
        return self


class LineCounter:
    """Collects ``LineCounts`` during the first action on ``lines``, without an extra scan."""

    def __init__(self, lines: DataFrame):
        self._observation = Observation()
        self.lines = lines.observe(self._observation, *LineCounts.metrics())

    def report(self) -> LineCounts:
        """Log and return the counts. Call this after the action has run."""
        return LineCounts(**self._observation.get).report()


def is_blank() -> Column:
    """Check whether ``raw_line`` is empty after removing its first carriage return."""
    return col("raw_line").isin("", "\r")


def is_message() -> Column:
    """Check whether ``raw_line`` has all its fields. This avoids a split, so it is cheap to filter on."""
    header = substring_index("raw_line", " ", len(FIELD_MARKERS))
    return octet_length(header) < octet_length("raw_line")


def split_fields(lines: DataFrame, missing: str | None = None) -> DataFrame:
    """Replace ``raw_line`` with ``MESSAGE_FIELDS``, filling absent fields with ``missing``.

    Each space is a delimiter, nothing is trimmed, and the message is the rest of the line, unchanged.
    """
    parts = split(
        text.remove_first_carriage_return(col("raw_line")), " ", len(FIELD_MARKERS) + 1
    )

    def get_field(position: int) -> Column:
        return coalesce(get("pieces", position), lit(missing))

    fields = {
        name: replace(get_field(position), lit(marker))
        for position, (name, marker) in enumerate(FIELD_MARKERS.items())
    }
    fields["user_hash"] = coalesce(pseudonymize(fields.pop("user")), lit(missing))
    fields["message"] = get_field(len(FIELD_MARKERS))
    return (
        lines.withColumn("pieces", parts).withColumns(fields).drop("raw_line", "pieces")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split non-blank lines into fields, setting ``is_valid`` to false for lines with too few fields."""
    return split_fields(lines.where(~is_blank())).withColumn(
        "is_valid", col("message").isNotNull()
    )


def extract_messages(lines: DataFrame) -> DataFrame:
    """Return the valid lines, split into fields. Other columns, such as ``LINE_KEY``, are preserved.

    No field can be missing here. Making the fields non-nullable stops downstream joins from pushing
    null checks down to the scan, where each would parse the line again.
    """
    return split_fields(lines.where(is_message()), missing="")


def keep_first_word(messages: DataFrame) -> DataFrame:
    """Truncate each message to its first word, for a cheaper variant of the analysis."""
    return messages.withColumn("message", text.first_word("message"))


def clean_metadata(raw_df: DataFrame) -> DataFrame:
    """Lowercase ``channel`` to match the logs and parse the audience metrics as numbers.

    No rows are dropped or deduplicated, and unknown columns pass through.
    """
    cleaned_cols = {
        "channel": lower(text.empty_as_null("channel")),
        **{
            name: text.parse_number(name)
            for name in AUDIENCE_MEASURES
            if name in raw_df.columns
        },
        **{
            name: text.empty_as_null(name)
            for name in AUDIENCE_LABELS
            if name in raw_df.columns
        },
    }
    return raw_df.withColumns(cleaned_cols)


def parse_emote_lists(raw_df: DataFrame) -> DataFrame:
    """Return ``channel, emotes, emote_count`` for each row whose ``emotelist`` parses to a non-empty list."""
    # Exploding an array of zero or one lists drops invalid rows; a filter would parse the column twice.
    parsed = array_compact(array(text.parse_string_list("emotelist")))
    emote_lists = raw_df.select(
        text.empty_as_null("channel").alias("channel"), explode(parsed).alias("emotes")
    )
    return emote_lists.withColumn("emote_count", size("emotes"))
