"""String expressions for parsing log lines, messages and side file fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    concat_ws,
    from_json,
    lit,
    nullif,
    regexp_like,
    regexp_substr,
    split,
    substring_index,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# The quantifiers are possessive so that a list of thousands of entries needs no backtracking stack.
_QUOTED_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_STRING_LIST_PATTERN = rf"\A\s*+\[\s*+{_QUOTED_STRING_PATTERN}(?:\s*+,\s*+{_QUOTED_STRING_PATTERN})*+\s*+\]\s*+\z"


def remove_first_carriage_return(line: Column) -> Column:
    """Remove the first carriage return, wherever it occurs in the line."""
    return when(line.contains("\r"), concat_ws("", split(line, "\r", 2))).otherwise(
        line
    )


def first_word(message: Column | str) -> Column:
    """Return the text before the first space, or an empty string if the message starts with a space."""
    return substring_index(message, " ", 1)


def distinct_tokens(message: Column | str) -> Column:
    """Split on spaces and return the distinct non-empty tokens, preserving case and punctuation."""
    return array_except(split(message, " "), array(lit("")))


def channel_from_file_name(file_name: Column | str) -> Column:
    """Extract the channel from a log file name: everything before the first hyphen."""
    return substring_index(file_name, "-", 1)


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching how empty CSV fields are read."""
    return nullif(text, lit(""))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as ``NaN`` or ``1,200``."""
    value = trim(text).try_cast("double")
    return when(
        regexp_like(text, lit(_DECIMAL_PATTERN)) & (F.abs(value) < float("inf")), value
    )


def parse_string_list(literal: Column | str) -> Column:
    """Parse a non-empty JSON array of single- or double-quoted strings.

    Return null for anything else. The format is validated first because ``from_json`` alone coerces
    numbers to strings and ignores text after the closing bracket.
    """
    return from_json(regexp_substr(literal, lit(_STRING_LIST_PATTERN)), "array<string>")
