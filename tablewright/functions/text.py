"""Expressions for number and timestamp parsing, category normalization, text matching and date differences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, column
from tablewright.functions.numeric import finite

# Matches a string that is exactly one decimal number. A plain cast would also accept '1d', 'NaN' and '0x1p3'.
DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Matches a candidate numeric token in free text.
NUMBER_TOKEN = r"[-0-9.]+"
# Java lookbehind counts code points only if the pattern contains a non-BMP character, hence the letter U+10000.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"

MICROSECONDS_PER_DAY = 86_400e6

# Post timestamps look like 'Tue Mar 06 09:05:01 +0200 2018'. Spark cannot parse weekdays, so the
# regex validates the full string and the datetime format parses the part after the weekday.
POST_TIME_SHAPE = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"[A-Z][a-z]{2} [0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4} [0-9]{4}\z"
)
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_number(text: ColumnOrName) -> Column:
    """Parse the text as a finite decimal number, ignoring surrounding spaces. Returns null if invalid."""
    return finite(F.regexp_substr(column(text).cast("string"), F.lit(DECIMAL_NUMBER)))


def extract_number(text: ColumnOrName, index: int = 0) -> Column:
    """Parse the numeric token at ``index``, where a token is a sequence of digits, '-' and '.'.

    The index is zero-based, and negative values count from the end. Invalid tokens such as '10-20'
    still occupy an index and return null, as does an out-of-range index.
    """
    text = column(text).cast("string")
    if index == 0:
        return parse_number(F.regexp_extract(text, NUMBER_TOKEN, 0))
    tokens = F.regexp_extract_all(text, F.lit(NUMBER_TOKEN), 0)
    return parse_number(
        F.try_element_at(tokens, F.lit(index + 1 if index > 0 else index))
    )


def normalize_category(text: ColumnOrName) -> Column:
    """Lowercase the text and replace each space with an underscore, without trimming or collapsing spaces."""
    return F.replace(F.lower(column(text).cast("string")), F.lit(" "), F.lit("_"))


@dataclass(frozen=True)
class TextPattern:
    """A search pattern: a Java regular expression, or a plain substring if ``literal`` is set.

    ``\\w``, ``\\d`` and ``\\b`` are Unicode-aware. ``flags`` accepts additional inline flags, such as 's' or 'm'.
    """

    text: str
    name: str | None = None
    ignore_case: bool = False
    literal: bool = False
    flags: str = ""

    @property
    def count_name(self) -> str:
        """The name of the count column for this pattern."""
        return self.name or f"{self.text}_count"

    def found_in(self, text: ColumnOrName) -> Column:
        """Check whether the pattern matches anywhere in the text. Returns null for null input."""
        text = column(text)
        if self.literal or (not self.flags and re.fullmatch(r"[\w ]*", self.text)):
            if self.ignore_case:
                return F.contains(F.lower(text), F.lower(F.lit(self.text)))
            return F.contains(text, F.lit(self.text))
        return text.rlike(
            f"(?Ud{'i' if self.ignore_case else ''}{self.flags}){self.text}"
        )


def contains_all_words(text: ColumnOrName, phrase: str) -> Column:
    """Check whether the text contains every word of the phrase as a whole word, ignoring order and case.

    Words are sequences of Unicode letters, digits and underscores, so 'solar' matches '#Solar' but not
    'solarium'.
    """
    words = re.findall(r"\w+", phrase)
    if not words:
        raise ValueError(f"The phrase {phrase!r} holds no word")
    # Put the word first in each pattern so the expensive boundary checks run only where it matches.
    patterns = [
        f"(?ius){word}(?!{WORD_CHARACTER})(?<!{WORD_CHARACTER}.{{{len(word)}}})"
        for word in words
    ]
    return reduce(and_, [column(text).rlike(pattern) for pattern in patterns])


def days_before(timestamp: ColumnOrName, as_of: datetime) -> Column:
    """Return fractional days from a date or timestamp to ``as_of``: positive if earlier, negative if later."""
    elapsed = F.lit(as_of.isoformat()).cast("timestamp_ntz") - column(timestamp).cast(
        "timestamp_ntz"
    )
    microseconds = (elapsed.cast("decimal(18, 6)") * 1_000_000).cast("long")
    return microseconds / MICROSECONDS_PER_DAY


def parse_post_instant(text: ColumnOrName) -> Column:
    """Parse a post's time as a ``timestamp``, or null if invalid. The weekday is not checked against the date."""
    without_weekday = F.when(
        column(text).rlike(POST_TIME_SHAPE), F.substring(column(text), 5, 26)
    )
    return F.try_to_timestamp(without_weekday, F.lit(POST_TIME_FORMAT))


def parse_post_time(text: ColumnOrName) -> Column:
    """Return the result of :func:`parse_post_instant` as a ``timestamp_ntz`` in UTC."""
    epoch_seconds = F.unix_seconds(parse_post_instant(text))
    return F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
