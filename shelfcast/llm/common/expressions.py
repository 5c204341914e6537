"""Text column expressions that run entirely in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# One or more digits, lowercase ASCII letters or non-ASCII characters.
NORMALIZED_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Return the number of words delimited by ASCII whitespace as a bigint, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def normalized_words(text: Column) -> Column:
    """Tokenize into lowercased words without ASCII punctuation. Null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(NORMALIZED_WORD_PATTERN), 0
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]
