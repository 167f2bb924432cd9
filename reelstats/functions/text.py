"""Text column expressions: trimming, field splitting and token patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a Java-style trim strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Line prefixes that mark a header line of a ratings, movies or users file.
HEADER_PREFIXES = ("userId", "UserID", "movieId", "MovieID")

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# NaN and the infinities in the spellings number parsers accept, any case.
NON_FINITE_NUMBER = r"^[+-]?(?i)(nan|inf|infinity)\z"
# An optional sign and digits.
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"
# A word: a maximal run of characters other than space, tab, LF, CR and form feed.
WORD = r"[^ \t\n\r\f]+"
# White space for the fallback split of stage pairs: space, tab, LF, CR, FF, VT.
WHITE_SPACE_RUN = "[ \t\n\r\f\u000b]+"


def trim_control(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends of a string.

    Spaces are stripped first with the plain trim; the full set is only
    searched when a control character is left at an end, which is rare and
    several times slower. Comparing the end characters with ``!`` (U+0021)
    works on UTF-8 bytes: only U+0000 to U+0020 sort below it.
    """
    spaced = F.trim(col)
    edge = (F.substring(spaced, 1, 1) < F.lit("!")) | (F.substring(spaced, -1, 1) < F.lit("!"))
    return F.when(edge & (spaced != F.lit("")), F.btrim(spaced, F.lit(CONTROL_AND_SPACE))).otherwise(spaced)


def is_header(trimmed: Column, prefixes=HEADER_PREFIXES) -> Column:
    """True where a trimmed line starts with one of the header prefixes."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | trimmed.startswith(prefix)
    return cond


def split_all(trimmed: Column, sep: str = ",") -> Column:
    """Split at every separator, dropping trailing empty fields."""
    return F.split(F.rtrim(trimmed, F.lit(sep)), sep)


def field(parts: Column, index: int) -> Column:
    """The trimmed field at a 0-based position, or null past the end."""
    return trim_control(F.get(parts, index))


def words(text: Column) -> Column:
    """Array of the whitespace-separated words of a text column."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)
