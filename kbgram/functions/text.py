"""Text parsing expressions that reproduce the corpus format's rules.

The corpus and stage files were produced by Java code, so a few Java string
rules matter: ``String.trim`` strips every character from U+0000 to U+0020,
and splitting on ``\\s+`` treats only space, TAB, LF, VT, FF and CR as white
space (a no-break space is part of a word).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim: U+0000 to U+0020 inclusive.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# One ASCII white-space character as Java's \s sees it: space, TAB, LF, VT, FF, CR.
ASCII_WS_CLASS = r"[ \t\n\x0B\f\r]"
# A word: a maximal run of characters that are not ASCII white space.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# Unicode White_Space characters (the property list of the Unicode standard).
UNICODE_WS_CHARS = (
    r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
UNICODE_WS_CLASS = "[" + UNICODE_WS_CHARS + "]"
UNICODE_TOKEN_PATTERN = "[^" + UNICODE_WS_CHARS + "]+"

# Left-to-right and right-to-left marks, removed from typed requests.
DIRECTION_MARKS_PATTERN = r"[\x{200E}\x{200F}]"

# Hebrew points and accents (cantillation marks and vowel points) that a
# pointed spelling adds to a plain word: U+0591-U+05BD, U+05BF, U+05C1,
# U+05C2, U+05C4, U+05C5, U+05C7, plus the two direction marks.
POINTS_AND_MARKS_PATTERN = (
    r"[\x{0591}-\x{05BD}\x{05BF}\x{05C1}\x{05C2}\x{05C4}\x{05C5}\x{05C7}"
    r"\x{200E}\x{200F}]"
)

# A signed integer in plain ASCII digits.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# A Java-syntax double: sign, digits with optional point, optional exponent,
# or the words NaN, Infinity and -Infinity.
JAVA_DOUBLE_PATTERN = (
    r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|NaN|Infinity|-Infinity)\z"
)
# A year field counted as valid: one to four ASCII digits.
YEAR_PATTERN = r"^[0-9]{1,4}\z"


def java_trim(col: Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends, like Java's trim()."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def words(col: Column) -> Column:
    """Split on runs of ASCII white space, ignoring empty pieces at the ends."""
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def unicode_tokens(col: Column) -> Column:
    """Split on runs of Unicode White_Space characters."""
    return F.regexp_extract_all(col, F.lit(UNICODE_TOKEN_PATTERN), 0)


def parse_int64(col: Column) -> Column:
    """The value of an optionally signed ASCII integer, null when malformed or
    outside the signed 64-bit range."""
    return F.when(col.rlike(SIGNED_INT_PATTERN), col.try_cast("bigint"))


def parse_java_double(col: Column) -> Column:
    """The value of a Java-syntax double (NaN and infinities included), null
    when the text is not one."""
    return F.when(col.rlike(JAVA_DOUBLE_PATTERN), col.try_cast("double"))


def valid_year(col: Column) -> Column:
    """The year as an int when the text is 1 to 4 ASCII digits, else null."""
    return F.when(col.rlike(YEAR_PATTERN), col.cast("int"))
