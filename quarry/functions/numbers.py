"""Grammar of number tokens and the splitting rule of number files.

A number file splits at every run of white space (space, tab, CR, LF, form feed).
A token is valid when it is written in Java's floating-point literal syntax: an
optional sign, then NaN, Infinity, a decimal with optional point and exponent, or a
hexadecimal float with a binary exponent; decimals and hexadecimal floats may end in
a d/D/f/F type suffix. Valid tokens are then parsed by Spark's cast to DOUBLE, which
accepts exactly this syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates numbers: space, tab, CR, LF, form feed.
NUMBER_SEPARATOR = "[ \\t\\r\\n\\f]+"

# Java floating-point literal (Double.valueOf without surrounding white space).
NUMBER_PATTERN = (
    "[+-]?(NaN|Infinity"
    "|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    "|(0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
)

# \\z is the very end; $ would also match before a final line break.
ANCHORED_NUMBER = f"^({NUMBER_PATTERN})\\z"


def number_tokens(line: Column) -> Column:
    """Array of the tokens of a line; empty for blank lines, null for a null line."""
    stripped = F.regexp_replace(line, f"^{NUMBER_SEPARATOR}|{NUMBER_SEPARATOR}\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, NUMBER_SEPARATOR, -1)
    )


def is_number(token: Column) -> Column:
    """True when a token is a valid number literal."""
    return token.rlike(ANCHORED_NUMBER)


def parse_number(token: Column) -> Column:
    """The double value of a token, null when it is not a valid number (the cast is
    only evaluated on valid tokens, so it never raises)."""
    return F.when(is_number(token), token.cast("double"))
