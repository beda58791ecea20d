"""The corpus tokenizer rule and word-length measure.

A text cell may hold several file lines. It is first split into lines at every CR LF,
CR or LF, as a line-oriented file reader would. Each line then splits at every single
space character, keeping leading and interior empty pieces as the word "" and dropping
empty pieces at the end of the line (the rule of Java's ``String.split(" ")``). So an
empty line gives one word "" and a line of spaces gives none. Tabs, punctuation, case
and all other characters stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks of a text file: CR LF, lone CR, lone LF.
LINE_BREAK = "\r\n|\r|\n"


def text_lines(text: Column) -> Column:
    """Array of the lines of a text; a break at the very end gives one more empty
    line, and a null text gives null."""
    return F.split(text, LINE_BREAK, -1)


def line_words(line: Column) -> Column:
    """Array of the words of one line under the one-space rule."""
    trimmed = F.rtrim(line)  # trims the space character only, not tabs
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def text_words(text: Column) -> Column:
    """Array of all words of a text, line after line; null for a null text."""
    return F.flatten(F.transform(text_lines(text), line_words))


def utf16_length(word: Column) -> Column:
    """Length of a string in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / F.lit(2)).cast("int")


def utf16_order_key(word: Column) -> Column:
    """Binary key whose byte order is the UTF-16 code-unit order of the strings."""
    return F.encode(word, "UTF-16BE")
