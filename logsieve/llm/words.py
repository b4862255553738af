"""Word expressions shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Everything here is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order, as an array; empty for NULL or a text without words."""
    spaced = F.trim(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE)))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))


def word_characters(text: Column) -> Column:
    """Code points that lie in words."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")).cast("long")


def word_count(text: Column) -> Column:
    """Number of words: positions where a word starts, counted without building the words."""
    marked = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.size(F.split(F.rtrim(F.concat(F.lit(" "), marked)), " +")).cast("long") - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]
