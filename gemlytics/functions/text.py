"""Tokenising text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = " "


def split_words(line: Column) -> Column:
    """Array of the pieces between single spaces.

    Empty pieces are kept ('a  b ' gives a, '', b, ''), as are case,
    punctuation, tabs and Unicode form.
    """
    return F.split(line, WORD_SEPARATOR, -1)


def explode_words(line: Column) -> Column:
    return F.explode(split_words(line))
