"""Column functions for text: tokens, tags and case mapping.

All are built-in Spark expressions, so they run inside whole-stage codegen.
``upper``/``lower`` use Java's full Unicode case mapping (``ß`` becomes ``SS``)
and lengths count Unicode code points, so an emoji counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space (Java regex with UNICODE_CHARACTER_CLASS).
WHITESPACE_RUNS = r"(?U)\s+"


def words(text: Column) -> Column:
    """Array of the non-empty tokens of ``text`` split on runs of white space."""
    return F.filter(F.split(text, WHITESPACE_RUNS, -1), lambda t: t != "")


def space_tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` split on every single space, empty ones kept."""
    return F.split(text, " ", -1)


def length_tag(text: Column, sep: str = "--") -> Column:
    """``text`` followed by ``sep`` and its length in code points."""
    return F.concat(text, F.lit(sep), F.char_length(text).cast("string"))


def one_line(text: Column) -> Column:
    """``text`` with line breaks and per cent signs written as ``%0A``, ``%0D`` and ``%25``."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("\r", "%0D")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def from_one_line(text: Column) -> Column:
    """The inverse of ``one_line``."""
    for plain, code in (("\n", "%0A"), ("\r", "%0D"), ("%", "%25")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def sequence_tag(text: Column, n: Column) -> Column:
    """``[TEXT][n]``: the upper-cased text and a running number."""
    return F.concat(F.lit("["), F.upper(text), F.lit("]["), n.cast("string"), F.lit("]"))
