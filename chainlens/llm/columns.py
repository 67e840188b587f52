"""Column expressions over texts that several operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(slow)


def space_words(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC), "")


def word_runs(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    return bind(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, size)]),
        ),
    )


def row_key(id_column: str, text_column: str) -> Column:
    """128-bit key of a row's id and text. What depends on the text alone can be
    joined on it, and the id spreads the copies of a text. The id's length comes
    first, so that no id runs into the text and a missing id is told apart."""
    name = F.col(id_column).cast("string")
    return F.unhex(F.md5(F.concat_ws("/", F.coalesce(F.length(name), F.lit(-1)).cast("string"), name, text_column))).alias("row_key")
