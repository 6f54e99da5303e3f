"""Column expressions for the words of a text, as ASCII white space divides them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def window_hashes(items: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` neighbouring words; none for fewer words."""
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(1), F.size(items) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(items, i, size))), F.array().cast("array<bigint>"))
