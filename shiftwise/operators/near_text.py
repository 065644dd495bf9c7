"""Pairs of texts that one typing slip turns into each other.

A slip inserts, removes or replaces one character, or swaps two neighbours.
Texts one slip apart always share a form: the text itself or the text with one
character removed. So candidates come from an equality join on those forms,
and each is then compared exactly. Few distinct texts can share a form (it
plus one more character), so no form becomes a hot key. A text has as many forms
as characters, which the planner's size estimates leave out; so the forms are
always shuffled, never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, position: Column) -> Column:
    return F.concat(F.substr(text, F.lit(1), position - 1), F.substr(text, position + 1))


def _neighbours_swapped(a: Column, b: Column) -> Column:
    def swapped(i: Column) -> Column:
        return F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))

    return F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)


def one_slip_pairs(texts: DataFrame, column: str) -> DataFrame:
    """``<column>_a`` and ``<column>_b``, the first before the second by code
    points, for each pair of distinct texts of ``column`` one slip apart.
    Nulls form no pair."""
    text, a, b = F.col(column), F.col(f"{column}_a"), F.col(f"{column}_b")
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.xxhash64(_without(text, i)))
    forms = texts.where(text.isNotNull()).select(column).distinct().select(
        column, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))).alias("form"))
    pairs = forms.withColumnRenamed(column, f"{column}_a").hint("merge").join(forms.withColumnRenamed(column, f"{column}_b"), "form")
    slips = F.levenshtein(a, b)
    return pairs.where(a < b).drop("form").distinct().where(
        (slips == 1) | ((slips == 2) & (F.length(a) == F.length(b)) & _neighbours_swapped(a, b)))
