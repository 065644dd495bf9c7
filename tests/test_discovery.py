"""Discovered keys and foreign keys against trying everything."""

from __future__ import annotations

import random

import pytest

from shiftwise.operators import discovery as search
from shiftwise.plans import discovery
from tests.oracle import compare, duck


@pytest.mark.parametrize("name", ["contained_columns", "key_discovery"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    compare(getattr(discovery, name)(spark, data_dir), duck(data_dir), getattr(discovery, f"{name.upper()}_SQL"))


def test_keys_are_tried_on_all_rows(spark, monkeypatch):
    """Two columns repeat only far apart, so the first rows do not tell."""
    monkeypatch.setattr(search, "_FIRST_ROWS", 50)
    rows = [(i % 400, i // 2, None if i % 2 else i, random.Random(i).random()) for i in range(500)]
    records = spark.createDataFrame(rows, "a int, b int, c int, d double")
    assert search.minimal_keys(records, 1) == [("d",)]
    assert search.minimal_keys(records, 2) == [("d",), ("a", "b"), ("b", "c")]
    assert search.minimal_keys(records.limit(1), 2) == search.minimal_keys(records.limit(0), 2) == []


def test_few_sets_are_compared_in_full(spark, monkeypatch):
    """Sets with many repeats beyond the first rows drop out after a part of their values."""
    compared, plain = [], search._without_repeats
    monkeypatch.setattr(search, "_FIRST_ROWS", 50)
    monkeypatch.setattr(search, "_without_repeats", lambda rows, sets, parts=1: compared.append((rows, parts, sets)) or plain(rows, sets, parts))
    records = spark.createDataFrame([(i, i % 2000, -(i % 2000)) for i in range(4000)], "a int, b int, c int").coalesce(1)
    assert search.minimal_keys(records, 1) == [("a",)]
    assert [sets for rows, parts, sets in compared if rows is records and parts == 1] == [[("a",)]]


def test_parents_may_repeat_rows_but_not_values(spark):
    parent = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "x")], "id long, name string")
    child = spark.createDataFrame([("1", 0.5), ("2", 0.5), ("2", 1.5), ("02", 0.5), (None, 0.5)], "ref string, at double")
    found = search.contained_columns({"p": parent, "c": child}, 0.75).collect()
    assert [tuple(r) for r in found] == [("c", "ref", "p", "id", 4, 1)]
    lower = search.contained_columns({"p": parent, "c": child}, 0.0).collect()
    assert {tuple(r) for r in lower} == {("c", "ref", "p", "id", 4, 1), ("p", "name", "p", "id", 3, 3)}
