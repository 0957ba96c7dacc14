"""Versions of rows over repeated loads."""

import datetime as dt

import pytest

from costwatch.sources.history import History


def day(n):
    return dt.date(2026, 1, n)


LOADS = {1: {"A": 1, "B": 2, "C": None}, 5: {"A": 1, "B": 3, "C": None}, 9: {"A": 1, "C": 4}, 12: {"A": 1, "B": 3, "C": None}, 20: {"A": 1, "B": 3, "C": None}}


def test_versions_open_and_close_with_the_loads(spark, scratch):
    kept = History(spark, f"{scratch}/history", "id string, value int", ["id"])
    assert kept.versions().isEmpty()

    def load(n, rows):
        kept.apply(spark.createDataFrame(list(rows.items()), "id string, value int"), day(n))

    for n, rows in LOADS.items():
        load(n, {"Z": 9})  # a wrong load is replaced by the right one of its day
        load(n, rows)
    got = sorted((r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.value) for r in kept.versions().collect())
    assert got == [("A", 1, None, 1), ("B", 1, 5, 2), ("B", 5, 9, 3), ("B", 12, None, 3), ("C", 1, 9, None), ("C", 9, 12, 4), ("C", 12, None, None)]
    for n, rows in LOADS.items():
        assert {r.id: r.value for r in kept.on(day(n)).collect()} == rows
    with pytest.raises(ValueError):
        load(15, {})
    load(25, {})
    assert kept.on(day(25)).isEmpty() and {r.id for r in kept.on(day(24)).collect()} == {"A", "B", "C"}
