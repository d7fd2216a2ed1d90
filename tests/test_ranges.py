"""Range tables against plain loops, on made-up tables cut into many blocks."""

import random

import pytest

from rulelake.operators.ranges import audit_ranges, lookup_ranges, refuse_overlaps

TABLE = "id long, months int, lo int, hi int, rate double"


def _holds(row, number):
    return row[2] <= number and (row[3] is None or number < row[3])


@pytest.mark.parametrize("seed, rows", [(1, 60), (2, 400), (3, 1), (4, 0)])
def test_audit_equals_plain_loops(spark, seed, rows):
    rng = random.Random(seed)
    table = [(i, rng.choice([12, 12, 12, 24]), lo := rng.randrange(300 if rows < 100 else 3000),
              None if rng.random() < 0.01 else lo + rng.randrange(-1, 8), 0.1) for i in range(rows)]
    want = []
    for row in table:
        others = [o for o in table if o[1] == row[1] and o[0] != row[0] and (o[3] is None or o[3] > o[2])]
        empty = row[3] is not None and row[3] <= row[2]
        hits = [o for o in others if (o[3] is None or row[2] < o[3]) and (row[3] is None or o[2] < row[3])]
        later = [o[2] for o in others if row[3] is not None and o[2] > row[3]]
        gap = None if empty or row[3] is None or any(_holds(o, row[3]) for o in others) else min(later, default=None)
        want.append((row[0], empty, 0 if empty else len(hits), gap))
    got = audit_ranges(spark.createDataFrame(table, TABLE), "id", "months", "lo", "hi").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_lookup_equals_plain_loops(spark):
    rng = random.Random(5)
    table, at = [], 0
    for i in range(300):
        at += rng.choice([0, 0, 3])
        table.append((i, 12, at, at := at + rng.randrange(1, 6), float(i)))
    table += [(900, 24, 10, None, None), (901, 24, 5, 5, 7.0), (902, 36, 0, 10, 3.0)]
    asked = [(i, rng.choice([12, 12, 24, 36, 48, None]), rng.choice([None, 7, rng.randrange(1200)]), "x") for i in range(500)]
    got = lookup_ranges(spark.createDataFrame(asked, "n int, months int, amount int, rate_row string"),
                        spark.createDataFrame(table, TABLE), "months", "amount", "lo", "hi", ["id", "rate"])
    assert got.columns == ["n", "months", "amount", "rate_row", "id", "rate"]
    for n, months, amount, _, found, rate in got.collect():
        assert (n, months, amount) == asked[n][:3]
        hits = [r for r in table if amount is not None and r[1] == months and _holds(r, amount)]
        assert (found, rate) == ((hits[0][0], hits[0][4]) if hits else (None, None))
    assert got.count() == len(asked)


def test_overlapping_table_is_refused(spark):
    rows = [(1, 12, 0, 10, 0.1), (2, 12, 10, 20, 0.1), (3, 24, 5, 15, 0.1), (4, 12, 30, 30, 0.1), (5, 12, 30, None, 0.1)]
    refuse_overlaps(spark.createDataFrame(rows, TABLE), "months", "lo", "hi")
    for clash in ((6, 12, 19, 21, 0.1), (6, 12, 50, 60, 0.1), (6, 24, 5, 15, 0.1)):
        with pytest.raises(ValueError, match="overlap.*6|6.*overlap"):
            refuse_overlaps(spark.createDataFrame([*rows, clash], TABLE), "months", "lo", "hi")
