from math import floor, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.hard_negatives import Heaps, mine_hard_negatives, strassen

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, tile int"


def plain_version(rows, is_anchor):
    """Every pair scored in plain Python integers."""
    rows = sorted({(i, tuple(floor(256 * x) for x in v), c) for i, v, c in rows if v is not None and c is not None and all(x is not None and isfinite(x) for x in v)})
    found = []
    for i, vector, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), j, c) for j, other, c in rows if j != i)
        for minus_p, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(j, -s) for s, j, c in scored if c != label and 80 * -minus_p <= 100 * -s <= 100 * -minus_p]
            found += [(i, p, rank, j, -minus_p, s) for rank, (j, s) in enumerate(fits[:5], 1)]
    return sorted(found)


def mined(spark, rows, every=4):
    table = spark.createDataFrame([(*r, "extra", 0) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("tile_rows", [8192, 20])
def test_equals_scoring_every_pair(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    values = np.random.default_rng(1).integers(-3, 4, (90, 5)) / 8  # coarse values, so that many scores tie
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(values)]
    rows += [(100 + i, [0.25] * 5, i % 2) for i in range(12)]  # equal vectors
    rows += [(200, None, 1), (204, [0.5, None, 0.0, 0.0, 0.0], 1), (208, [nan] * 5, 1), (212, [float("inf")] * 5, 0), (216, [1.0] * 5, None)]
    rows += [(220, [0.5, 0.5], 1), (224, [], 2), (228, [1.0] * 5, 77), *rows[:8]]  # short vectors, a lone label, repeated rows
    expected = plain_version(rows, lambda i: i % 4 == 0)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_no_rows_no_anchors_and_no_positives(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 0), (2, [1.0], 0)]) == []
    assert mined(spark, [(0, [1.0], 0), (2, [1.0], 1)]) == []


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for rows, inner, columns in ((1, 1, 1), (33, 65, 70), (130, 64, 97), (200, 35, 34)):
        a, b = rng.integers(-(2**27), 2**27, (rows, inner)), rng.integers(-(2**27), 2**27, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def test_heaps_merge_to_the_best_entries():
    entries = [(row, score, i) for i, (row, score) in enumerate((r % 3, (r * 7) % 11) for r in range(60))]
    heaps = Heaps(3, 4)
    for part in (entries[40:], entries[:25], [], entries[20:45]):
        heaps.add(*np.array(part, np.int64).reshape(-1, 3).T)
    best = [(r, s, i) for row in range(3) for r, s, i in sorted((e for e in entries if e[0] == row), key=lambda e: (-e[1], e[2]))[:4]]
    assert list(zip(heaps.row, heaps.score, heaps.id)) == best
