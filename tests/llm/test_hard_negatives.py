"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import hard_negatives
from logflow.llm.hard_negatives import PackedRows, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, score int, vector string, row string"


@pytest.mark.parametrize("least, most, width", [(-300, 300, 64), (0, 0, 3), (-5, 1, 7), (3, 9, 1),
                                                (-2**20, 2**20, 64), (-2**29, 2**29, 8)])
def test_packed_products_are_exact(least, most, width):
    draw = np.random.default_rng(1)
    anchors, rows = (draw.integers(least, most + 1, (n, width)) for n in (7, 11))
    packed = PackedRows(rows, int(anchors.min()), int(anchors.max()))
    assert (packed.scores(anchors) == anchors @ rows.T).all()


def mined_by_comparison(rows):
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
              if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            yield from ((anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(hard, start=1))


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 9)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    vectors = (centres[draw.integers(0, 4, 300)] + draw.normal(size=(300, 8)) / 2).astype(np.float32).tolist()
    vectors[40:80] = [vectors[40]] * 40  # copies: many ties
    rows = [(i, vector, int(draw.integers(0, 3))) for i, vector in enumerate(vectors)]
    rows += [(300, None, 1), (310, vectors[0], None), (320, [1.0, None], 1), (330, [math.nan, 1.0], 1),
             (340, [math.inf, 1.0], 1), (350, [0.5, 0.25], 2), (360, [], 0), (None, vectors[1], 1)]
    table = spark.createDataFrame([(*row, 1, 2, "x", "y") for row in rows], SCHEMA)
    expected = sorted(mined_by_comparison(rows))
    assert len(expected) > 100
    found = mine_hard_negatives(table.union(table.limit(50)), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
