from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import hard_negatives
from ledgerstar.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, place int"


def plainly(rows, is_anchor, count=5):
    """The same by comparing every anchor with every row."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, label, vector in whole:
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, other, v in whole if i != a)
        for s, p, _ in [r for r in ranked if r[2]][:count]:
            hard = [(n, t) for t, n, same in ranked if not same and 80 * -s <= 100 * -t <= 100 * -s][:count]
            yield from ((a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(hard, 1))


def vectors(n, seed=1, labels=4):
    """Made-up vectors around a few centres, with copies and odd rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(labels, 8))
    data = [(centres[i % labels] + draw.normal(0, 0.8, 8)).astype(np.float32).tolist() for i in range(n)]
    rows = [(i, int(draw.integers(labels)), v if i % 3 else data[0], "x", i) for i, v in enumerate(data)]  # a third are copies
    odd = [(n, None, data[1]), (n + 1, 1, None), (n + 2, 1, [None] * 8), (n + 3, 1, [float("nan")] * 8), (n + 4, 1, [float("inf")] * 8), (n + 5, 1, [0.0] * 8), (n + 6, 1, []), (n + 7, 2, data[2][:5]), (-10, 0, data[4])]
    return rows + [(*r, "", 0) for r in odd]


@pytest.mark.parametrize("block", [8192, 25])
def test_equals_comparing_all_rows(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    data = vectors(500)
    found = mine_hard_negatives(spark, rows(SCHEMA, *data), F.col("id") % 10 == 0)
    expected = sorted(plainly(data, lambda i: i % 10 == 0))
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_narrow_windows_are_skipped_without_loss(spark, rows):
    data = [(i, i % 2, [math.cos(i / 300), math.sin(i / 300)], "", 0) for i in range(900)]
    found = mine_hard_negatives(spark, rows(SCHEMA, *data), F.col("id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plainly([(i, n, [float(np.float32(x)) for x in v]) for i, n, v, *_ in data], lambda i: i % 50 == 0))


def test_bounds_hold():
    draw = np.random.default_rng(5)
    values = np.floor(draw.normal(0, 60, (400, 6)))
    norms = np.sqrt((values**2).sum(axis=1))
    angles = hard_negatives.angles_to(values, norms, hard_negatives.choose_references(values)).astype(np.float32)
    everything = hard_negatives.Rows(np.arange(400), np.zeros(400), norms, angles, values)
    anchors, some = everything.take(slice(0, 100)), everything.take(slice(100, 103))
    low, high = hard_negatives.score_bounds(anchors, some)
    scores = anchors.vector @ some.vector.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all() and (high < norms[:100] * some.norm.max() * 0.99).any()


@pytest.mark.parametrize("data", [[], [(0, 1, [1.0], "", 0)], [(0, 1, [1.0], "", 0), (0, 1, [1.0], "", 0)], [(0, None, None, "", 0)]])
def test_few_rows_give_no_negatives(spark, rows, data):
    assert mine_hard_negatives(spark, rows(SCHEMA, *data), F.col("id") % 10 == 0).collect() == []


def test_rows_that_share_an_id(spark, rows):
    data = [(0, 1, [1.0, 0.0], "", 0), (0, 1, [1.0, 0.0], "", 0), (3, 1, [1.0, 0.0], "", 0), (4, 2, [0.9, 0.0], "", 0), (4, 2, [0.9, 0.0], "", 0)]
    found = mine_hard_negatives(spark, rows(SCHEMA, *data), F.col("id") == 0)
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found.collect()) == [(3, 1, 4), (3, 2, 4)]
