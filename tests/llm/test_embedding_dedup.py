from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import embedding_dedup
from ledgerstar.llm.embedding_dedup import dealt_to_tiles, near_vector_groups


def brute(vectors, threshold):
    ok = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= threshold
    links = {i: [j for j in ok if j != i and i in ok and cosine(ok[i], ok[j])] for i, _ in vectors}
    out = {}
    for i in sorted(links):
        todo = [i] if i not in out else []
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = (len(links[j]), i)
                todo += links[j]
    return out


@pytest.mark.parametrize("dimensions, tile_rows", [(64, 8192), (64, 40), (10, 50), (2, 8192)])
def test_equals_comparing_all_pairs(spark, rows, monkeypatch, dimensions, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    draw = np.random.default_rng(dimensions)
    vectors = []
    for _ in range(60):
        base = draw.normal(size=dimensions) * draw.choice([1e-3, 1, 50])
        noise = draw.uniform(0.05, 0.5) * np.linalg.norm(base) / np.sqrt(dimensions)
        vectors += [(base + draw.normal(size=dimensions) * noise).tolist() for _ in range(draw.integers(1, 8))]
    vectors += [vectors[3]] * 5 + [[2 * x for x in vectors[3]]]
    vectors += [None, [], [0.0] * dimensions, [None] + [1.0] * (dimensions - 1), [float("nan")] * dimensions, [float("inf")] * dimensions, [1.0], [2.0]]
    table = [(100 * (1000 - i), v) for i, v in enumerate(vectors)]
    found = near_vector_groups(spark, rows("vec_id long, embedding array<double>, label int", *[(*r, 1) for r in table])).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute(table, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark, rows):
    assert near_vector_groups(spark, rows("vec_id long, embedding array<float>")).count() == 0


def test_single_precision_vectors_compared_in_several_steps(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "STEP", (16, 24))
    draw = np.random.default_rng(5)
    vectors = [(base + draw.normal(size=32) * 0.2).astype(np.float32).tolist() for base in draw.normal(size=(40, 32)) for _ in range(4)]
    table = list(enumerate(vectors))
    found = near_vector_groups(spark, rows("vec_id long, embedding array<float>", *table)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute(table, 0.95)


def test_many_vectors_alike_go_to_few_tiles(spark):
    n, dimensions = 30_000, 8
    vectors = spark.range(n).select(F.col("id").alias("first"), F.lit(1).cast("long").alias("copies"), F.array(*[1 + F.rand(i).cast("float").cast("double") / 1000 for i in range(dimensions)]).alias("vector"))
    sent = dealt_to_tiles(vectors, dimensions, 0.95, np.float32).agg(F.sum(F.length("data"))).first()[0]
    assert sent <= n * dimensions * 4 * embedding_dedup.BLOCKS * 3
