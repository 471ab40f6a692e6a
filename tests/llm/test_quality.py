from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm.quality import STATISTICS, fit, score_quality, statistics, train
from ledgerstar.llm.toxicity import held_out

# Made-up words.
VOCABULARY = [f"{a}{b}" for a in ("lum", "tar", "ves", "kol", "öst") for b in ("ona", "ire", "usk", "eth", "ad")]


def texts(n, seed):
    """Made-up prose, of which a third is spoiled by repetition, symbols or capitals."""
    draw = random.Random(seed)
    for i in range(n):
        words = draw.choices(VOCABULARY, k=draw.randint(20, 80))
        kind = draw.choice(["good", "good", "good", "good", "repeats", "symbols"])
        if kind == "repeats":
            words = words[:4] * 12
        text = " ".join(w + draw.choice(["##", "%%"]) if kind == "symbols" else w for w in words)
        yield i, text + ".", int(kind == "good")


@pytest.mark.parametrize("text", ["Lumona, tarire.\nLumona, tarire.\n\nVes 12", "a", "\n", "A A b", "ö ö Ö!", "no line end\nlast", ""])
def test_statistics_equal_a_plain_count(text):
    found = dict(zip(STATISTICS, statistics(pa.array(["before it", text, "\nafter"]))[1]))
    size = max(len(text.encode()), 1)
    words = "".join((c.lower() if c.isascii() else c) if c.isalnum() else " " for c in text).split()
    lines = [line for line in text.splitlines(keepends=True)]
    pairs = list(zip(words, words[1:]))
    expected = {
        "upper": sum("A" <= c <= "Z" for c in text) / size,
        "symbol": sum(c in "#%" for c in text) / size,
        "non_ascii": sum(b > 127 for b in text.encode()) / size,
        "log_words": np.log1p(len(words)),
        "commonest_word": max(Counter(words).values(), default=0) / max(len(words), 1),
        "distinct_pairs": len(set(pairs)) / max(len(pairs), 1),
        "words_a_line": len(words) / max(len(lines), 1),
        "distinct_lines": len(set(lines)) / max(len(lines), 1),
    }
    assert {k: found[k] for k in expected} == pytest.approx(expected)


def test_flat_trees_equal_a_walk_node_by_node():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(600, 3))
    trees = fit(rows, ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.3)).astype(float), n_trees=20, depth=3)

    def walk(row):
        total = trees.start
        for feature, limit, leaf in zip(trees.statistic, trees.limit, trees.leaf):
            node = 0
            while node < len(limit):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(limit)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(trees.scores(rows), [walk(r) for r in rows])
    assert ((trees.scores(rows) > 0.5) == (rows[:, 0] > 0) ^ (rows[:, 1] > 0.3)).mean() > 0.95


def test_held_out_documents_are_judged_well(rows):
    data = list(texts(1200, 3))
    long = "lumona tarire vesusk. " * 100_000
    docs = rows("doc_id long, text string, score string, id int", *[(i, t, "x", 0) for i, t, _ in data], (-1, None, "", 1), (-2, "", None, 1), (-3, long, "", 1), (-3, long, "", 2))
    labels = rows("doc_id long, quality int, text string", *[(i, y, "") for i, _, y in data], *[(i, y, "") for i, _, y in data[:20]], (None, 1, ""), (5, None, ""), (99999, 1, ""))
    found = score_quality(docs, train(docs, labels.where(~held_out()))).withColumn("held", held_out()).collect()
    scores = {r.doc_id: r for r in found}
    held = [(scores[i].score >= 0.5, y) for i, _, y in data if scores[i].held]
    assert len(held) > 300 and sum(p == y for p, y in held) / len(held) > 0.98
    assert len(found) == len(data) + 4 and len({r.score for r in found if r.doc_id == -3}) == 1
    assert scores[-1].score == scores[-2].score and scores[-3].score < 0.5


def test_without_labels_or_documents(rows):
    docs, none = rows("doc_id long, text string", (1, "a b c"), (2, None)), rows("doc_id long, quality int")
    assert [r.score for r in score_quality(docs, train(docs, none)).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), train(docs.limit(0), rows("doc_id long, quality int", (1, 1)))).count() == 0
