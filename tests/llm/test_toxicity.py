from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerstar.llm.toxicity import fit, held_out, score_toxicity, term_slots, train

# Made-up words; "grumpf" stands for an insult and "zorbians" for a group of people.
FILLER = [f"{a}{b}" for a in ("lum", "tar", "ves", "kol") for b in ("ona", "ire", "usk", "eth", "ad")]


def texts(n, seed, toxic_if):
    draw = random.Random(seed)
    for i in range(n):
        marks = [w for w in ("grumpf", "zorbians") if draw.random() < 0.5]
        words = draw.choices(FILLER, k=draw.randint(10, 60)) + marks
        draw.shuffle(words)
        yield i, " ".join(words).capitalize(), int(toxic_if(marks))


def test_pairs_of_terms_count_together():
    data = list(texts(3000, 1, lambda marks: len(marks) == 2))
    slots, starts = term_slots(pa.array([t for _, t, _ in data]))
    machine = fit(np.repeat(np.arange(len(data)), np.diff(starts)), slots, np.array([y for *_, y in data], float))
    fresh = list(texts(1000, 2, lambda marks: len(marks) == 2))
    right = (machine.scores(pa.array([t for _, t, _ in fresh])) >= 0.5) == np.array([y for *_, y in fresh], bool)
    assert right.mean() > 0.98
    # No sum of single weights does this: the two terms' own weights stay below the bar.
    one = machine.scores(pa.array(["lumona grumpf", "lumona zorbians", "grumpf zorbians"]))
    assert one[0] < 0.5 and one[1] < 0.5 and one[2] > 0.5


def test_held_out_documents_are_judged_well(rows):
    data = list(texts(1500, 3, lambda marks: "grumpf" in marks))
    docs = rows("doc_id long, text string, score string", *[(i, t, "x") for i, t, _ in data], (-1, None, ""), (-2, "", None))
    labels = rows("doc_id long, toxic int", *[(i, y) for i, _, y in data], (None, 1), (5, None))
    found = score_toxicity(docs, train(docs, labels.where(~held_out()))).withColumn("held", held_out())
    scores = {r.doc_id: r for r in found.collect()}
    held = [(scores[i].score >= 0.7, y) for i, _, y in data if scores[i].held]
    assert len(held) > 400 and sum(p == y for p, y in held) / len(held) > 0.98
    assert scores[-1].score == scores[-2].score and 0 < scores[-1].score < 0.5


def test_without_labels_every_text_scores_low(rows):
    docs = rows("doc_id long, text string", (1, "a b c"), (2, None))
    found = score_toxicity(docs, train(docs, rows("doc_id long, toxic int"))).collect()
    assert all(0 <= r.score < 0.01 for r in found) and len(found) == 2
