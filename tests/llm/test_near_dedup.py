from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from ledgerstar.llm.components import connected_components
from ledgerstar.llm.near_dedup import PARITY_WORDS, near_duplicate_groups, pairs_between_components


def runs(words, k=5):
    k = min(k, len(words))
    return Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1)) if words else Counter()


def smallest(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_comparing_all_pairs(spark, rows):
    draw = random.Random(8)
    some = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    texts = []
    for _ in range(30):  # one text and edited copies; a changed word breaks five runs
        base = some(draw.choice([60, 200, 900]))
        texts.append(base)
        for _ in range(draw.randrange(6)):
            copy = list(base)
            for _ in range(draw.randrange(int(len(base) * 0.06) + 1)):
                copy[draw.randrange(len(copy))] = some(1)[0]
            texts.append(copy[draw.randrange(3) :])
    texts += [some(300)[:150] * 2, ["a"], ["a"], ["a", "b"], [], [], ["x"] * 40, ["x"] * 41, ["x"] * 80]
    draw.shuffle(texts)
    docs = [(i, " ".join(t).upper() if i % 3 else ", ".join(t), 1) for i, t in enumerate(texts)] + [(len(texts), None, 1)]
    of = [runs(t) for t in texts]
    similar = lambda a, b: (m := (a & b).total()) and m / (a.total() + b.total() - m) >= 0.8
    expected = smallest(range(len(docs)), [(a, b) for a, b in combinations(range(len(texts)), 2) if similar(of[a], of[b])])
    found = near_duplicate_groups(spark, rows("doc_id long, text string, group_id int", *docs)).collect()
    assert {r.doc_id: r.group_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)


def test_copies_among_many_pages_of_one_template(spark, rows):
    draw = random.Random(3)
    template = [f"t{i}" for i in range(400)]
    texts = []
    for page in range(40):  # pages are 0.74 alike, a page and its copy over 0.8
        own = [f"p{page}x{i}" for i in range(70)]
        texts += [template + own, template + own[:45] + [f"q{page}x{i}" for i in range(25)]]
    draw.shuffle(texts)
    of = [set(zip(*(t[i:] for i in range(5)))) for t in texts]
    alike = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(of[a] & of[b]) >= 0.8 * len(of[a] | of[b])]
    assert len(alike) == 40
    docs = rows("doc_id long, text string", *((i, " ".join(t)) for i, t in enumerate(texts)))
    few = near_duplicate_groups(spark, docs, sketches=4, sample=1)  # many copies share only what all pages share
    assert {r.doc_id: r.group_id for r in few.collect()} == smallest(range(len(texts)), alike)


def test_short_text_and_many_copies_with_one_more_word(spark, rows):
    base = "a b c d e f g h i j k"
    docs = [(i, base if i == 100 else f"{base} more{i}") for i in range(201)]  # only the base is near to each
    found = near_duplicate_groups(spark, rows("doc_id long, text string", *docs)).collect()
    assert {r.group_id for r in found} == {0}


def test_short_texts_of_many_lengths_equal_comparing_all_pairs(spark, rows):
    draw = random.Random(5)
    line = [f"t{i}" for i in range(60)]
    texts = [line[: draw.randrange(8, 56)] + [f"own{i}x{j}" for j in range(draw.randrange(9))] for i in range(300)]
    of = [runs(t) for t in texts]
    similar = lambda a, b: (m := (a & b).total()) and m / (a.total() + b.total() - m) >= 0.8
    expected = smallest(range(len(texts)), [(a, b) for a, b in combinations(range(len(texts)), 2) if similar(of[a], of[b])])
    docs = rows("doc_id long, text string", *((i, " ".join(t)) for i, t in enumerate(texts)))
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(spark, docs).collect()} == expected
    assert len(set(expected.values())) > 10


def test_same_runs_in_another_order_are_no_copy(spark, rows):
    parts = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"]
    docs = rows("doc_id long, text string", (1, " ".join(parts)), (2, " ".join(reversed(parts))), (3, " ".join(parts) + " end"))
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(spark, docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_texts_that_share_several_sketches_are_compared_once(spark, rows):
    schema = "which int, value long, first long, n long, parities array<long>, component long, shorter boolean, longer boolean, size long, earlier array<long>"
    sketches = {1: [10, 11, 12, 13], 2: [20, 11, 12, 13], 3: [30, 31, 32, 13]}
    members = [(i, v, text, 50, [0] * PARITY_WORDS, text, True, True, 3, own[:i]) for text, own in sketches.items() for i, v in enumerate(own)]
    pairs = pairs_between_components(rows(schema, *members), 0.8).collect()
    assert sorted(sorted((p.first, p.end)) for p in pairs) == [[1, 2], [1, 3], [2, 3]]


def test_empty_table(spark, rows):
    assert near_duplicate_groups(spark, rows("doc_id long, text string")).count() == 0


def test_components_of_paths_stars_and_pairs(spark, rows):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 2), (2, 3), (5, 5)]
    found = {r.id: r.component for r in connected_components(spark, rows("a long, b long", *links)).collect()}
    assert found == {i: c for i, c in smallest({i for e in links for i in e}, links).items() if i != 5}
