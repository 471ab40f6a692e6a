from __future__ import annotations

from collections import defaultdict

from ledgerstar.llm.line_dedup import remove_shared_lines


def brute(docs, min_sites):
    sites, first = defaultdict(set), {}
    for i, text, site in sorted(docs):
        for k, line in enumerate((text or "").split("\n")):
            sites[line.strip(" ")].add(site or "")
            first.setdefault(line.strip(" "), (i, k))
    out = {}
    for i, text, _ in docs:
        lines = None if text is None else text.split("\n")
        gone = [k for k, s in enumerate(lines or []) if s.strip(" ") and len(sites[s.strip(" ")]) >= min_sites and first[s.strip(" ")] != (i, k)]
        out[i] = None if lines is None else "\n".join(s for k, s in enumerate(lines) if k not in gone), len(lines or []), len(gone)
    return out


def test_equals_exact_counts_also_near_the_threshold(spark, rows):
    docs = [(100 * k + s, f"line on {k} sites\n own {100 * k + s}\n\nline on {k} sites ", f"site{s}") for k in range(1, 41) for s in range(k)]
    docs += [(9001, None, "a"), (9002, "", None), (9003, "line on 30 sites", None), (9004, "\n\n", "site1"), (9005, "line on 19 sites\n" * 500, "site1")]
    table = rows("doc_id long, text string, source string, n_lines string", *[(*d, "x") for d in docs])
    found = remove_shared_lines(spark, table, min_sites=20)
    assert found.columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == brute(docs, 20)


def test_empty_table(spark, rows):
    assert remove_shared_lines(spark, rows("doc_id long, text string, source string")).count() == 0
