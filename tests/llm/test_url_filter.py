from __future__ import annotations

from pyspark.sql import functions as F

from ledgerstar.llm.jobs import url_filter
from ledgerstar.llm.labelled_urls import BAD_HOSTS, CLEAN_HOSTS
from ledgerstar.llm.url_filter import character_ngrams, filter_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]


def judged(spark, rows, urls, **more):
    pages = rows("page_id long, url string, host int", *[(i, u, 0) for i, u in enumerate(urls)])
    return {r.page_id: r for r in filter_urls(spark, pages, RULES, **more).collect()}


def test_hosts_paths_and_longest_rule(spark, rows):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "no scheme.net/": ("", "", None),
        "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/EN/x": ("example.net", "/EN/x", "net/"),
        "https://example.net": ("example.net", "", None),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "x://planet/a": ("planet", "/a", None),
        "http://a.org#/fr/": ("a.org", "", None),
        "http://a.org/fr/?u=http://b.net/": ("a.org", "/fr/", "org/fr/"),
    }
    found = judged(spark, rows, cases)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(cases))] == list(cases.values())
    assert {r.verdict for r in found.values() if r.rule == "net/"} == {"block"}


def test_model_learns_from_labelled_urls(spark, rows):
    names = ["casino", "poker", "garden", "school"]
    labelled = rows(
        "url string, blocked int", *[(f"http://{n}{i}.com/{i}", int(n in names[:2])) for n in names for i in range(40)]
    )
    urls = [f"http://my-{n}.com/start" for n in names]
    found = judged(spark, rows, urls, labelled=labelled)
    assert [found[i].verdict for i in range(4)] == ["block", "block", "allow", "allow"]


def test_nothing_labelled_allows(spark, rows):
    assert judged(spark, rows, ["http://a.com/", None])[0].verdict == "allow"
    assert judged(spark, rows, []) == {}


def test_job_tells_bad_names_from_clean_ones_where_no_rule_fits(spark, rows, tmp_path):
    # Names made up for the test; none is in the labelled table.
    bad = ["casino-palace", "sunny-bets", "discount-pills", "adult-zone", "spam-factory", "ads-delivery"]
    clean = ["gardening-club", "old-library", "physics-forum", "waterfall-photos", "village-school", "rivertown"]
    assert not {*bad, *clean} & {*BAD_HOSTS, *CLEAN_HOSTS}
    urls = [f"https://{sub}{name}.example.{end}" for name in bad + clean for sub, end in (("", "com/en/77"), ("m.", "com/fr/8.html"), ("www.", "org/es/9"))]
    rows("page_id long, url string", *enumerate(urls)).write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in url_filter(spark, str(tmp_path)).collect()}
    assert all(r.rule is None for r in found.values())
    assert [found[i].verdict for i in range(len(urls))] == ["block"] * 18 + ["allow"] * 18


def test_very_long_addresses_are_judged_whole(spark, rows):
    labelled = rows("url string, blocked int", ("http://a.com/pills", 1), ("http://a.com/roses", 0))
    start = "http://a.com/" + "é/" * 50_000
    found = judged(spark, rows, [start + "pills", start + "roses", start + "roses"], labelled=labelled)
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert len(found[0].path) == 100_006


def test_ngrams_equal_slices_of_the_text(rows):
    texts = ["", "a", "añ😀b.com"]
    found = rows("t string", *[(t,) for t in texts]).select("t", character_ngrams(F.col("t"), F.lit("")).alias("g")).collect()
    for text, grams in found:
        edged = f"^{text}$"
        slices = {"h" + edged[i : i + n] for n in (3, 4, 5) for i in range(max(len(edged) - n, 0) + 1)}
        assert sorted(grams) == sorted(slices | {"p$"})
