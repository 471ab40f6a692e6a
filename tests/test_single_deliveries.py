"""Jobs on one delivery of the made-up feed, whose results follow by hand."""

from __future__ import annotations

import datetime as dt
import json
import shutil

from ledgerstar.plans import candidates, loading
from made_feed import store

D = dt.date


def test_a_rejected_delivery_changes_nothing(spark, feed):
    found = {r.item: tuple(r)[1:] for r in loading.state_diff(spark, feed, 3).collect()}
    assert found == {"raw_sales": (1, 1, True), "customer_history": (2, 2, True), "batches": (1, 1, True), "facts": (1, 1, True), "fact_rows_differing": (0, 0, True)}


def test_a_loaded_delivery_shows_what_it_changed(spark, feed):
    found = {r.item: tuple(r)[1:] for r in loading.state_diff(spark, feed, 0).collect()}
    assert found == {"raw_sales": (1, 3, False), "customer_history": (2, 2, True), "batches": (1, 2, False), "facts": (1, 2, False), "fact_rows_differing": (1, 2, False)}


def test_appended_rows(spark, feed):
    sales = loading.raw_sales_append(spark, feed, 0).collect()
    assert sorted((r.order_id, r.quantity) for r in sales) == [("O1", 1), ("O1", 5), ("O2", 1)]
    assert len({r.batch_hash for r in sales}) == 2
    history = loading.customer_history_append(spark, feed, 6).collect()
    assert sorted(map(tuple, history)) == [("C1", "North", D(2024, 1, 1)), ("C1", "West", D(2026, 5, 1)), ("C2", "South", D(2024, 1, 1))]
    ledger = loading.batch_ledger_append(spark, feed, 0).collect()
    assert sorted((r.source_name, r.row_count) for r in ledger) == [("first.csv", 1), ("new.csv", 2)]
    assert {r.batch_hash for r in ledger} == {r.batch_hash for r in sales}


def test_merged_facts_hold_the_new_values(spark, feed):
    merged = lambda job: sorted((r.order_id, r.quantity, r.revenue_cents) for r in job(spark, feed, 0).collect())
    assert merged(candidates.fact_merge) == merged(candidates.affected_key_load) == [("O1", 5, 500), ("O2", 1, 100)]


def test_moved_revenue(spark, feed, tmp_path):
    shutil.copytree(feed, tmp_path, dirs_exist_ok=True)
    store(spark, [("move1.csv", 2, "C1", "West", "2024-01-15")], "change_feed", tmp_path)
    assert list(map(tuple, candidates.restatement_impact(spark, str(tmp_path)).collect())) == [("North", "West", 1, 100)]


def test_report_names_every_batch_and_balances(spark, feed, loaded):
    wh, outcomes = loaded
    report = loading.run_report_of(spark, wh, outcomes, loading.read_feeds(spark, feed).deliveries).first()
    assert [b.status for b in report.batches] == [r.status for r in sorted(outcomes.collect())]
    assert (report.fact_rows, report.revenue_cents) == (5, 1500)
    assert set(report.quality.values()) == {0} and len(report.quality) == 6
    assert sum(r.revenue_cents for r in report.regional_sales) == 1500
    written = json.loads(spark.read.text(f"{wh.root}/run_reports/*").first()[0])
    assert written["fact_rows"] == 5 and written["batches"][3].keys() == report.batches[3].asDict().keys()


def test_few_orders_are_found_by_id(loaded):
    wh, _ = loaded
    assert sorted((r.order_id, r.quantity) for r in wh.find_orders(["O1", "O3", "O99"]).collect()) == [("O1", 5), ("O3", 7)]
