"""Per-delivery checks computed from deltas equal a full rebuild of each candidate state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ledgerstar.operators import dimensions, facts, quality, versions
from ledgerstar.plans import candidates, loading, reporting
from ledgerstar.sources.tables import read_feeds, read_state


def test_delta_checks_equal_full_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = {(r.delivery_id, r.check_name): r.failures for r in candidates.quality_report(spark, folder).collect()}
    intake = candidates.Intake(spark, read_feeds(spark, folder))
    st = read_state(spark, folder)
    target = facts.fact_rebuild(st.raw_sales, st.customer_history)
    ids = [r.delivery_id for r in intake.passing_scans.select("delivery_id").collect()]
    assert ids
    for d in ids:
        lines = intake.lines.filter(F.col("delivery_id") == d).select(*st.order_history.columns)
        changes = intake.changes.filter(F.col("delivery_id") == d).select("customer_id", "region", "valid_from")
        staging = versions.latest_order_version(st.raw_sales.unionByName(lines))
        dim = dimensions.scd2_customer_dimension(st.customer_history.unionByName(changes))
        merged = facts.fact_merge(target, facts.facts_from(staging, dim))
        full = quality.state_checks(staging, merged, dim, st.dim_product, st.dim_store).collect()
        for row in full:
            assert report[(d, row.check_name)] == row.failures, (d, row)


def test_quality_gate_names_failing_checks(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = candidates.quality_report(spark, folder).collect()
    gate = {r.delivery_id: r for r in candidates.quality_gate(spark, folder).collect()}
    for d, g in gate.items():
        failing = sorted((r.check_name, r.failures) for r in report if r.delivery_id == d and r.failures != 0)
        assert g.passed == (not failing)
        assert g.failing_checks == [n for n, _ in failing]
        assert g.failing_values == [v for _, v in failing]


def test_restated_revenue_does_not_read_raw_orders_again(spark, feed):
    files = candidates.restatement_impact(spark, feed, delivery_id=1).inputFiles()
    assert files and not any("order_history" in f for f in files)


def test_recording_a_delivery_validates_lines_once(spark, feed, monkeypatch):
    calls = []
    validate = candidates.validated_sales_lines
    monkeypatch.setattr(candidates, "validated_sales_lines", lambda *a: calls.append(1) or validate(*a))
    loading.batch_ledger_append(spark, feed)
    assert len(calls) == 1


def test_expectations_are_checked_on_stored_orders(spark, feed):
    plan = reporting.expectation_report(spark, feed)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
