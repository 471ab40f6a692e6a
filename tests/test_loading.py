"""The all-or-nothing loader: final state laws, replays, restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from ledgerstar.operators import dimensions, facts, merge, quality, versions
from ledgerstar.plans import candidates, loading
from ledgerstar.session import scratch_path
from ledgerstar.sources.warehouse import Warehouse
from made_feed import store


def _final_checks(wh):
    st = wh.state()
    stored = wh.facts()
    rebuilt = facts.fact_rebuild(st.raw_sales, st.customer_history)
    assert stored.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(stored).count() == 0
    staging = versions.latest_order_version(st.raw_sales)
    dim = dimensions.scd2_customer_dimension(st.customer_history)
    checks = quality.state_checks(staging, stored, dim, st.dim_product, st.dim_store).collect()
    assert all(r.failures == 0 for r in checks), checks


def test_load_all_then_rerun(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = scratch_path(spark, "test-warehouse")
    wh, outcomes = loading.load_deliveries(spark, folder, root)
    first = {r.delivery_id: r for r in outcomes.collect()}
    _final_checks(wh)
    loaded = [d for d, r in first.items() if r.status == "loaded"]
    assert wh.state().batch_ledger.count() == wh.initial.batch_ledger.count() + len(loaded)
    # Running again on its own result reports every loaded delivery as replayed.
    _, again = loading.load_deliveries(spark, folder, root)
    second = {r.delivery_id: r for r in again.collect()}
    assert {d: (r.status, r.reason) for d, r in second.items()} == {d: ("replayed", None) if d in loaded else (r.status, r.reason) for d, r in first.items()}
    assert wh.state().batch_ledger.count() == wh.initial.batch_ledger.count() + len(loaded)


class Stopped(Exception):
    pass


# Writes by number: tables created, starting orders, their log entry; then for each loaded delivery
# its lines, changes if any, changed orders, and decision.
@pytest.mark.parametrize("writes", [5, 7, 8, 12])
def test_restart_equals_uninterrupted(spark, feed, loaded, monkeypatch, writes):
    """A load that stops right after a write goes on as if nothing happened."""
    plain, expected = loaded
    root, write, left = scratch_path(spark, "test-warehouse"), Warehouse.write, [writes]

    def stopping(wh, *args):
        write(wh, *args)
        left[0] -= 1
        if not left[0]:
            raise Stopped

    monkeypatch.setattr(Warehouse, "write", stopping)
    with pytest.raises(Stopped):
        loading.load_deliveries(spark, feed, root)
    monkeypatch.undo()
    before = {r.delivery_id for r in Warehouse(spark, root, plain.initial).decisions().where("status = 'loaded'").collect()}
    resumed = loading.load_restart(spark, feed, root)
    replayed = lambda r: (r.delivery_id, r.batch_hash, "replayed", None, 0) if r.delivery_id in before else tuple(r)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(replayed, expected.collect()))
    wh = loading.open_warehouse(spark, feed, root)
    assert sorted(wh.facts().collect()) == sorted(plain.facts().collect())
    assert wh.state().raw_sales.count() == plain.state().raw_sales.count()
    assert sorted(wh.decisions().drop("place").collect()) == sorted(plain.decisions().drop("place").collect())


OUTCOMES = [
    ("loaded", None, 2),
    ("rejected", "stored_conflict", 0),
    ("replayed", None, 0),
    *[("rejected", "quality_gate", 0)] * 3,
    ("loaded", None, 1),
    ("rejected", "duplicate_history", 0),
    *[("loaded", None, 1)] * 2,
]


def test_several_calls_equal_one_call(spark, feed, loaded):
    once, outcomes = loaded
    assert [(r.status, r.reason, r.rows) for r in sorted(outcomes.collect())] == OUTCOMES
    root = scratch_path(spark, "test-warehouse")
    found = []
    for some in ([0], [1, 2, 3, 4, 5, 6], [7, 8, 9]):  # conflicts lie across the calls
        wh, outcomes = loading.load_deliveries(spark, feed, root, only=some)
        found += [(r.status, r.reason, r.rows) for r in sorted(outcomes.collect())]
    assert found == OUTCOMES
    facts_of = lambda w: {r.order_id: r.quantity for r in w.facts().collect()}
    assert facts_of(wh) == facts_of(once) == {"O1": 5, "O2": 1, "O3": 7, "O4": 1, "O6": 1}
    _final_checks(wh)


def test_only_changed_orders_are_written(loaded):
    """A delivery writes its own lines and the orders it changed; a new snapshot changes nothing."""
    wh, _ = loaded
    changed = lambda: sorted((r.delivery_id, r.order_id, r.change) for r in wh.order_changes().collect())
    assert changed() == [(0, "O1", "correction"), (0, "O2", "new"), (6, "O1", "restatement"), (6, "O2", "restatement"), (6, "O4", "new"), (8, "O3", "new"), (9, "O6", "new")]
    facts = sorted(wh.facts().collect())
    wh.write_snapshot(wh.orders(), max(c.seq for c in wh.commits()))
    assert len(wh.snapshots()) == 2 and sorted(wh.facts().collect()) == facts


def test_only_orders_within_reach_are_read_and_merged(spark, loaded):
    states = spark.createDataFrame([("A", "C1", "2024-01-31"), ("B", "C1", "2024-02-01"), ("C", "C2", "2024-03-01"), ("D", "C3", "2024-03-01")], "order_id string, customer_id string, order_date string")
    lines, changes = spark.createDataFrame([("C",), ("new",)], "order_id string"), spark.createDataFrame([("C1", "2024-02-01")], "customer_id string, valid_from string")
    assert sorted(r.order_id for r in merge.reached_orders(states, lines, changes).collect()) == ["B", "C", "new"]
    wh, _ = loaded
    some = spark.createDataFrame([("O1",), ("O3",)], "order_id string")
    assert sorted(wh.carried_on(wh.orders(0), 0, only=some).collect()) == sorted(r for r in wh.orders().collect() if r.order_id in ("O1", "O3"))


def test_seeds_are_stored_together_or_not_at_all(spark, feed, monkeypatch):
    root = scratch_path(spark, "test-warehouse")
    from pyspark.sql.readwriter import DataFrameWriter

    write = DataFrameWriter.parquet

    def failing(self, path, *args, **more):
        if path.endswith("dim_product"):
            raise Stopped
        return write(self, path, *args, **more)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(Stopped):
        loading.seed_dimensions(spark, feed, root)
    monkeypatch.undo()
    assert loading.seed_location(spark, root) is None
    rows = lambda: {r.table_name: r.rows_written for r in loading.seed_dimensions(spark, feed, root).collect()}
    assert rows() == {"dim_product": 1, "dim_store": 1, "customer_history": 2}
    assert set(rows().values()) == {0}


def test_empty_location_has_every_relation(spark, tmp_path):
    found = {r.relation: (r.column_count, r.rows) for r in loading.warehouse_init(spark, str(tmp_path)).collect()}
    assert len(found) == 9 and {n for _, n in found.values()} == {0}
    assert found["raw.sales"][0] == found["marts.fact_sales"][0] == 9 and found["staging.sales"][0] == 8


def test_evidence_grows_by_a_row_a_run(spark, feed):
    table = scratch_path(spark, "evidence")
    assert [loading.run_evidence_append(spark, feed, table).count() for _ in range(2)] == [1, 2]


def test_back_dated_changes_restate_orders(spark, feed, tmp_path):
    assert candidates.fact_restatement(spark, feed).collect() == []  # its change is later than every stored order
    shutil.copytree(feed, tmp_path, dirs_exist_ok=True)
    store(spark, [("move1.csv", 2, "C1", "West", "2024-01-15")], "change_feed", tmp_path)
    feed = str(tmp_path)
    assert [(r.order_id, r.old_region, r.new_region) for r in candidates.fact_restatement(spark, feed).collect()] == [("O1", "North", "West")]
