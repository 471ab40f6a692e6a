"""A warehouse built from files lives on between processes."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from ledgerstar.plans import loading
from ledgerstar.session import scratch_path
from made_feed import D, store

HEADER = "order_id,order_date,customer_id,product_id,store_id,quantity,unit_price_cents,updated_at\n"
LINE = "{},2026-06-01,{},P1,S1,{},100,2026-07-01T10:00:00\n"

# Made-up deliveries; the same file name is delivered again with other lines.
FILES = {
    1: {"sales/a.csv": HEADER + LINE.format("O1", "C1", 2), "changes/c.csv": "valid_from,customer_id,region\n2026-05-01,C2,West\n"},
    2: {"sales/a.csv": HEADER + LINE.format("O2", "C9", 1)},  # an unknown customer
    3: {"sales/b.csv": HEADER + LINE.format('"O,\n3"', "C2", 4), "changes/c.csv": "customer_id,region,valid_from\nC9,West,2026-05-01\n"},
    4: {"sales/copy.csv": HEADER + LINE.format("O2", "C9", 1)},  # rejected the first time, fine now
}
ARRIVALS = "SELECT explode(array({})) AS delivery_id, timestamp_ntz'2026-07-01 00:00:00' AS arrived_at"

CALL = """
import sys
from ledgerstar.plans import loading
from ledgerstar.session import build_session
files, root, arrivals = sys.argv[1:]
spark = build_session("local[4]")
loading.load_files(spark, files, spark.sql(arrivals), root)
"""


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    for delivery, some in FILES.items():
        for name, text in some.items():
            path = folder / "files" / f"delivery_id={delivery}" / f"file_kind={name.split('/')[0]}" / name.split("/")[1]
            path.parent.mkdir(parents=True)
            path.write_bytes(text.encode())
    for name, rows in {"dim_product": [("P1", "Toys")], "dim_store": [("S1", "Main street")], "customer_history": [("C1", "North", D(2024, 1, 1)), ("C2", "South", D(2024, 1, 1))]}.items():
        store(spark, rows, name, folder)
    return folder


def contents(wh):
    return [sorted(map(str, df.collect())) for df in (wh.facts(), wh.ledger(), wh.latest_decisions().drop("place"), wh.state().customer_history)]


def test_several_processes_equal_one_call(spark, files):
    roots = [scratch_path(spark, "test-warehouse") for _ in range(2)]
    for root in roots:
        loading.seed_dimensions(spark, str(files), root)
    once, outcomes = loading.load_files(spark, f"{files}/files", spark.sql(ARRIVALS.format("1, 2, 3, 4")), roots[0])
    assert [(r.status, r.reason, r.rows) for r in sorted(outcomes.collect())] == [("loaded", None, 1), ("rejected", "quality_gate", 0), ("loaded", None, 1), ("loaded", None, 1)]
    assert sorted(r.order_id for r in once.facts().collect()) == ["O,\n3", "O1", "O2"]
    here = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    for some in ("1, 2", "3, 4"):
        subprocess.run([sys.executable, "-c", CALL, f"{files}/files", roots[1], ARRIVALS.format(some)], check=True, env=here, timeout=300)
    assert contents(loading.open_warehouse(spark, root=roots[1])) == contents(once)
