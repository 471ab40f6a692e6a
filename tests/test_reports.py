"""Reporting queries agree with their reference SQL (run in DuckDB) on the shared tables,
including the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import oracle
from ledgerstar.plans import reporting

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(reporting)
    if n.endswith("_SQL") and n not in ("MODEL_SQL", "QUALITY_CHECKS_SQL")
)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, sf, name):
    folder = os.path.join(data_root, sf)
    df = getattr(reporting, name)(spark, folder)
    oracle.assert_same(df, folder, getattr(reporting, name.upper() + "_SQL"))


def test_approximations_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = oracle.duck_rows(
        folder,
        reporting.MODEL_SQL + "SELECT region, COUNT(DISTINCT customer_id), list(revenue_cents ORDER BY revenue_cents) FROM fact_regions GROUP BY region",
    )[1]
    truth = {r[0]: (r[1], r[2]) for r in exact}
    for row in reporting.approx_distinct_customers_by_region(spark, folder).collect():
        n = truth[row.region][0]
        assert abs(row.customers_estimate - n) <= 0.05 * n
    for row in reporting.approx_order_revenue_quantiles(spark, folder).collect():
        values = truth[row.region][1]
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
