"""Hand-made edge cases: restatement, the change-date boundary, tied ranks, exact money."""

from __future__ import annotations

import datetime as dt

from ledgerstar import schemas
from ledgerstar.operators import dimensions, facts, versions

D = dt.date
TS = dt.datetime(2026, 2, 1)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, d, c, "P1", "S1", q, p, TS, "h1") for o, d, c, q, p in rows], schemas.RAW_SALES
    )


def test_hot_customer_many_versions(spark):
    changes = [("A", f"R{i % 3}", D(2024, 1, 1) + dt.timedelta(days=3 * i)) for i in range(300)]
    history = spark.createDataFrame(changes, schemas.CUSTOMER_HISTORY)
    days = [D(2023, 12, 31)] + [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(0, 1000, 7)]
    raw = _orders(spark, [(f"o{k}", d, "A", 1, 1) for k, d in enumerate(days)])
    dim = dimensions.scd2_customer_dimension(history)
    got = {r.order_id: r.region for r in dimensions.point_in_time_join(versions.latest_order_version(raw), dim).collect()}
    for k, d in enumerate(days):
        expected = None
        for c, region, start in changes:
            if start <= d:
                expected = region
        assert got.get(f"o{k}") == expected, (d, got.get(f"o{k}"), expected)
