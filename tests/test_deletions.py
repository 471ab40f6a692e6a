"""Deleted orders leave the facts whatever arrives first, and held-back versions are named."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledgerstar.plans import deletions, loading
from ledgerstar.session import scratch_path
from ledgerstar.sources.tables import read_feeds

STAMP = dt.datetime(2026, 7, 1, 10)  # of every delivered line
LATER, EARLIER = STAMP + dt.timedelta(microseconds=1), STAMP - dt.timedelta(days=1)


def delete(wh, *events):
    rows = deletions.load_deletions(wh, wh.spark.createDataFrame(list(events), "order_id string, deleted_at timestamp_ntz")).collect()
    return {r.order_id: (r.outcome, r.revenue_cents) for r in rows}


def remaining(wh):
    return {r.order_id for r in deletions.facts_without_deleted(wh).collect()}


def test_events_and_versions_in_either_order(spark, feed):
    events = [("O1", LATER), ("O1", EARLIER), ("O2", STAMP), ("O8", LATER), (None, LATER), ("O2", None)]
    first, last = (loading.open_warehouse(spark, feed, scratch_path(spark, "test-warehouse")) for _ in range(2))
    # O1 has an older version before the delivery; O8 was never committed.
    assert delete(first, *events) == {"O1": ("deleted", 100), "O2": ("unknown", 0), "O8": ("unknown", 0)}
    assert remaining(first) == set()
    for wh in (first, last):
        loading.load_feeds(wh, replace(read_feeds(spark, feed), deliveries=read_feeds(spark, feed).deliveries.where("delivery_id = 0")))
    for _ in range(2):  # repeated events change nothing
        assert delete(last, *events) == {"O1": ("deleted", 500), "O2": ("conflict", 0), "O8": ("unknown", 0)}
    assert remaining(first) == remaining(last) == {"O2"}
    assert {r.order_id for r in last.facts().collect()} == {"O1", "O2"}  # the versions stay


def test_a_later_version_brings_an_order_back(spark, feed):
    wh = loading.open_warehouse(spark, feed)
    assert delete(wh, ("O1", EARLIER)) == {"O1": ("deleted", 100)} and remaining(wh) == set()
    loading.load_feeds(wh, replace(read_feeds(spark, feed), deliveries=read_feeds(spark, feed).deliveries.where("delivery_id = 0")))
    assert remaining(wh) == {"O1", "O2"} and delete(wh, ("O1", EARLIER)) == {"O1": ("outdated", 0)}
