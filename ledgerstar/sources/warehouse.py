"""The stored warehouse: it starts from a given state or its own seeds and lives on between processes.

Layout under ``root`` (all Parquet):

* ``decisions/``: one row for each decision on a delivery, in order of ``seq``; those that say
  ``loaded`` are the ledger, and name the place that holds what the delivery wrote;
* ``raw_sales/place=<p>/`` and ``customer_changes/place=<p>/``: the lines that were loaded;
* ``order_changes/place=<p>/``: the orders whose current version or fact they changed;
* ``snapshots/place=<p>/`` and ``snapshot_log/``: all current orders as of some decision.

A delivery becomes visible through its decision, written last and as one file.  Every attempt
writes to a place of its own, so what a stopped load left behind is never read nor written again.
A commit writes only the orders it changed; readers put them over the latest snapshot, and a new
snapshot is written once the changes since the last one amount to a good part of it.  The starting
state is read in place and never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schemas
from ledgerstar.functions.keys import revenue_cents
from ledgerstar.sources.tables import WarehouseState

_SNAPSHOT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("place", T.StringType()), T.StructField("orders", T.LongType())])

_PLACED = {"raw_sales": schemas.RAW_SALES, "customer_changes": schemas.CUSTOMER_HISTORY, "order_changes": schemas.ORDER_CHANGE}

#: A new snapshot is due when so many commits, or a third of all orders, changed since the last one.
SNAPSHOT_COMMITS = 200


def fact_rows(orders: DataFrame, *also: str) -> DataFrame:
    """The facts of those current orders that resolve to a customer version, with more columns if named."""
    facts = orders.where(F.col("customer_key").isNotNull()).withColumnRenamed("order_date", "date_key")
    return facts.withColumn("revenue_cents", revenue_cents(F.col("quantity"), F.col("unit_price_cents"))).select(*also, *schemas.FACT_COLUMNS)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    initial: WarehouseState
    _commits: list[Row] | None = field(default=None, repr=False)
    _snapshots: list[Row] | None = field(default=None, repr=False)

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A stored table; empty if nothing was ever written to it."""
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    # Readers -----------------------------------------------------------------------------

    def decisions(self) -> DataFrame:
        return self.read("decisions", schemas.DECISION)

    def latest_decisions(self) -> DataFrame:
        """The last decision on each delivery, how often it was judged, and the first reason."""
        last = F.max_by(F.struct(*[f for f in schemas.DECISION.fieldNames() if f != "delivery_id"]), "seq")
        grouped = self.decisions().groupBy("delivery_id").agg(last.alias("d"), F.count("*").cast("int").alias("attempts"), F.min_by("reason", "seq").alias("first_reason"))
        return grouped.select("delivery_id", "d.*", "attempts", "first_reason")

    def commits(self) -> list[Row]:
        """The places of loaded deliveries in order, one small row for each commit."""
        if self._commits is None:
            loaded = self.decisions().where("place is not null")
            self._commits = loaded.groupBy("place").agg(F.max("seq").alias("seq"), F.sum("changed_orders").alias("changed")).orderBy("seq").collect()
        return self._commits

    def snapshots(self) -> list[Row]:
        if self._snapshots is None:
            self._snapshots = self.read("snapshot_log", _SNAPSHOT).orderBy("seq").collect()
        return self._snapshots

    def is_open(self) -> bool:
        return bool(self.snapshots())

    def _placed(self, name: str, after: int = 0) -> DataFrame:
        """The rows of a table that lie in the places of loaded deliveries."""
        stored = self.read(name, T.StructType([*_PLACED[name].fields, T.StructField("place", T.StringType())]))
        committed = self.decisions().where(F.col("place").isNotNull() & (F.col("seq") > after)).select("place").distinct()
        return stored.join(committed, "place", "left_semi").drop("place")

    def ledger(self) -> DataFrame:
        loaded = self.decisions().where("status = 'loaded'").select("batch_hash", "source_name", F.col("rows").alias("row_count"))
        return self.initial.batch_ledger.unionByName(loaded)

    def state(self) -> WarehouseState:
        return WarehouseState(
            # Rows that an earlier, never committed load left behind stay out, even if their
            # batch is committed here.
            order_history=self.initial.raw_sales.unionByName(self._placed("raw_sales")),
            customer_history=self.initial.customer_history.unionByName(self._placed("customer_changes")),
            batch_ledger=self.ledger(),
            dim_product=self.initial.dim_product,
            dim_store=self.initial.dim_store,
        )

    def order_changes(self, after: int = 0) -> DataFrame:
        """Every change to an order by a delivery loaded after decision ``after``."""
        return self._placed("order_changes", after)

    def last_decision(self) -> int:
        return self.decisions().agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]

    def orders(self, upto: int | None = None) -> DataFrame:
        """All current orders, or those after decision ``upto``; 0 is the starting state."""
        snapshot = max((s for s in self.snapshots() if upto is None or s.seq <= upto), key=lambda s: s.seq)
        orders = self.spark.read.schema(schemas.ORDER_STATE).parquet(self._path("snapshots", f"place={snapshot.place}"))
        return self.carried_on(orders, snapshot.seq, upto)

    def _later(self, since: int, upto: int | None = None) -> tuple[list[str], DataFrame | None]:
        """The places of commits after decision ``since``, in order, and the changed orders in them."""
        places = [c.place for c in self.commits() if c.seq > since and (upto is None or c.seq <= upto)]
        if not places:
            return places, None
        changes = self.spark.read.option("basePath", self._path("order_changes")).schema(T.StructType([*schemas.ORDER_STATE.fields, T.StructField("place", T.StringType())]))
        return places, changes.parquet(*[self._path("order_changes", f"place={p}") for p in places])

    def carried_on(self, orders: DataFrame, since: int, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """Orders as they stood after decision ``since``, with all later changes put over them.

        ``only`` may name the orders wanted by ``order_id``; others are left out before anything is merged."""
        places, changes = self._later(since, upto)
        if only is not None:
            orders, changes = [None if rows is None else rows.join(only, "order_id", "left_semi") for rows in (orders, changes)]
        fields = schemas.ORDER_STATE.fieldNames()
        if changes is None:
            return orders.select(fields)
        in_order = F.array_position(F.array(*map(F.lit, places)), F.col("place"))
        newest = changes.groupBy("order_id").agg(F.max_by(F.struct(*fields[1:]), in_order).alias("o")).select("order_id", "o.*")
        return orders.join(newest.select("order_id"), "order_id", "left_anti").select(fields).unionByName(newest)

    def all_states(self, orders: DataFrame, since: int) -> DataFrame:
        """Orders as they stood after decision ``since``, and every state that later commits gave them."""
        changes, fields = self._later(since)[1], schemas.ORDER_STATE.fieldNames()
        return orders.select(fields) if changes is None else orders.select(fields).unionByName(changes.select(fields))

    def facts(self, upto: int | None = None) -> DataFrame:
        return fact_rows(self.orders(upto))

    def find_orders(self, order_ids: list[str]) -> DataFrame:
        """The current rows of a few orders; Bloom filters spare reading most of the snapshot."""
        return self.orders().where(F.col("order_id").isin(order_ids))

    # Writes ------------------------------------------------------------------------------

    def write(self, rows: DataFrame, name: str, place: str | None = None) -> None:
        """Store rows at a place that holds none yet, or append a small table's as one file."""
        if place is None:
            rows.coalesce(1).write.mode("append").parquet(self._path(name))
        else:
            rows.write.parquet(self._path(name, f"place={place}"))

    @staticmethod
    def new_place() -> str:
        return f"p{uuid.uuid4().hex}"

    def create_tables(self) -> None:
        """Create the stored tables, empty, where they are missing."""
        for name, schema in _PLACED.items():
            self.write(self.spark.createDataFrame([], schema), name, self.new_place())
        self.write(self.spark.createDataFrame([], schemas.DECISION), "decisions")

    def store_batch(self, place: str, lines: DataFrame, changes: DataFrame | None, orders: DataFrame) -> int:
        """Write all that deliveries add, not yet visible; returns the number of changed orders."""
        self.write(lines.select(schemas.RAW_SALES.fieldNames()), "raw_sales", place)
        if changes is not None:
            self.write(changes.select(schemas.CUSTOMER_HISTORY.fieldNames()), "customer_changes", place)
        self.write(orders.select(schemas.ORDER_CHANGE.fieldNames()), "order_changes", place)
        return self.spark.read.schema(schemas.ORDER_CHANGE).parquet(self._path("order_changes", f"place={place}")).count()

    def decide(self, decisions: list[dict], place: str | None = None, changed: int = 0) -> None:
        """Record decisions, numbered on from the last; what was written at ``place`` becomes visible."""
        if decisions:
            self.write(self.spark.createDataFrame(pa.Table.from_pylist(decisions), schemas.DECISION), "decisions")
        if place is not None:
            self.commits().append(Row(place=place, seq=max(d["seq"] for d in decisions), changed=changed))

    def write_snapshot(self, orders: DataFrame, seq: int) -> None:
        place = self.new_place()
        ordered = orders.select(schemas.ORDER_STATE.fieldNames()).sortWithinPartitions("order_id")
        ordered.write.option("parquet.bloom.filter.enabled#order_id", "true").option("parquet.bloom.filter.adaptive.enabled", "true").parquet(self._path("snapshots", f"place={place}"))
        n = self.spark.read.schema(schemas.ORDER_STATE).parquet(self._path("snapshots", f"place={place}")).count()
        self.write(self.spark.createDataFrame([(seq, place, n)], _SNAPSHOT), "snapshot_log")
        self._snapshots = None

    def snapshot_if_due(self) -> bool:
        """Write a snapshot if enough changed since the last one; tells whether it did."""
        last = self.snapshots()[-1]
        since = [c for c in self.commits() if c.seq > last.seq]
        due = len(since) >= SNAPSHOT_COMMITS or 3 * sum(c.changed for c in since) > max(last.orders, 100_000)
        if due:
            self.write_snapshot(self.orders(), since[-1].seq)
        return due
