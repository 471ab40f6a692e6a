"""Loading jobs: seed, initialise, load deliveries all-or-nothing, restart, and report.

``load_deliveries`` is the main entry point.  Deliveries are validated and fingerprinted in
one parallel pass; their checks against the starting state (stored conflicts, repeated
history keys) are also computed once for all of them.  Deliveries are then judged in arrival
order, each against the state the earlier ones left, by the few orders it can touch.  One that
passes writes its lines and the orders it changed, and becomes visible with the decision on it.

A decision is stored no later than the next change to the warehouse.  So a load that stopped
goes on as if it had not: decided deliveries are not judged again, and the first undecided one
finds the state in which it would have been judged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerstar import schemas
from ledgerstar.operators import dimensions, merge, quality, reports
from ledgerstar.operators.facts import fact_customer_join
from ledgerstar.plans.candidates import Intake, delivery_load_alone, duplicate_history_deliveries, stored_conflict_deliveries
from ledgerstar.session import checkpoint_root, materialize, scratch_path
from ledgerstar.sources.files import file_feeds
from ledgerstar.sources.tables import Feeds, WarehouseState, read_feeds, read_state
from ledgerstar.sources.warehouse import Warehouse

#: So many order ids are sent to every task; more are merged.
FEW_ORDERS = 300_000


def open_warehouse(spark: SparkSession, folder: str | None = None, root: str | None = None) -> Warehouse:
    """The warehouse at ``root`` (by default a fresh place in the shared scratch folder).

    It starts from the stored tables in ``folder``; without one, from the seeds stored at ``root``
    by :func:`seed_dimensions`.  Opening it first creates its tables and stores the starting orders."""
    root = root or scratch_path(spark, "warehouse")
    if folder is None:
        seeds = seed_location(spark, root)
        if seeds is None:
            raise ValueError("store the seeds first, or name a folder with stored tables")
        read = lambda name: spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{seeds}/{name}")
        nothing = {n: spark.createDataFrame([], schemas.TABLE_SCHEMAS[n]) for n in ("order_history", "batch_ledger")}
        state = WarehouseState(**nothing, **{n: read(n) for n in ("customer_history", "dim_product", "dim_store")})
    else:
        state = read_state(spark, folder)
    wh = Warehouse(spark, root, state)
    if not wh.is_open():
        wh.create_tables()
        wh.write_snapshot(merge.current_orders(state.raw_sales, state.customer_history, state.dim_product, state.dim_store), 0)
    return wh


def _by_delivery(spark: SparkSession, rows: DataFrame, key: str, purpose: str) -> Callable[[list[int]], DataFrame]:
    """Store rows by delivery, and return how to read those of some deliveries that have any."""
    path = scratch_path(spark, purpose)
    rows.repartitionByRange("delivery_id", key).write.partitionBy("delivery_id").parquet(path)

    def read(ids: list[int]) -> DataFrame:
        if not ids:
            return spark.createDataFrame([], rows.schema)
        return spark.read.option("basePath", path).schema(rows.schema).parquet(*[f"{path}/delivery_id={i}" for i in ids])

    return read


def _disputed(spark: SparkSession, rows: DataFrame, key: list[str], value: list[str]) -> DataFrame:
    """Keys that several deliveries give, with different values unless ``value`` is empty."""
    what = F.struct(*value) if value else F.col("delivery_id")
    several = rows.groupBy(*key).agg(F.min(what).alias("_least"), F.max(what).alias("_most")).where("_least != _most").select(key)
    return materialize(spark, rows.join(several, key, "left_semi").select("delivery_id", *key, F.struct(F.lit(0), *value).alias("value")).distinct(), "disputed")


def _clashes(disputed: DataFrame, key: list[str], differ: bool, delivery: int, loaded: list[int]) -> bool:
    own = disputed.where(F.col("delivery_id") == delivery).select(*key, F.col("value").alias("own"))
    theirs = disputed.where(F.col("delivery_id").isin(loaded))
    return not own.join(theirs, key).where(F.col("own") != F.col("value") if differ else F.lit(True)).isEmpty()


def load_feeds(wh: Warehouse, feeds: Feeds, waves: Callable[[Intake], DataFrame] | None = None, again: DataFrame | None = None) -> DataFrame:
    """Decide on every delivery of ``feeds`` that has no decision yet, and on those in ``again``.

    Returns an outcome for each delivery (delivery_id, batch_hash, status, reason, rows): what was
    decided now or earlier, except that one loaded earlier is a replay now.  ``waves`` may give a
    ``wave`` to each delivery; those of a wave are judged side by side."""
    spark, before = wh.spark, wh.latest_decisions()
    known = before if again is None else before.join(again, "delivery_id", "left_anti")
    todo = feeds.deliveries.join(known, "delivery_id", "left_anti")
    first = wh.last_decision() + 1
    files = lambda kind: todo.select(F.col(f"{kind}_file").alias("file_name"))
    own = Feeds(todo, feeds.order_feed.join(files("sales"), "file_name", "left_semi"), feeds.change_feed.join(files("changes"), "file_name", "left_semi"), feeds.fingerprints)
    if not todo.isEmpty():
        _load(wh, Intake(spark, own), first, waves)
    loaded_before = (F.col("seq") < first) & (F.col("status") == "loaded")
    return (
        wh.latest_decisions()
        .join(feeds.deliveries.select("delivery_id"), "delivery_id", "left_semi")
        .select(
            "delivery_id",
            "batch_hash",
            F.when(loaded_before, "replayed").otherwise(F.col("status")).alias("status"),
            "reason",
            F.when(loaded_before, 0).otherwise(F.col("rows")).alias("rows"),
        )
    )


def _load(wh: Warehouse, intake: Intake, seq: int, waves: Callable[[Intake], DataFrame] | None) -> None:
    spark, start, summary = wh.spark, wh.state(), intake.summary
    considered = intake.passing_scans.select("delivery_id")
    lines_all = intake.lines.join(considered, "delivery_id", "left_semi")
    changes_all = materialize(spark, intake.changes.join(considered, "delivery_id", "left_semi"), "changes")
    versions, keys = ["order_id", "updated_at"], ["customer_id", "valid_from"]
    disputed_versions = _disputed(spark, lines_all, versions, schemas.PAYLOAD_FIELDS)
    disputed_keys = _disputed(spark, changes_all, keys, [])
    marks = {
        "_replay": summary.join(start.batch_ledger.select("batch_hash"), "batch_hash", "left_semi").select("delivery_id"),
        "_conflict": stored_conflict_deliveries(lines_all, start.raw_sales),
        "_duplicate": duplicate_history_deliveries(changes_all, start.customer_history),
        "_disputed_version": disputed_versions.select("delivery_id").distinct(),
        "_disputed_key": disputed_keys.select("delivery_id").distinct(),
        "_changes": changes_all.select("delivery_id").distinct(),
    }
    flagged = reduce(lambda d, m: d.join(m[1].withColumn(m[0], F.lit(True)), "delivery_id", "left"), marks.items(), summary)
    flagged = flagged.withColumn("wave", F.monotonically_increasing_id()) if waves is None else flagged.join(waves(intake), "delivery_id", "left").fillna(1, "wave")
    # The delivery list: one row for each delivered pair of files.
    plan = flagged.orderBy("arrived_at", "delivery_id").collect()
    groups: dict[int, list[Row]] = {}
    for d in plan:
        groups.setdefault(d.wave, []).append(d)
    lines_of = _by_delivery(spark, lines_all, "order_id", "lines-by-delivery")
    changes_of = _by_delivery(spark, changes_all, "customer_id", "changes-by-delivery")

    missing = merge.missing_counts(wh.orders()).first().asDict()
    history = start.customer_history
    last_commit = lambda: wh.commits()[-1].seq if wh.commits() else 0
    # The orders that any of these deliveries can touch, so that judging one does not read all orders.
    near, since = wh.orders(), last_commit()
    if len(groups) > 1:
        reached = merge.reached_orders(near, lines_all, changes_all)
        near = materialize(spark, near.join(reached.hint("merge"), "order_id", "left_semi"), "orders-within-reach")
    loaded, hashes, pending = [], set(), []  # by this call; earlier ones are in the starting state

    def decide(d: Row, status: str, reason: str | None = None, place: str | None = None, changed: int = 0) -> None:
        nonlocal seq
        pending.append(
            {"seq": seq, "delivery_id": d.delivery_id, "batch_hash": d.batch_hash, "status": status, "reason": reason}
            | {"rows": d.lines if status == "loaded" else 0, "source_name": (d.sales_file or "").rpartition("/")[2], "place": place, "changed_orders": changed, "wave": d.wave if waves else None}
        )
        seq += 1

    def stands_against(d: Row) -> str | None:
        if d._conflict or (d._disputed_version and loaded and _clashes(disputed_versions, versions, True, d.delivery_id, loaded)):
            return "stored_conflict"
        if d._duplicate or (d._disputed_key and loaded and _clashes(disputed_keys, keys, False, d.delivery_id, loaded)):
            return "duplicate_history"
        return None

    for wave in sorted(groups) if waves else groups:
        passing = []
        for d in groups[wave]:
            if d.sales_reason or d.change_reason:
                decide(d, "rejected", d.sales_reason or d.change_reason)
            elif d._replay or d.batch_hash in hashes:
                decide(d, "replayed")
            elif reason := stands_against(d):
                decide(d, "rejected", reason)
            else:
                passing.append(d)
        if not passing:
            continue
        lines = lambda ds: lines_of([d.delivery_id for d in ds if d.lines])
        changes = lambda ds: changes_of([d.delivery_id for d in ds if d._changes])
        reached, n = merge.reached_orders(wh.all_states(near, since), lines(passing), changes(passing)), sum(d.lines for d in passing)
        if any(d._changes for d in passing):
            reached = materialize(spark, reached, "reached-orders")
            n = reached.count()
        reached = F.broadcast(reached) if n <= FEW_ORDERS else reached.hint("merge")
        touched = merge.touched_orders(wh.carried_on(near, since, only=reached), history, lines(passing), changes(passing), start.dim_product, start.dim_store)
        touched = materialize(spark, touched, "touched-orders")
        deltas = {r.delivery_id: r for r in merge.missing_deltas(touched).collect()}
        # Facts are rows of current orders, so their number and revenue differ only by orders that lack a customer version.
        fails = lambda d: any(n + (deltas[d.delivery_id][name] if d.delivery_id in deltas else 0) for name, n in missing.items())
        good = [d for d in passing if not fails(d)]
        for d in passing:
            if d not in good:
                decide(d, "rejected", "quality_gate")
        if good:
            place, ids = wh.new_place(), [d.delivery_id for d in good]
            some_changes = any(d._changes for d in good)
            orders = merge.changed_only(touched.where(F.col("delivery_id").isin(ids)))
            changed = wh.store_batch(place, lines(good), changes(good) if some_changes else None, orders)
            for d in good:
                decide(d, "loaded", None, place, changed if d is good[0] else 0)
            wh.decide(pending, place, changed)
            pending.clear()
            missing = {name: n + sum(deltas[i][name] for i in ids if i in deltas) for name, n in missing.items()}
            loaded += ids
            hashes |= {d.batch_hash for d in good}
            if some_changes:
                history = wh.state().customer_history
            if wh.snapshot_if_due() and len(groups) > 1:
                near, since = materialize(spark, wh.carried_on(near, since), "orders-within-reach"), last_commit()
    wh.decide(pending)


def load_deliveries(spark: SparkSession, folder: str, root: str | None = None, only: list[int] | None = None) -> tuple[Warehouse, DataFrame]:
    """Load every delivery in ``folder`` (or the ``only`` ones) in arrival order, each all-or-nothing;
    return the warehouse and one outcome row per delivery.

    Deliveries are judged against the warehouse as it stands, so loading them in several
    calls gives the same outcomes and facts as loading them in one.  A call after a stop goes
    on where that one ended."""
    wh = open_warehouse(spark, folder, root)
    feeds = read_feeds(spark, folder)
    if only is not None:
        feeds = Feeds(feeds.deliveries.filter(F.col("delivery_id").isin(only)), feeds.order_feed, feeds.change_feed)
    return wh, load_feeds(wh, feeds)


def load_files(spark: SparkSession, files: str, arrivals: DataFrame, root: str) -> tuple[Warehouse, DataFrame]:
    """Load delivered CSV files into the lasting warehouse at ``root``, which starts from its own seeds.

    ``arrivals`` names the deliveries to load (``delivery_id``, ``arrived_at``); their files lie in
    ``files`` as :mod:`ledgerstar.sources.files` says.  Calls in different processes go on from what
    the earlier ones stored, so one call for each delivery equals one for all."""
    wh = open_warehouse(spark, root=root)
    feeds = file_feeds(spark, files, arrivals)
    feeds = replace(feeds, deliveries=materialize(spark, feeds.deliveries, "delivered-files"), fingerprints=materialize(spark, feeds.fingerprints, "fingerprints"))
    return wh, load_feeds(wh, feeds)


def delivery_load(spark: SparkSession, folder: str, delivery_id: int | None = None, root: str | None = None) -> DataFrame:
    """Load one delivery into the warehouse at ``root``, all-or-nothing, and return its outcome.

    By default it is the first in arrival order."""
    return load_deliveries(spark, folder, root, only=[_first_delivery(spark, folder) if delivery_id is None else delivery_id])[1]


def _first_delivery(spark: SparkSession, folder: str) -> int:
    return read_feeds(spark, folder).deliveries.orderBy("arrived_at", "delivery_id").first()["delivery_id"]


def load_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Main entry point: load every delivery in arrival order; one outcome per delivery."""
    return load_deliveries(spark, folder)[1]


def load_restart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Go on with a load that stopped: rows of batches that were written but never committed
    are ignored, and deliveries without a decision are judged, as if nothing had happened.

    ``root`` is the stopped load's warehouse; without it, only the stored tables hold traces
    of a stopped load."""
    return load_deliveries(spark, folder, root)[1]


def final_model(wh: Warehouse) -> tuple[WarehouseState, DataFrame, DataFrame, DataFrame]:
    """The stored state, current orders, customer versions and facts of a warehouse."""
    state = wh.state()
    staging = wh.orders().select(schemas.STAGING_SALES.fieldNames())
    return state, staging, dimensions.scd2_customer_dimension(state.customer_history), wh.facts()


def run_report_of(spark: SparkSession, wh: Warehouse, outcomes: DataFrame, order: DataFrame) -> DataFrame:
    """One-row run report: batch outcomes in processing order, fact totals, the six checks
    on the final state and the regional revenue ranking."""
    state, staging, dim, facts = final_model(wh)
    sources = order.select("delivery_id", "arrived_at", F.col("sales_file").alias("source"))
    batches = (
        outcomes.join(sources, "delivery_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "arrived_at",
                        "delivery_id",
                        "source",
                        "status",
                        "rows",
                        "batch_hash",
                    )
                )
            ).alias("_b")
        )
        .select(
            F.transform(
                "_b",
                lambda b: F.struct(
                    b["delivery_id"].alias("delivery_id"),
                    b["source"].alias("source"),
                    b["status"].alias("status"),
                    b["rows"].alias("rows"),
                    b["batch_hash"].alias("batch_hash"),
                ),
            ).alias("batches")
        )
    )
    totals = reports.fact_totals(facts)
    checks = quality.state_checks(staging, facts, dim, state.dim_product, state.dim_store)
    qmap = checks.agg(F.map_from_entries(F.collect_list(F.struct("check_name", "failures"))).alias("quality"))
    ranked = reports.regional_revenue_rank(fact_customer_join(facts, dim))
    regional = ranked.agg(
        F.sort_array(F.collect_list(F.struct("revenue_rank", "region", "orders", "revenue_cents"))).alias("_r")
    ).select(
        F.transform(
            "_r",
            lambda r: F.struct(
                r["region"].alias("region"),
                r["orders"].alias("orders"),
                r["revenue_cents"].alias("revenue_cents"),
                r["revenue_rank"].alias("rank"),
            ),
        ).alias("regional_sales")
    )
    k = F.lit(1)
    report = (
        batches.withColumn("_k", k)
        .join(totals.withColumn("_k", k), "_k")
        .join(qmap.withColumn("_k", k), "_k")
        .join(regional.withColumn("_k", k), "_k")
        .select("batches", "fact_rows", "revenue_cents", "quality", "regional_sales")
    )
    document = F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})  # a null region stays named
    report.select(document).coalesce(1).write.text(f"{wh.root}/run_reports/{uuid.uuid4().hex}")
    return report


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery, then summarise the run as one document (also written as JSON)."""
    wh, outcomes = load_deliveries(spark, folder)
    return run_report_of(spark, wh, outcomes, read_feeds(spark, folder).deliveries)


def run_evidence_append(spark: SparkSession, folder: str, evidence_table: str | None = None) -> DataFrame:
    """Append a timestamped, queryable copy of the run report to the evidence table.

    The table at ``evidence_table`` outlives the run: every run adds one row to it.  By default
    it lies in the session's shared folder."""
    wh, outcomes = load_deliveries(spark, folder)
    report = run_report_of(spark, wh, outcomes, read_feeds(spark, folder).deliveries)
    evidence = report.select(
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("verified_at"),
        F.parse_json(F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})).alias("report"),
    )
    path = evidence_table or f"{checkpoint_root(spark)}/ledgerstar/run_evidence"
    evidence.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def state_diff(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Counts and fact rows before and after loading one delivery (the first in arrival
    order by default); a replayed or rejected delivery leaves every item unchanged.

    The warehouse keeps what a delivery changed, so the fact tables are not compared."""
    wh, _ = load_deliveries(spark, folder, only=[_first_delivery(spark, folder) if delivery_id is None else delivery_id])
    counts = lambda state: quality.table_counts(state.raw_sales, state.customer_history, state.batch_ledger)
    tables = counts(wh.initial).withColumnRenamed("rows", "before_value").join(counts(wh.state()).withColumnRenamed("rows", "after_value"), "table_name")
    changed = wh.order_changes().agg(F.count_if(F.col("change") != "new").alias("gone"), F.count("change").alias("written"))
    facts = wh.facts(0).agg(F.count("*").alias("n")).join(changed)  # one row each
    items = tables.unionByName(facts.select(F.lit("facts").alias("table_name"), F.col("n").alias("before_value"), (F.col("n") + F.col("written") - F.col("gone")).alias("after_value")))
    items = items.unionByName(changed.select(F.lit("fact_rows_differing").alias("table_name"), F.col("gone").alias("before_value"), F.col("written").alias("after_value")))
    same = F.when(F.col("table_name") == "fact_rows_differing", F.col("after_value") == 0).otherwise(F.col("before_value") == F.col("after_value"))
    return items.select(F.col("table_name").alias("item"), F.col("before_value").cast("bigint"), F.col("after_value").cast("bigint"), same.alias("unchanged"))


def _first_passing(intake: Intake, folder: str, condition: str) -> int | None:
    outcomes = delivery_load_alone(intake.spark, folder, intake)
    order = intake.feeds.deliveries.select("delivery_id", "arrived_at")
    row = outcomes.join(order, "delivery_id").filter(condition).orderBy("arrived_at", "delivery_id").first()
    return None if row is None else int(row["delivery_id"])


def _append(spark: SparkSession, folder: str, delivery_id: int | None, condition: str, table: str) -> DataFrame:
    """A stored table with the rows of one delivery, written to a place of their own.

    The delivery is by default the first in arrival order that meets ``condition``.  A batch that the
    ledger names was appended when it was loaded, and adds nothing."""
    intake, state = Intake(spark, read_feeds(spark, folder)), read_state(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), state)
    stored, rows = {"raw_sales": (state.raw_sales, intake.lines), "customer_changes": (state.customer_history, intake.changes)}[table]
    chosen = intake.summary.where(condition if delivery_id is None else F.col("delivery_id") == delivery_id)
    d = chosen.orderBy("arrived_at", "delivery_id").first()
    if d is None or not state.batch_ledger.where(F.col("batch_hash") == d.batch_hash).isEmpty():
        return stored
    place = wh.new_place()
    wh.write(rows.where(F.col("delivery_id") == d.delivery_id).select(stored.columns), table, place)
    return stored.unionByName(spark.read.schema(stored.schema).parquet(f"{wh.root}/{table}/place={place}"))


def raw_sales_append(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Raw sales after appending one delivery's lines under its batch hash (by default the first
    delivery, in arrival order, whose sales file passes its scan).  A batch is never added twice."""
    return _append(spark, folder, delivery_id, "sales_reason IS NULL", "raw_sales")


def customer_history_append(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """Customer history after appending one delivery's change records (by default the first
    delivery with a valid change file).  A batch is never added twice."""
    return _append(spark, folder, delivery_id, "changes_file IS NOT NULL AND change_reason IS NULL", "customer_changes")


def batch_ledger_append(spark: SparkSession, folder: str, delivery_id: int | None = None) -> DataFrame:
    """The ledger after recording one delivery that passed every load check (the first such
    delivery in arrival order, by default); a hash already recorded is never added again."""
    intake = Intake(spark, read_feeds(spark, folder))
    if delivery_id is None:
        delivery_id = _first_passing(intake, folder, "status = 'loaded'")
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), read_state(spark, folder))
    d = intake.summary.filter(F.col("delivery_id") == delivery_id).first()
    if d is not None and wh.ledger().where(F.col("batch_hash") == d.batch_hash).isEmpty():
        wh.decide([{"seq": 1, "delivery_id": delivery_id, "batch_hash": d.batch_hash, "status": "loaded", "reason": None, "rows": d.lines, "source_name": d.sales_file, "place": None, "changed_orders": 0, "wave": None}])
    return wh.ledger()


def seed_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the product, store and customer seeds once.

    Fails, storing nothing, if a seed key repeats.  Does nothing if seeds are already stored.
    Each attempt writes to a place of its own; a last row that names the place makes all three
    tables valid at once, so an interrupted attempt leaves nothing that counts.
    """
    state = read_state(spark, folder)
    root = root or scratch_path(spark, "warehouse")
    seeds = {"customer_history": state.customer_history, "dim_store": state.dim_store, "dim_product": state.dim_product}
    if seed_location(spark, root) is not None:
        return spark.createDataFrame([(name, 0) for name in seeds], "table_name string, rows_written bigint")
    if not dimensions.seed_key_check(state.dim_product, state.dim_store, state.customer_history).isEmpty():
        raise ValueError("seed keys repeat; nothing was stored")
    place = f"{root}/seed/{uuid.uuid4().hex}"
    written = []
    for name, df in seeds.items():
        df.write.parquet(f"{place}/{name}")
        written.append((name, spark.read.parquet(f"{place}/{name}").count()))
    spark.createDataFrame([(place,)], "place string").coalesce(1).write.mode("overwrite").parquet(f"{root}/seed_place")
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def seed_location(spark: SparkSession, root: str) -> str | None:
    """Where the complete seeds of the warehouse at ``root`` lie, or None."""
    try:
        row = spark.read.schema("place string").parquet(f"{root}/seed_place").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row[0]


def warehouse_relations(wh: Warehouse) -> dict[str, DataFrame]:
    """Every relation of the layered warehouse over the stored state; derived ones are
    lazy views, so an empty warehouse still answers every query (with no rows)."""
    state, staging, dim, facts = final_model(wh)
    return {
        "raw.batches": state.batch_ledger,
        "raw.sales": state.raw_sales,
        "raw.customer_history": state.customer_history,
        "staging.sales": staging,
        "marts.dim_customer": dim,
        "marts.dim_date": dimensions.dim_date(staging),
        "marts.dim_product": state.dim_product,
        "marts.dim_store": state.dim_store,
        "marts.fact_sales": facts,
    }


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create (or reopen) the warehouse over the stored state and list its relations with
    column and row counts.  Running it again reuses the same starting snapshots.  Stored
    tables that ``folder`` lacks are empty."""
    root = scratch_path(spark, "warehouse")
    open_warehouse(spark, folder, root)
    wh = open_warehouse(spark, folder, root)
    rels = warehouse_relations(wh)
    for name, df in rels.items():
        df.createOrReplaceTempView(name.replace(".", "_"))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.lit(len(df.columns)).cast("int").alias("column_count"), "rows"
        )
        for name, df in rels.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
