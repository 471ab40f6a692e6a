"""Typed reads of the warehouse tables and delivery feeds.

Every read passes an explicit schema, so a file with unexpected columns fails instead of
being reinterpreted, and Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerstar import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its fixed schema."""
    schema = schemas.TABLE_SCHEMAS[name.removeprefix("branch_")]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like :func:`read_table`, and empty where the table was never stored."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class WarehouseState:
    """The stored state a load works against.

    ``order_history`` may hold rows of batches that were written but never committed; use
    :func:`committed_rows` (or :attr:`raw_sales`) to see only committed ones.
    """

    order_history: DataFrame
    customer_history: DataFrame
    batch_ledger: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame

    @property
    def raw_sales(self) -> DataFrame:
        return committed_rows(self.order_history, self.batch_ledger)


@dataclass(frozen=True)
class Feeds:
    """Delivered files that have not been loaded yet, as text lines.

    ``fingerprints`` holds those of the files' own bytes; without it, they follow from the lines."""

    deliveries: DataFrame
    order_feed: DataFrame
    change_feed: DataFrame
    fingerprints: DataFrame | None = None


def read_state(spark: SparkSession, folder: str) -> WarehouseState:
    return WarehouseState(
        order_history=read_or_empty(spark, folder, "order_history"),
        customer_history=read_or_empty(spark, folder, "customer_history"),
        batch_ledger=read_or_empty(spark, folder, "batch_ledger"),
        dim_product=read_or_empty(spark, folder, "dim_product"),
        dim_store=read_or_empty(spark, folder, "dim_store"),
    )


def read_feeds(spark: SparkSession, folder: str, prefix: str = "") -> Feeds:
    """The feeds in ``folder``; ``prefix`` is ``branch_`` for the deliveries of branches."""
    return Feeds(*[read_table(spark, folder, f"{prefix}{name}") for name in ("deliveries", "order_feed", "change_feed")])


def committed_rows(order_history: DataFrame, batch_ledger: DataFrame) -> DataFrame:
    """Raw sales rows of committed batches only (batch_hash recorded in the ledger).

    A left-semi join: the ledger holds one row per batch, so adaptive execution broadcasts
    it once it has measured it, and the raw table is scanned once without a shuffle.
    """
    return order_history.join(batch_ledger.select("batch_hash"), "batch_hash", "left_semi").select(
        *schemas.RAW_SALES.fieldNames()
    )
