"""Customer changes from full lists, for sources that send all customers now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes_between_lists(lists: DataFrame) -> DataFrame:
    """Effective-dated changes from full customer lists (``list_day``, ``customer_id``, ``region``).

    A customer gives a row when first listed, and whenever the region differs from that in the last
    list that names the customer.  Changes undone before the next list leave no row.  Repeated lines
    count once; if a list gives a customer several regions, the smallest counts, null first.  The
    first three columns are customer history that :func:`scd2_customer_dimension` takes."""
    listed = lists.groupBy("customer_id", "list_day").agg(F.min(F.struct("region")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("customer_id").orderBy("list_day"))  # one row a list
    found = listed.withColumn("before", before).where(F.col("before").isNull() | ~F.col("now.region").eqNullSafe(F.col("before.region")))
    return found.select("customer_id", "now.region", F.col("list_day").alias("valid_from"), F.col("before.region").alias("previous_region"))
