"""ledgerstar: a Spark-native loader and reporting library for a reconciled sales star schema.

Batches of changing order records arrive as delivered text files.  The library validates and
fingerprints each delivery, skips replays, refuses conflicting versions, keeps the latest
version of every order, attaches the customer region that was valid on the order date
(SCD Type 2), upserts exact integer-cent facts and publishes a batch only when six
reconciliation checks are all zero.  Reports such as the regional revenue ranking run on the
result.

Every operator is a plain DataFrame transformation; jobs compose them and write Parquet.
"""

__version__ = "0.1.0"
