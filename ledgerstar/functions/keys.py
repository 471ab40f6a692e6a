"""Deterministic keys and fingerprints as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_key(customer_id: Column, valid_from: Column) -> Column:
    """Surrogate key of a customer version: lower-case hex MD5 of ``id|YYYY-MM-DD``.

    ``concat`` (not ``concat_ws``) so a null part gives a null key instead of being skipped.
    The region plays no part, so a version keeps its key whatever its attributes.
    """
    return F.md5(F.concat(customer_id, F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd")))


def revenue_cents(quantity: Column, unit_price_cents: Column) -> Column:
    """Exact 64-bit revenue of one order line: widened before multiplying."""
    return quantity.cast("bigint") * unit_price_cents.cast("bigint")


def exact_sum(col: Column) -> Column:
    """Sum of bigint cents without overflow on the way (accumulated as decimal(38,0))."""
    return F.sum(col.cast("decimal(38,0)"))


def as_bigint(col: Column) -> Column:
    """Narrow an exact decimal total back to bigint; ANSI mode raises if it does not fit."""
    return col.cast("bigint")
