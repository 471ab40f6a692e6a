"""Reporting and modelling queries over a committed warehouse state.

Each public function takes ``(spark, folder)``, reads the stored tables in ``folder`` and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results as plain SQL over
the stored tables (registered as views under their names); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.keys import as_bigint, exact_sum
from ledgerstar.operators import dimensions, facts, growth, merge, quality, reports, versions
from ledgerstar.plans.model import Model, build_model
from ledgerstar.session import materialize
from ledgerstar.sources.tables import read_feeds, read_state

# Default parameters of the parameterised reports.
TOP_CUSTOMERS_K = 100
REGION_AS_OF = dt.date(2025, 1, 1)


def model(spark: SparkSession, folder: str) -> Model:
    return build_model(read_state(spark, folder))


# Shared definitions of the reference SQL: committed rows, current versions, customer
# versions, facts and facts with their historical region.
MODEL_SQL = """
WITH committed AS (
  SELECT * FROM order_history WHERE batch_hash IN (SELECT batch_hash FROM batch_ledger)
),
staging AS (  -- versions that no newer one of their order replaces
  SELECT DISTINCT * EXCLUDE (batch_hash) FROM committed mine
  WHERE NOT EXISTS (
    FROM committed other WHERE other.order_id = mine.order_id
    AND (other.updated_at > mine.updated_at OR other.updated_at = mine.updated_at AND other.batch_hash > mine.batch_hash))
),
dim_customer AS (  -- a version ends where the customer's next one begins
  SELECT md5(concat_ws('|', known.customer_id, strftime(known.valid_from, '%Y-%m-%d'))) AS customer_key,
         known.customer_id, known.region, known.valid_from, coalesce(min(later.valid_from), DATE '9999-12-31') AS valid_to
  FROM customer_history known LEFT JOIN customer_history later
    ON later.customer_id = known.customer_id AND later.valid_from > known.valid_from
  GROUP BY ALL
),
facts AS (
  SELECT order_id, order_date AS date_key,
         md5(concat_ws('|', staging.customer_id, strftime(known.valid_from, '%Y-%m-%d'))) AS customer_key,
         product_id, store_id, quantity, unit_price_cents,
         quantity::BIGINT * unit_price_cents AS revenue_cents, updated_at
  FROM staging ASOF JOIN customer_history known
    ON staging.customer_id = known.customer_id AND staging.order_date >= known.valid_from
),
fact_regions AS (
  SELECT f.order_id, f.customer_key, c.customer_id, c.region, f.date_key AS order_date,
         f.revenue_cents, f.quantity
  FROM facts f JOIN dim_customer c ON f.customer_key = c.customer_key
)
"""


def latest_order_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every committed order."""
    return model(spark, folder).staging


LATEST_ORDER_VERSION_SQL = MODEL_SQL + "SELECT * FROM staging"


def scd2_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions with half-open validity intervals and MD5 surrogate keys."""
    return model(spark, folder).dim_customer


SCD2_CUSTOMER_DIMENSION_SQL = MODEL_SQL + "SELECT customer_key, customer_id, region, valid_from, valid_to FROM dim_customer"


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order dates of current orders with calendar parts."""
    return dimensions.dim_date(model(spark, folder).staging)


DIM_DATE_SQL = MODEL_SQL + """
SELECT DISTINCT order_date AS date_key, CAST(year(order_date) AS INTEGER) AS calendar_year,
       CAST(month(order_date) AS INTEGER) AS calendar_month, CAST(day(order_date) AS INTEGER) AS day_of_month
FROM staging"""


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every current order with the customer version valid on its order date."""
    m = model(spark, folder)
    return dimensions.point_in_time_join(m.staging, m.dim_customer)


POINT_IN_TIME_JOIN_SQL = MODEL_SQL + """
SELECT s.order_id, s.order_date, s.customer_id, c.customer_key, c.region, c.valid_from, c.valid_to
FROM staging s JOIN dim_customer c
  ON s.customer_id = c.customer_id AND s.order_date >= c.valid_from AND s.order_date < c.valid_to"""


def fact_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table rebuilt from scratch over the committed state, written and read back."""
    return materialize(spark, model(spark, folder).facts, "facts")


FACT_REBUILD_SQL = MODEL_SQL + "SELECT * FROM facts"


def fact_customer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the customer version they are keyed to (historical region)."""
    return model(spark, folder).fact_regions


FACT_CUSTOMER_JOIN_SQL = MODEL_SQL + """
SELECT order_id, customer_key, customer_id, region, order_date, revenue_cents FROM fact_regions"""


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and fact count per historical customer region."""
    return reports.regional_sales(model(spark, folder).fact_regions)


REGIONAL_SALES_SQL = MODEL_SQL + """
SELECT region, COUNT(*) AS orders, CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
FROM fact_regions GROUP BY region"""


def regional_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: regions ranked by revenue, orders counted in their region on the order date."""
    return reports.regional_revenue_rank(model(spark, folder).fact_regions)


# A region's rank is one more than the number of different revenues above its own.
REGIONAL_REVENUE_RANK_SQL = MODEL_SQL + """
, totals AS (SELECT region, count(*) AS orders, sum(revenue_cents)::BIGINT AS revenue_cents FROM fact_regions GROUP BY region)
SELECT t.*, (SELECT count(DISTINCT above.revenue_cents) + 1 FROM totals above WHERE above.revenue_cents > t.revenue_cents)::INTEGER AS revenue_rank
FROM totals t"""


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and orders per product category."""
    m = model(spark, folder)
    return reports.category_revenue(m.facts, m.state.dim_product)


CATEGORY_REVENUE_SQL = MODEL_SQL + """
SELECT p.category, COUNT(*) AS orders, CAST(SUM(f.quantity) AS BIGINT) AS units,
       CAST(SUM(f.revenue_cents) AS BIGINT) AS revenue_cents
FROM facts f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.category"""


def store_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue, with their names."""
    m = model(spark, folder)
    return reports.store_revenue_rank(m.facts, m.state.dim_store)


STORE_REVENUE_RANK_SQL = MODEL_SQL + """
, per_store AS (
  SELECT store_id, COUNT(*) AS orders, CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
  FROM facts GROUP BY store_id
)
SELECT p.store_id, d.store_name, p.orders, p.revenue_cents,
       CAST(DENSE_RANK() OVER (ORDER BY p.revenue_cents DESC) AS INTEGER) AS revenue_rank
FROM per_store p LEFT JOIN dim_store d ON p.store_id = d.store_id"""


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per calendar month of the order date and historical region."""
    return reports.monthly_revenue_by_region(model(spark, folder).fact_regions)


MONTHLY_REVENUE_BY_REGION_SQL = MODEL_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS calendar_year, CAST(month(order_date) AS INTEGER) AS calendar_month,
       region, COUNT(*) AS orders, CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
FROM fact_regions GROUP BY 1, 2, 3"""


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and orders per order date with calendar attributes."""
    return reports.daily_revenue(model(spark, folder).facts)


DAILY_REVENUE_SQL = MODEL_SQL + """
SELECT date_key, CAST(year(date_key) AS INTEGER) AS calendar_year, CAST(month(date_key) AS INTEGER) AS calendar_month,
       CAST(day(date_key) AS INTEGER) AS day_of_month, COUNT(*) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
FROM facts GROUP BY date_key"""


def region_attribution_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region on the order date versus per each customer's current region."""
    m = model(spark, folder)
    current = dimensions.customer_current_region(m.state.customer_history)
    return reports.region_attribution_compare(m.fact_regions, current)


REGION_ATTRIBUTION_COMPARE_SQL = MODEL_SQL + """
, cur AS (
  SELECT customer_id, region FROM customer_history
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1
),
sides AS (
  SELECT region, revenue_cents AS past, 0 AS present FROM fact_regions
  UNION ALL
  SELECT cur.region, 0, f.revenue_cents FROM fact_regions f JOIN cur ON f.customer_id = cur.customer_id
)
SELECT region, SUM(past)::BIGINT AS historical_revenue_cents, SUM(present)::BIGINT AS current_revenue_cents,
       (SUM(present) - SUM(past))::BIGINT AS shift
FROM sides GROUP BY region"""


def customer_current_region(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's current region and the size of its history."""
    return dimensions.customer_current_region(read_state(spark, folder).customer_history)


CUSTOMER_CURRENT_REGION_SQL = """
SELECT customer_id,
       FIRST_VALUE(region) OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS region,
       MAX(valid_from) OVER (PARTITION BY customer_id) AS current_valid_from,
       MIN(valid_from) OVER (PARTITION BY customer_id) AS first_valid_from,
       COUNT(*) OVER (PARTITION BY customer_id) AS versions
FROM customer_history
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) = 1"""


def customer_region_as_of(spark: SparkSession, folder: str, as_of: dt.date = REGION_AS_OF) -> DataFrame:
    """Every customer's version valid on ``as_of``."""
    return dimensions.customer_region_as_of(model(spark, folder).dim_customer, as_of)


CUSTOMER_REGION_AS_OF_SQL = MODEL_SQL + f"""
SELECT customer_id, customer_key, region, valid_from FROM dim_customer
WHERE valid_from <= DATE '{REGION_AS_OF.isoformat()}' AND DATE '{REGION_AS_OF.isoformat()}' < valid_to"""


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = TOP_CUSTOMERS_K) -> DataFrame:
    """The ``k`` customers with the most revenue across all their orders."""
    return reports.top_customers_by_revenue(model(spark, folder).fact_regions, k)


TOP_CUSTOMERS_BY_REVENUE_SQL = MODEL_SQL + f"""
, per_customer AS (
  SELECT customer_id, COUNT(*) AS orders, CAST(SUM(revenue_cents) AS BIGINT) AS revenue_cents
  FROM fact_regions GROUP BY customer_id
)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue_cents DESC, customer_id ASC) AS INTEGER) AS position,
         customer_id, orders, revenue_cents
  FROM per_customer
) WHERE position <= {TOP_CUSTOMERS_K}"""


def fact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total fact count and revenue of the warehouse."""
    return reports.fact_totals(model(spark, folder).facts)


FACT_TOTALS_SQL = MODEL_SQL + """
SELECT COUNT(*) AS fact_rows, CAST(COALESCE(SUM(revenue_cents), 0) AS BIGINT) AS revenue_cents FROM facts"""


def fact_listing_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """All facts with consecutive positions in byte order of order_id."""
    return reports.fact_listing_ordered(model(spark, folder).facts)


FACT_LISTING_ORDERED_SQL = MODEL_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY CAST(order_id AS BLOB)) AS position, order_id, date_key, customer_key,
       revenue_cents, updated_at
FROM facts"""


def order_lookup(spark: SparkSession, folder: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Current quantity, revenue and historical region of the listed orders.

    By default the list is every order id named by a delivered sales line, the orders an
    operator checks after a delivery.
    """
    m = model(spark, folder)
    if order_ids is None:
        order_ids = read_feeds(spark, folder).order_feed.select("order_id").filter(F.col("order_id").isNotNull())
    return reports.order_lookup(m.raw_sales, m.dim_customer, order_ids)


ORDER_LOOKUP_SQL = MODEL_SQL + """
SELECT f.order_id, f.quantity, f.revenue_cents, r.region
FROM facts f LEFT JOIN fact_regions r ON f.order_id = r.order_id
WHERE f.order_id IN (SELECT order_id FROM order_feed)"""


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Fact count and an estimate of distinct customers per historical region."""
    return reports.approx_distinct_customers_by_region(model(spark, folder).fact_regions)


def approx_order_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per historical region."""
    return reports.approx_order_revenue_quantiles(model(spark, folder).fact_regions)


def orders_on_change_date(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders dated exactly on a customer's change date."""
    m = model(spark, folder)
    return dimensions.orders_on_change_date(m.staging, m.dim_customer)


ORDERS_ON_CHANGE_DATE_SQL = MODEL_SQL + """
, v AS (
  SELECT customer_id, region, valid_from,
         LAG(region) OVER (PARTITION BY customer_id ORDER BY valid_from) AS previous_region,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n
  FROM customer_history
)
SELECT s.order_id, s.customer_id, s.order_date, v.region, v.previous_region
FROM staging s JOIN v ON s.customer_id = v.customer_id AND s.order_date = v.valid_from
WHERE v.n > 1"""


def batch_delta_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every committed batch."""
    st = read_state(spark, folder)
    return versions.batch_delta_summary(st.raw_sales, st.batch_ledger)


BATCH_DELTA_SUMMARY_SQL = """
WITH committed AS (
  SELECT * FROM order_history WHERE batch_hash IN (SELECT batch_hash FROM batch_ledger)
),
cur AS (
  SELECT order_id, updated_at, batch_hash FROM committed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_hash DESC) = 1
),
pv AS (SELECT batch_hash, order_id, updated_at, COUNT(*) AS n FROM committed GROUP BY ALL),
pb AS (
  SELECT pv.batch_hash, SUM(n) AS rows, COUNT(*) AS versions,
         COUNT(*) FILTER (WHERE cur.batch_hash = pv.batch_hash) AS current_versions
  FROM pv LEFT JOIN cur ON pv.order_id = cur.order_id AND pv.updated_at = cur.updated_at
  GROUP BY pv.batch_hash
)
SELECT l.batch_hash, CAST(COALESCE(rows, 0) AS BIGINT) AS rows, COALESCE(versions, 0) AS versions,
       CAST(COALESCE(rows, 0) - COALESCE(versions, 0) AS BIGINT) AS repeats,
       COALESCE(current_versions, 0) AS current_versions,
       COALESCE(versions, 0) - COALESCE(current_versions, 0) AS superseded_versions
FROM batch_ledger l LEFT JOIN pb ON l.batch_hash = pb.batch_hash"""


def order_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored order version with copies, batches, currency and payload variants."""
    return versions.order_version_audit(read_state(spark, folder).raw_sales)


ORDER_VERSION_AUDIT_SQL = """
WITH committed AS (
  SELECT * FROM order_history WHERE batch_hash IN (SELECT batch_hash FROM batch_ledger)
)
SELECT order_id, updated_at, COUNT(*) AS copies, COUNT(DISTINCT batch_hash) AS batches,
       updated_at = MAX(MAX(updated_at)) OVER (PARTITION BY order_id) AS is_current,
       COUNT(DISTINCT (order_date, customer_id, product_id, store_id, quantity, unit_price_cents)) AS payload_variants
FROM committed GROUP BY order_id, updated_at"""


def late_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by days between order date and first version stamp."""
    return versions.late_order_profile(read_state(spark, folder).raw_sales)


LATE_ORDER_PROFILE_SQL = MODEL_SQL + """
, first_stamp AS (SELECT order_id, MIN(updated_at) AS f FROM committed GROUP BY order_id),
lagged AS (
  SELECT s.*, CAST(f.f AS DATE) - s.order_date AS lag_days
  FROM staging s JOIN first_stamp f ON s.order_id = f.order_id
)
SELECT CASE WHEN lag_days < 0 THEN 'negative' WHEN lag_days = 0 THEN 'same_day'
            WHEN lag_days <= 6 THEN '1-6' WHEN lag_days <= 30 THEN '7-30'
            WHEN lag_days <= 90 THEN '31-90' WHEN lag_days <= 365 THEN '91-365' ELSE 'over_365' END AS bucket,
       COUNT(*) AS orders, CAST(SUM(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) AS revenue_cents
FROM lagged GROUP BY 1"""


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew as late orders and corrections came in."""
    return growth.revenue_as_known(read_state(spark, folder).raw_sales)


REVENUE_AS_KNOWN_SQL = MODEL_SQL + """,
monthly AS (  -- an order's last version of each month, and the month that replaces it
  SELECT order_id, date_trunc('month', updated_at)::DATE AS since,
         arg_max(struct_pack(d := order_date, cents := quantity::BIGINT * unit_price_cents), (updated_at, batch_hash)) AS v
  FROM committed GROUP BY ALL
),
known AS (
  SELECT order_id, date_trunc('month', v.d)::DATE AS order_month, v.cents AS cents, since,
         coalesce(lead(since) OVER (PARTITION BY order_id ORDER BY since), DATE '9999-12-01') AS until
  FROM monthly
),
cells AS (
  SELECT order_month, since AS known_month FROM known UNION SELECT order_month, until FROM known WHERE until < DATE '9999-12-01'
),
totals AS (
  SELECT c.order_month, c.known_month,
         count(*) FILTER (c.known_month >= since AND c.known_month < until) AS orders,
         coalesce(sum(cents) FILTER (c.known_month >= since AND c.known_month < until), 0) AS revenue_cents,
         coalesce(sum(cents) FILTER (c.known_month > since AND c.known_month <= until), 0) AS earlier_cents
  FROM cells c JOIN known k ON k.order_month = c.order_month GROUP BY ALL
)
SELECT order_month, known_month, orders, revenue_cents, revenue_cents - earlier_cents AS change_cents,
       revenue_cents::DOUBLE / nullif(arg_max(revenue_cents, known_month) OVER (PARTITION BY order_month), 0)::DOUBLE AS share
FROM totals
"""


def orphan_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of batches written but never committed."""
    st = read_state(spark, folder)
    return versions.orphan_batch_rows(st.order_history, st.batch_ledger)


ORPHAN_BATCH_ROWS_SQL = """
SELECT batch_hash, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders,
       MIN(updated_at) AS first_stamp, MAX(updated_at) AS last_stamp
FROM order_history WHERE batch_hash NOT IN (SELECT batch_hash FROM batch_ledger)
GROUP BY batch_hash"""


def ledger_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw rows of every committed batch against its recorded line count."""
    st = read_state(spark, folder)
    return versions.ledger_consistency(st.order_history, st.batch_ledger)


LEDGER_CONSISTENCY_SQL = """
WITH s AS (SELECT batch_hash, COUNT(*) AS n FROM order_history GROUP BY batch_hash)
SELECT l.batch_hash, l.source_name, l.row_count, COALESCE(s.n, 0) AS stored_rows,
       COALESCE(s.n, 0) - l.row_count AS difference, COALESCE(s.n, 0) - l.row_count = 0 AS consistent
FROM batch_ledger l LEFT JOIN s ON l.batch_hash = s.batch_hash"""


def seed_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Seed keys that occur more than once."""
    st = read_state(spark, folder)
    return dimensions.seed_key_check(st.dim_product, st.dim_store, st.customer_history)


SEED_KEY_CHECK_SQL = """
SELECT 'dim_product' AS table_name, product_id AS key_value, COUNT(*) AS occurrences
FROM dim_product GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_store', store_id, COUNT(*) FROM dim_store GROUP BY store_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_history', customer_id || '|' || strftime(valid_from, '%Y-%m-%d'), COUNT(*)
FROM customer_history GROUP BY customer_id, valid_from HAVING COUNT(*) > 1"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of raw sales (committed), customer history and the batch ledger."""
    st = read_state(spark, folder)
    return quality.table_counts(st.raw_sales, st.customer_history, st.batch_ledger)


TABLE_COUNTS_SQL = """
SELECT 'raw_sales' AS table_name,
       (SELECT COUNT(*) FROM order_history WHERE batch_hash IN (SELECT batch_hash FROM batch_ledger)) AS rows
UNION ALL SELECT 'customer_history', (SELECT COUNT(*) FROM customer_history)
UNION ALL SELECT 'batches', (SELECT COUNT(*) FROM batch_ledger)"""


def state_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six reconciliation checks over the warehouse as it stands."""
    m = model(spark, folder)
    return quality.state_checks(m.staging, m.facts, m.dim_customer, m.state.dim_product, m.state.dim_store)


# The six checks of the quality gate over staging and facts.
QUALITY_CHECKS_SQL = """
SELECT 'missing_customer' AS check_name, COUNT(*) AS failures FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE s.customer_id = c.customer_id
                  AND s.order_date >= c.valid_from AND s.order_date < c.valid_to)
UNION ALL
SELECT 'missing_product', COUNT(*) FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE s.product_id = p.product_id)
UNION ALL
SELECT 'missing_store', COUNT(*) FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM dim_store d WHERE s.store_id = d.store_id)
UNION ALL
SELECT unnest(['fact_count', 'revenue_reconciliation', 'duplicate_fact']),
       unnest([abs(ordered.n - sold.n), abs(ordered.cents - sold.cents), sold.repeated])::BIGINT
FROM (SELECT count(*) AS n, coalesce(sum(quantity::HUGEINT * unit_price_cents), 0) AS cents FROM staging) ordered,
     (SELECT coalesce(sum(copies), 0) AS n, coalesce(sum(cents), 0) AS cents, count(*) FILTER (copies > 1) AS repeated
      FROM (SELECT count(*) AS copies, sum(revenue_cents) AS cents FROM facts GROUP BY order_id)) sold"""

STATE_QUALITY_REPORT_SQL = MODEL_SQL + QUALITY_CHECKS_SQL


def expectation_report(
    spark: SparkSession, folder: str, expected: dict[str, int] | None = None
) -> DataFrame:
    """State metrics and quality checks against operator-supplied expectations.

    Without explicit expectations, the operator's figures are taken from the ledger itself:
    committed raw rows should equal the recorded line counts, batches the ledger rows,
    facts and revenue the distinct committed orders and their current revenue, customer
    versions the distinct history keys.
    """
    st = read_state(spark, folder)
    # Stored once, as every figure below reads the orders or their facts.
    orders = materialize(spark, merge.current_orders(st.raw_sales, st.customer_history, st.dim_product, st.dim_store), "resolved-orders")
    fact_table = facts.fact_rows(orders.where(F.col("customer_key").isNotNull()))
    if expected is None:
        expected_df = quality.ledger_expectations(orders, st.customer_history, st.batch_ledger)
    else:
        expected_df = spark.createDataFrame(
            [(k, int(v)) for k, v in expected.items()], "check_name string, expected_value bigint"
        )
    checks = quality.resolved_checks(orders, fact_table)
    return quality.expectation_report(fact_table, st.customer_history, st.raw_sales, st.batch_ledger, checks, expected_df)


EXPECTATION_REPORT_SQL = MODEL_SQL + """
, checks AS (""" + QUALITY_CHECKS_SQL + """),
expected AS (
  SELECT 'fact_rows' AS check_name, (SELECT COUNT(*) FROM staging) AS expected_value
  UNION ALL SELECT 'revenue_cents', (SELECT CAST(SUM(CAST(quantity AS BIGINT) * unit_price_cents) AS BIGINT) FROM staging)
  UNION ALL SELECT 'customer_versions', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, valid_from FROM customer_history))
  UNION ALL SELECT 'raw_sales_rows', (SELECT SUM(row_count) FROM batch_ledger)
  UNION ALL SELECT 'committed_batches', (SELECT COUNT(*) FROM batch_ledger)
),
actual AS (
  SELECT 'fact_rows' AS check_name, (SELECT COUNT(*) FROM facts) AS actual_value
  UNION ALL SELECT 'revenue_cents', (SELECT CAST(SUM(revenue_cents) AS BIGINT) FROM facts)
  UNION ALL SELECT 'customer_versions', (SELECT COUNT(*) FROM customer_history)
  UNION ALL SELECT 'raw_sales_rows', (SELECT COUNT(*) FROM committed)
  UNION ALL SELECT 'committed_batches', (SELECT COUNT(*) FROM batch_ledger)
)
SELECT a.check_name, CAST(a.actual_value AS BIGINT) AS actual_value, CAST(e.expected_value AS BIGINT) AS expected_value,
       a.actual_value = e.expected_value AS passed
FROM actual a JOIN expected e ON a.check_name = e.check_name
UNION ALL
SELECT check_name, CAST(failures AS BIGINT), CAST(0 AS BIGINT), failures = 0 FROM checks"""
