"""Accounting queries that preserve figures as originally reported and explain how they changed."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans import ledger, reports, territories
from starhouse.queries.inputs import bronze_sales, dealer_changes, publish_and_read
from starhouse.queries.sql_fragments import LATEST_SALES, COALESCED_MEASURE_SUMS
from starhouse.sources.warehouse import Warehouse


def sales_period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales ledger, booking late-arriving sales and corrections into the earliest open month."""
    warehouse = Warehouse.temporary(spark)
    ledger.book_sales(warehouse, bronze_sales(spark, data_dir))
    return warehouse.read_or_empty(ledger.LEDGER, ledger.LEDGER_SCHEMA)


SALES_PERIOD_CLOSE_SQL = """
WITH versions AS (
    SELECT sale_id, batch_no, ingested_at,
           struct_pack(branch_id, dealer_id, model_id, sale_date, revenue, units_sold) AS own,
           lag(own) OVER (PARTITION BY sale_id ORDER BY batch_no) AS previous
    FROM (SELECT DISTINCT * FROM bronze_sales) QUALIFY own IS DISTINCT FROM previous
), entries AS (
    SELECT *, if(previous IS NULL, 'sale', 'correction') AS entry_kind, own AS entry, 1 AS sign FROM versions
    UNION ALL SELECT *, 'reversal', previous, -1 FROM versions WHERE previous IS NOT NULL
)
SELECT sale_id, batch_no, entry_kind, entry.branch_id, entry.dealer_id, entry.model_id, entry.sale_date,
       date_trunc('month', greatest(entry.sale_date, ingested_at::DATE - 14))::DATE AS booked_month,
       sign * coalesce(entry.revenue, 0) AS revenue, sign * coalesce(entry.units_sold, 0) AS units_sold
FROM entries
"""


def territory_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by month and territory after each load, restating earlier sales for late-arriving dealer changes."""
    warehouse = Warehouse.temporary(spark)
    territories.update_reports(
        warehouse, bronze_sales(spark, data_dir), dealer_changes(spark, data_dir)
    )
    return warehouse.read_or_empty(territories.REPORTS, territories.REPORT_SCHEMA)


TERRITORY_SALES_RESTATEMENT_SQL = f"""
WITH loads AS (
    SELECT batch_no AS load_no FROM bronze_sales UNION SELECT batch_no FROM dealer_changes
), sales AS (
    SELECT load_no, sale_id, dealer_id, sale_date, revenue, units_sold
    FROM loads JOIN bronze_sales ON batch_no <= load_no
    QUALIFY row_number() OVER (PARTITION BY load_no, sale_id ORDER BY batch_no DESC) = 1
), states AS (
    SELECT load_no, dealer_id, changed_at::DATE AS day, if(change_type = 'delete', NULL, territory) AS territory
    FROM loads JOIN dealer_changes ON batch_no <= load_no WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, dealer_id, day ORDER BY changed_at DESC, change_id DESC) = 1
), placed AS (
    SELECT sales.*, territory, lag([territory], 1, [territory]) OVER in_order IS DISTINCT FROM [territory] AS moved
    FROM sales ASOF LEFT JOIN states
        ON sales.load_no = states.load_no AND sales.dealer_id = states.dealer_id AND sale_date >= day
    WINDOW in_order AS (PARTITION BY sale_id ORDER BY sales.load_no)
)
SELECT load_no AS batch_no, date_trunc('month', sale_date)::DATE AS sale_month, territory, count(*) AS sale_count,
       {COALESCED_MEASURE_SUMS}, count(*) FILTER (moved) AS moved_in_count
FROM placed GROUP BY ALL
"""


def revenue_price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold table that splits each model's year-over-year revenue change into volume, mix, price and range effects."""
    return publish_and_read(
        reports.REVENUE_BRIDGE, reports.revenue_bridge(bronze_sales(spark, data_dir))
    )


REVENUE_PRICE_VOLUME_MIX_SQL = f"""
WITH yearly AS (
    SELECT year(sale_date)::INT AS sale_year, model_id, model_category, sum(revenue) AS money, sum(units_sold) AS units,
           sum(sum(units_sold)) OVER (PARTITION BY sale_year, model_category) AS market
    FROM {LATEST_SALES} WHERE model_id IS NOT NULL AND sale_date IS NOT NULL AND revenue IS NOT NULL AND units_sold > 0
    GROUP BY 1, 2, 3
), compared AS (
    SELECT sale_year, model_id, model_category,
           coalesce(past.money, 0) AS old_money, coalesce(past.units, 0) AS old_units,
           coalesce(now.money, 0) AS new_money, coalesce(now.units, 0) AS new_units,
           past.money * (now.market - past.market) // past.market AS by_market,
           past.money * (now.units - past.units) // past.units AS by_units
    FROM yearly now FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM yearly) past
        USING (sale_year, model_id, model_category)
)
SELECT sale_year, model_id, model_category, old_money::BIGINT AS prior_revenue, old_units::BIGINT AS prior_units,
       new_money::BIGINT AS revenue, new_units::BIGINT AS units_sold,
       try_cast(coalesce(by_market, 0) AS BIGINT) AS volume_effect,
       try_cast(coalesce(by_units - by_market, 0) AS BIGINT) AS mix_effect,
       try_cast(coalesce(new_money - old_money - by_units, 0) AS BIGINT) AS price_effect,
       try_cast(if(by_units IS NULL, new_money - old_money, 0) AS BIGINT) AS range_effect
FROM compared WHERE sale_year IN (SELECT sale_year FROM yearly) AND sale_year - 1 IN (SELECT sale_year FROM yearly)
"""
