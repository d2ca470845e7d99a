"""Reports, aggregated gold tables and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from starhouse.model import DEALER, GOLD_TABLES, MODEL, SILVER_SALES
from starhouse.operators.merge import union_all
from starhouse.plans import publishing, reports, silver
from starhouse.queries.inputs import (
    bronze_sales,
    dealer_changes,
    publish_and_read,
    read_stored_dimension,
    read_stored_dimensions,
    read_stored_fact,
)
from starhouse.queries.sql_fragments import (
    LATEST_DEALER_CHANGES,
    BUSINESS_KEY_COLUMNS,
    LATEST_SALES,
    STORED_DENORMALISED_FACT,
    MEASURE_SUMS,
    COALESCED_MEASURE_SUMS,
    UNIT_PRICE,
)
from starhouse.sources import common_model, csv_files, feeds, scratch
from starhouse.sources.warehouse import Warehouse


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and the stored star schema as external tables and list them from the catalog."""
    warehouse = Warehouse.temporary(spark)
    table_dfs = {
        table: feeds.read_raw(spark, data_dir, f"stored_{table.name}")
        for table in GOLD_TABLES
    }
    table_dfs[SILVER_SALES] = silver.enrich(
        feeds.read_raw(spark, data_dir, "bronze_sales")
    )
    publishing.publish(warehouse, table_dfs)
    return publishing.list_catalog_tables(warehouse, ["silver", "gold"])


WAREHOUSE_PUBLISH_SQL = """
SELECT 'silver' AS layer_name, 'silver_sales' AS table_name, 15 AS column_count, count(*) AS row_count FROM bronze_sales
UNION ALL SELECT 'gold', 'dim_branch', 3, count(*) FROM stored_dim_branch
UNION ALL SELECT 'gold', 'dim_dealer', 3, count(*) FROM stored_dim_dealer
UNION ALL SELECT 'gold', 'dim_model', 3, count(*) FROM stored_dim_model
UNION ALL SELECT 'gold', 'dim_date', 2, count(*) FROM stored_dim_date
UNION ALL SELECT 'gold', 'fact_sales', 7, count(*) FROM stored_fact_sales
"""


def sales_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema as denormalised CSV files and read them back."""
    root = scratch.new_scratch_path(spark, "sales_wide")
    publishing.export_wide(
        read_stored_fact(spark, data_dir), read_stored_dimensions(spark, data_dir), root
    )
    return csv_files.read_export(spark, root, publishing.WIDE_SCHEMA)


SALES_WIDE_EXPORT_SQL = f"""
SELECT {BUSINESS_KEY_COLUMNS}, branchname, dealername, model_category, revenue, units_sold, revperunit FROM {STORED_DENORMALISED_FACT}
"""


def common_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as common-model entities and return each exported attribute's type, null count and row count."""
    root = scratch.new_scratch_path(spark, "common_model")
    publishing.export_common_model(
        bronze_sales(spark, data_dir), dealer_changes(spark, data_dir), root
    )

    def profile_entity(name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{dtype}', count_if({column} IS NULL)"
            for column, dtype in df.dtypes
        )
        attribute_stats = expr(
            f"stack({len(df.columns)}, {stack_args}) AS (attribute_name, data_type, null_count)"
        )
        return df.agg(
            lit(name).alias("entity_name"),
            attribute_stats,
            count("*").alias("row_count"),
        )

    entities = common_model.read_folder(spark, root)
    return union_all(profile_entity(name, df) for name, df in entities.items())


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold calendar table with the day, week, month, quarter and year for each date ID."""
    return publish_and_read(
        reports.CALENDAR, reports.build_calendar(bronze_sales(spark, data_dir))
    )


DIM_DATE_CALENDAR_SQL = """
SELECT date_id, day AS calendar_date, year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
       month(day)::INT AS calendar_month, week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday, conflicting_rows
FROM (
    SELECT date_id, first(sale_date ORDER BY n DESC, sale_date) AS day, (sum(n) - max(n))::BIGINT AS conflicting_rows
    FROM (SELECT date_id, sale_date, count(sale_date) AS n FROM bronze_sales WHERE date_id IS NOT NULL GROUP BY ALL)
    GROUP BY date_id)
"""


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales counts, revenue, units and revenue per unit by model category from the stored star schema."""
    dimensions = read_stored_dimensions(spark, data_dir, MODEL)
    summary = reports.aggregate_sales_by(
        read_stored_fact(spark, data_dir), dimensions, "model_category"
    )
    return publish_and_read(reports.CATEGORY_SUMMARY, summary)


CATEGORY_SALES_SUMMARY_SQL = f"""
SELECT *, {UNIT_PRICE} AS revperunit
FROM (SELECT model_category, count(*) AS fact_rows, {MEASURE_SUMS} FROM {STORED_DENORMALISED_FACT} GROUP BY ALL)
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales in the stored star schema by dealer and model category."""
    dimensions = read_stored_dimensions(spark, data_dir, MODEL, DEALER)
    return reports.aggregate_sales_by(
        read_stored_fact(spark, data_dir), dimensions, "dealer_id", "model_category"
    )


SALES_SUMMARY_SQL = f"""
SELECT *, {UNIT_PRICE} AS revperunit
FROM (SELECT dealer_id, model_category, count(*) AS fact_rows, {MEASURE_SUMS} FROM {STORED_DENORMALISED_FACT} GROUP BY ALL)
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold cube of sales by year, category and source system, with all subtotals."""
    return publish_and_read(
        reports.SALES_CUBE, reports.cube(bronze_sales(spark, data_dir))
    )


SALES_CUBE_SQL = f"""
SELECT *, {UNIT_PRICE} AS revperunit FROM (
    SELECT grouping(sale_year, model_category, source_system)::INT AS rollup_level, sale_year, model_category,
           source_system, count(*) AS sale_count, count(DISTINCT dealer_id) AS dealer_count, {MEASURE_SUMS}
    FROM (SELECT *, year(sale_date)::INT AS sale_year FROM {LATEST_SALES})
    GROUP BY CUBE (sale_year, model_category, source_system))
WHERE sale_count > 0
"""


def top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top three models by revenue from the stored star schema."""
    return reports.get_top_models(
        read_stored_fact(spark, data_dir),
        read_stored_dimensions(spark, data_dir, MODEL, DEALER),
    )


TOP_MODELS_PER_DEALER_SQL = f"""
SELECT dealer_id, row_number() OVER (PARTITION BY dealer_id ORDER BY revenue DESC, model_id)::INT AS model_rank,
       model_id, revenue, units_sold
FROM (SELECT dealer_id, model_id, {COALESCED_MEASURE_SUMS} FROM {STORED_DENORMALISED_FACT} GROUP BY ALL)
WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL QUALIFY model_rank <= 3
"""


def dealer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealers in the stored star schema by revenue and assign ABC classes by cumulative share."""
    return reports.classify_dealers_abc(
        read_stored_fact(spark, data_dir),
        read_stored_dimension(spark, data_dir, DEALER),
    )


DEALER_ABC_CLASSES_SQL = f"""
SELECT dealer_id, revenue, revenue_rank, reached / whole AS cumulative_share,
       CASE WHEN (reached - revenue) * 100 < whole * 80 THEN 'A' WHEN (reached - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS reached, sum(revenue) OVER () AS whole
    FROM (SELECT dealer_id, {MEASURE_SUMS} FROM {STORED_DENORMALISED_FACT} GROUP BY ALL) WHERE dealer_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, dealer_id))
"""


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with month-over-month and year-over-year growth."""
    return reports.compute_monthly_growth(bronze_sales(spark, data_dir))


CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH sold AS (
    SELECT model_category, date_trunc('month', sale_date)::DATE AS sale_month, {COALESCED_MEASURE_SUMS}
    FROM {LATEST_SALES} WHERE sale_date IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL
), gapless AS (
    SELECT model_category, sale_month, coalesce(revenue, 0) AS revenue FROM (
        SELECT model_category,
               unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month
        FROM sold GROUP BY model_category
    ) LEFT JOIN sold USING (model_category, sale_month)
)
SELECT now.*, (now.revenue - m.revenue) / m.revenue AS month_growth,
       (now.revenue - y.revenue) / y.revenue AS year_growth
FROM gapless now
LEFT JOIN gapless m
    ON m.model_category = now.model_category AND m.sale_month + INTERVAL 1 MONTH = now.sale_month AND m.revenue > 0
LEFT JOIN gapless y
    ON y.model_category = now.model_category AND y.sale_month + INTERVAL 1 YEAR = now.sale_month AND y.revenue > 0
"""


def dealer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's daily, trailing 28-day and year-to-date revenue."""
    return reports.compute_running_revenue(bronze_sales(spark, data_dir))


DEALER_RUNNING_REVENUE_SQL = f"""
SELECT dealer_id, sale_date, revenue,
       sum(revenue) OVER (
           PARTITION BY dealer_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS revenue_28d,
       sum(revenue) OVER (PARTITION BY dealer_id, year(sale_date) ORDER BY sale_date)::BIGINT AS revenue_ytd
FROM (SELECT dealer_id, sale_date, {COALESCED_MEASURE_SUMS} FROM {LATEST_SALES} GROUP BY ALL)
WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL
"""


def branch_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold per branch and year into one column per quarter."""
    return reports.pivot_units_by_quarter(bronze_sales(spark, data_dir))


BRANCH_QUARTER_PIVOT_SQL = f"""
SELECT branch_id, sale_year, max(units_sold) FILTER (q = 1) AS q1_units, max(units_sold) FILTER (q = 2) AS q2_units,
       max(units_sold) FILTER (q = 3) AS q3_units, max(units_sold) FILTER (q = 4) AS q4_units,
       sum(units_sold)::BIGINT AS year_units, first(q ORDER BY units_sold DESC, q) AS best_quarter
FROM (
    SELECT branch_id, year(sale_date)::INT AS sale_year, quarter(sale_date)::INT AS q, {COALESCED_MEASURE_SUMS}
    FROM {LATEST_SALES} WHERE sale_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


def territory_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of units sold per territory and year."""
    return reports.compute_market_share(
        bronze_sales(spark, data_dir), dealer_changes(spark, data_dir)
    )


TERRITORY_MARKET_SHARE_SQL = f"""
SELECT *, units_sold / sum(units_sold) OVER market AS unit_share,
       rank() OVER (market ORDER BY units_sold DESC)::INT AS share_rank
FROM (
    SELECT territory, year(sale_date)::INT AS sale_year, model_category, sum(units_sold)::BIGINT AS units_sold
    FROM {LATEST_SALES} LEFT JOIN {LATEST_DEALER_CHANGES} USING (dealer_id)
    WHERE units_sold > 0 AND sale_date IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY territory, sale_year)
"""


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose revenue per unit is an outlier relative to their model's median."""
    return reports.find_price_outliers(bronze_sales(spark, data_dir))


UNIT_PRICE_OUTLIERS_SQL = f"""
SELECT sale_id, model_id, revperunit, quantile_disc(revperunit, 0.5) OVER model AS median_revperunit,
       CASE WHEN revperunit > 4 * median_revperunit THEN 'high'
            WHEN revperunit < median_revperunit / 4 THEN 'low' END AS direction
FROM {LATEST_SALES} WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
WINDOW model AS (PARTITION BY model_id) QUALIFY count(*) OVER model >= 5 AND direction IS NOT NULL
"""
