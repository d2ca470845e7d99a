"""Data profiling, dry-run and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import BUSINESS_GRAIN, MEASURES
from starhouse.operators import quality
from starhouse.operators.sampling import stratified_sample
from starhouse.plans import audits, silver
from starhouse.queries.inputs import (
    bronze_sales,
    read_stored_dimensions,
    read_stored_fact,
)
from starhouse.queries.sql_fragments import (
    BUSINESS_KEY_COLUMNS,
    SURROGATE_KEY_COLUMNS,
    LATEST_SALES,
    SILVER,
    STORED_MEMBERS,
    STORED_DENORMALISED_FACT,
    COALESCED_MEASURE_SUMS,
    for_each_dimension,
    dimension_members_sql,
)
from starhouse.sources.warehouse import Warehouse

PROFILED_COLUMNS = [*BUSINESS_GRAIN, "branchname", "dealername", *MEASURES]
SAMPLE_ROWS = 50


def members_from_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver files by path and return the distinct (business key, attribute) pairs of each dimension."""
    silver_location = silver.load(
        Warehouse.temporary(spark), bronze_sales(spark, data_dir), with_checks=False
    )
    return audits.read_distinct_members(spark, silver_location)


MEMBERS_FROM_SILVER_FILES_SQL = f"WITH silver AS {SILVER} " + for_each_dimension(
    "SELECT DISTINCT '{name}' AS dimension_name, {key} AS business_key, {attribute} AS member_attribute FROM silver"
)


def member_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading all sales would affect each member of the stored dimensions."""
    sales = silver.enrich(bronze_sales(spark, data_dir))
    return audits.preview_member_changes(sales, read_stored_dimensions(spark, data_dir))


MEMBER_CHANGE_PREVIEW_SQL = f"""
SELECT dimension_name, business_key, surrogate_key,
       stored.attribute AS stored_attribute, incoming.attribute AS source_attribute,
       CASE WHEN stored.business_key IS NULL THEN 'new' WHEN incoming.business_key IS NULL THEN 'absent'
            WHEN stored.attribute IS NOT DISTINCT FROM incoming.attribute THEN 'unchanged' ELSE 'changed' END AS verdict
FROM (
    SELECT * FROM {STORED_MEMBERS} WHERE business_key IS NOT NULL
    QUALIFY surrogate_key = min(surrogate_key) OVER (PARTITION BY dimension_name, business_key)
) stored FULL JOIN {dimension_members_sql(SILVER)} incoming USING (dimension_name, business_key)
"""


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches and dealers with conflicting names within a batch."""
    return audits.find_name_conflicts(bronze_sales(spark, data_dir))


MEMBER_NAME_CONFLICTS_SQL = """
SELECT dimension_name, batch_no, business_key, count(DISTINCT [name]) AS name_count, count(*) AS row_count,
       chosen_name, count(*) FILTER (name IS DISTINCT FROM chosen_name) AS other_rows
FROM (
    SELECT *, max(name) OVER (PARTITION BY dimension_name, batch_no, business_key) AS chosen_name FROM (
        SELECT 'branch' AS dimension_name, batch_no, branch_id AS business_key, branchname AS name FROM bronze_sales
        UNION ALL SELECT 'dealer', batch_no, dealer_id, dealername FROM bronze_sales))
WHERE business_key IS NOT NULL GROUP BY ALL HAVING name_count > 1
"""


def business_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that differ from a more frequent key only in padding or case."""
    return audits.find_key_variants(bronze_sales(spark, data_dir))


BUSINESS_KEY_VARIANTS_SQL = for_each_dimension("""
    SELECT '{name}' AS dimension_name, {key} AS business_key,
           first({key}) OVER (PARTITION BY tidied ORDER BY row_count DESC, {key}) AS usual_key, row_count, revenue
    FROM (
        SELECT {key}, translate(trim({key}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied,
               count(*) AS row_count, coalesce(sum(revenue), 0)::BIGINT AS revenue
        FROM bronze_sales GROUP BY ALL)
    WHERE tidied != '' QUALIFY business_key != usual_key""")


def bronze_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay from sale to ingestion, in days, per batch and source system."""
    return audits.compute_ingestion_delays(bronze_sales(spark, data_dir))


BRONZE_LANDING_DELAYS_SQL = """
SELECT batch_no, source_system, len(days) AS dated_rows, days[(dated_rows * 50 + 99) // 100] AS p50_days,
       days[(dated_rows * 95 + 99) // 100] AS p95_days, days[(dated_rows * 99 + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM (
    SELECT batch_no, source_system, list_sort(list((ingested_at::DATE - sale_date)::INT)) AS days
    FROM bronze_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
"""


def surrogate_key_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored dimension's high-water mark, next key and count of fact rows above the mark."""
    return quality.get_key_high_water_marks(
        read_stored_fact(spark, data_dir), read_stored_dimensions(spark, data_dir)
    )


SURROGATE_KEY_HIGH_WATER_SQL = for_each_dimension("""
    SELECT *, (SELECT count(*) FROM stored_fact_sales WHERE {surrogate_key} >= next_key) AS fact_rows_above FROM (
        SELECT '{name}' AS dimension_name, count(*) AS row_count, max({surrogate_key}) AS max_key,
               coalesce(max_key, 0) + 1 AS next_key
        FROM stored_dim_{name})""")


def surrogate_keys_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview gapless surrogate keys for new business keys, deterministic across runs and clusters."""
    return audits.preview_surrogate_keys(
        bronze_sales(spark, data_dir), read_stored_dimensions(spark, data_dir)
    )


SURROGATE_KEYS_REPEATABLE_SQL = for_each_dimension(
    """
    SELECT '{name}' AS dimension_name, {key} AS business_key,
           row_number() OVER (ORDER BY {key})
           + (SELECT coalesce(max({surrogate_key}), 0) FROM stored_dim_{name}) AS surrogate_key
    FROM (SELECT {key} FROM bronze_sales WHERE {key} IS NOT NULL EXCEPT SELECT {key} FROM stored_dim_{name})"""
)


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a row-level upsert of the sales and return the duplicate grain keys that make it fail."""
    return audits.upsert_or_report_conflicts(
        Warehouse.temporary(spark), bronze_sales(spark, data_dir)
    )


MERGE_CONFLICT_CHECK_SQL = f"""
SELECT batch_no, {BUSINESS_KEY_COLUMNS}, count(*) AS row_count, count(DISTINCT sale_id) AS sale_count,
       count(DISTINCT [revenue, units_sold]) AS measure_variants,
       if(sale_count = 1, 'copies', 'separate_sales') AS conflict_kind
FROM bronze_sales GROUP BY batch_no, {BUSINESS_KEY_COLUMNS} HAVING count(*) > 1
"""


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphan keys, unused members and grain violations in the stored star schema."""
    return quality.build_integrity_report(
        read_stored_fact(spark, data_dir), read_stored_dimensions(spark, data_dir)
    )


KEY_VIOLATIONS_SQL = for_each_dimension(
    """
    SELECT '{name}' AS subject, 'null_business_key' AS check_name, count(*) - count({key}) AS violations
    FROM stored_dim_{name}
    UNION ALL SELECT '{name}', 'duplicate_business_key', count({key}) - count(DISTINCT {key}) FROM stored_dim_{name}
    UNION ALL SELECT '{name}', 'unused_member', count(*)
              FROM stored_dim_{name} ANTI JOIN stored_fact_sales USING ({surrogate_key})
    UNION ALL SELECT '{name}', 'null_foreign_key', count(*) - count({surrogate_key}) FROM stored_fact_sales
    UNION ALL SELECT '{name}', 'orphan_foreign_key', count({surrogate_key})
              FROM stored_fact_sales ANTI JOIN stored_dim_{name} USING ({surrogate_key})"""
)

STAR_INTEGRITY_REPORT_SQL = f"""
{KEY_VIOLATIONS_SQL}
UNION ALL SELECT 'fact', 'duplicate_grain', count(*) - count(DISTINCT [{SURROGATE_KEY_COLUMNS}]) FROM stored_fact_sales
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze business columns: null, blank and distinct counts, range and most frequent value."""
    return quality.profile_columns(bronze_sales(spark, data_dir), PROFILED_COLUMNS)


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count, count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
           first({name} ORDER BY n DESC, {name})::VARCHAR AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS n FROM bronze_sales)"""
    for name in PROFILED_COLUMNS
)


def bronze_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's row count into duplicates, new sales, corrections and resends."""
    return audits.audit_batches(bronze_sales(spark, data_dir))


BRONZE_BATCH_AUDIT_SQL = """
SELECT batch_no, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS copy_rows,
       count(*) FILTER (previous IS NULL) AS new_sales,
       count(*) FILTER (previous IS NOT NULL AND previous IS DISTINCT FROM [revenue, units_sold]) AS corrected_sales,
       count(*) FILTER (previous IS NOT DISTINCT FROM [revenue, units_sold]) AS resent_sales,
       count(*) FILTER (previous IS NULL AND ingested_at::DATE - sale_date > 30) AS late_sales,
       sum(coalesce(revenue, 0) - coalesce(previous[1], 0))::BIGINT AS net_revenue
FROM (
    SELECT *, lag([revenue, units_sold]) OVER (PARTITION BY sale_id ORDER BY batch_no) AS previous
    FROM (SELECT *, count(*) AS copies FROM bronze_sales GROUP BY ALL))
GROUP BY batch_no
"""


def bronze_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored fact table with the bronze sales, per dealer and day."""
    fact = read_stored_fact(spark, data_dir)
    dimensions = read_stored_dimensions(spark, data_dir)
    return audits.reconcile(bronze_sales(spark, data_dir), fact, dimensions)


BRONZE_GOLD_RECONCILIATION_SQL = f"""
SELECT coalesce(b.dealer_id, g.dealer_id) AS dealer_id, coalesce(b.date_id, g.date_id) AS date_id,
       b.revenue AS bronze_revenue, b.units_sold AS bronze_units, g.revenue AS gold_revenue, g.units_sold AS gold_units,
       CASE WHEN g.revenue IS NULL THEN 'only_bronze' WHEN b.revenue IS NULL THEN 'only_gold'
            WHEN b.revenue = g.revenue AND b.units_sold = g.units_sold THEN 'equal' ELSE 'different' END AS verdict
FROM (SELECT dealer_id, date_id, {COALESCED_MEASURE_SUMS} FROM {LATEST_SALES} GROUP BY ALL) b
FULL JOIN (SELECT dealer_id, date_id, {COALESCED_MEASURE_SUMS} FROM {STORED_DENORMALISED_FACT} GROUP BY ALL) g
    ON b.dealer_id IS NOT DISTINCT FROM g.dealer_id AND b.date_id IS NOT DISTINCT FROM g.date_id
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample, stratified by batch and source system, for spot-checking loads."""
    strata = ["batch_no", "source_system"]
    id_columns = ["sale_id", "batch_no"]
    return stratified_sample(
        bronze_sales(spark, data_dir), strata, id_columns, SAMPLE_ROWS
    )
