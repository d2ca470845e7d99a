"""Individual load transformations, each exposed as a standalone query so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from starhouse.functions.measures import safe_divide
from starhouse.functions.names import quoted
from starhouse.functions.text import concat_matching_labels
from starhouse.model import (
    BRANCH,
    BUSINESS_GRAIN,
    DEALER,
    FACT_COLUMNS,
    GRAIN,
    MEASURES,
    model_category,
    with_unit_price,
)
from starhouse.operators import dimensions, merge, quality
from starhouse.operators.facts import with_surrogate_keys
from starhouse.operators.joins import filled, having_key, lacking_key, lookup
from starhouse.operators.ordering import number_rows
from starhouse.operators.sampling import preview
from starhouse.plans import audits, silver
from starhouse.queries.inputs import (
    bronze_sales,
    dealer_changes,
    read_stored_dimension,
    read_stored_dimensions,
    read_stored_fact,
)
from starhouse.queries.sql_fragments import (
    CATEGORY,
    BUSINESS_KEY_COLUMNS,
    SURROGATE_KEY_COLUMNS,
    SILVER,
    UNIT_PRICE,
    for_each_dimension,
    dimension_members_sql,
    with_stored_keys,
)
from starhouse.sources import feeds

PREVIEW_ROWS = 100


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw bronze sales, inferring the schema from the Parquet files."""
    return feeds.read_raw(spark, data_dir, "bronze_sales")


SCAN_PARQUET_SQL = "SELECT * FROM bronze_sales"


def sql_on_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query distinct dealer ID and name pairs directly from the bronze files, without registering a table."""
    quoted_path = quoted(feeds.location(data_dir, "bronze_sales"))
    return spark.sql(
        f"SELECT DISTINCT dealer_id, dealername FROM parquet.{quoted_path}"
    )


SQL_ON_FILES_SQL = "SELECT DISTINCT dealer_id, dealername FROM bronze_sales"


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bronze sales with model category and revenue per unit, without writing the result."""
    return silver.enrich(feeds.read_raw(spark, data_dir, "bronze_sales"))


SILVER_SALES_SQL = f"SELECT * FROM {SILVER}"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver columns that feed the fact table: the measures and the four business keys."""
    return silver.enrich(bronze_sales(spark, data_dir)).select(
        *MEASURES, "revperunit", *BUSINESS_GRAIN
    )


PROJECT_COLUMNS_SQL = (
    f"SELECT revenue, units_sold, revperunit, {BUSINESS_KEY_COLUMNS} FROM {SILVER}"
)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ``revperunit`` for the stored fact rows and flag changed values in ``was_stale``."""
    was_stale = ~col("revperunit").eqNullSafe(safe_divide("revenue", "units_sold"))
    return with_unit_price(
        read_stored_fact(spark, data_dir).withColumn("was_stale", was_stale)
    )


DERIVE_COLUMNS_SQL = f"""
SELECT * REPLACE ({UNIT_PRICE} AS revperunit), revperunit IS DISTINCT FROM {UNIT_PRICE} AS was_stale
FROM stored_fact_sales
"""


def split_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model category from each distinct model ID."""
    return (
        bronze_sales(spark, data_dir)
        .select("model_id")
        .distinct()
        .withColumn("model_category", model_category())
    )


SPLIT_TOKEN_SQL = (
    f"SELECT DISTINCT model_id, {CATEGORY} AS model_category FROM bronze_sales"
)


def unit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures and revenue per unit for each sale."""
    return with_unit_price(
        bronze_sales(spark, data_dir).select("sale_id", "batch_no", *MEASURES)
    )


UNIT_RATIO_SQL = (
    f"SELECT sale_id, batch_no, revenue, units_sold, revperunit FROM {SILVER}"
)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sale's null columns in ``null_columns``, giving row-level detail for the null profile."""
    bronze_df = bronze_sales(spark, data_dir)
    null_columns = concat_matching_labels(
        {name: isnull(name) for name in bronze_df.columns}
    )
    return bronze_df.select("sale_id", "batch_no", null_columns.alias("null_columns"))


CASE_WHEN_SQL = """
SELECT sale_id, batch_no,
       array_to_string([name FOR name IN json_keys(cells) IF json_type(cells, name) = 'NULL'], ',') AS null_columns
FROM (SELECT *, to_json(bronze_sales) AS cells FROM bronze_sales)
"""


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored fact rows with a null dealer surrogate key."""
    return read_stored_fact(spark, data_dir).where(isnull(DEALER.surrogate_key))


FILTER_NULL_SQL = "SELECT * FROM stored_fact_sales WHERE dim_dealer_id IS NULL"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored fact rows where all four surrogate keys are non-null."""
    return filled(read_stored_fact(spark, data_dir), GRAIN)


FILTER_NOT_NULL_SQL = (
    "SELECT * FROM stored_fact_sales WHERE COLUMNS('^dim_') IS NOT NULL"
)


def filter_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records where a dealer is its own parent."""
    return dealer_changes(spark, data_dir).where(
        col("dealer_id") == col("parent_dealer_id")
    )


FILTER_COLUMNS_EQUAL_SQL = (
    "SELECT * FROM dealer_changes WHERE dealer_id = parent_dealer_id"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the dealer change feed."""
    return quality.profile_nulls(feeds.read_raw(spark, data_dir, "dealer_changes"))


NULL_PROFILE_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM dealer_changes"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top stored fact rows, sorted descending on every column for a deterministic result."""
    return preview(
        read_stored_fact(spark, data_dir),
        [desc(name) for name in FACT_COLUMNS],
        PREVIEW_ROWS,
    )


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {" DESC, ".join(FACT_COLUMNS)} DESC)::INT AS row_no, *
FROM stored_fact_sales QUALIFY row_no <= {PREVIEW_ROWS}
"""


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct branch ID and name pairs, before a load deduplicates them to one name per ID."""
    return (
        bronze_sales(spark, data_dir).select(BRANCH.key, *BRANCH.attributes).distinct()
    )


DISTINCT_MEMBERS_SQL = "SELECT DISTINCT branch_id, branchname FROM bronze_sales"


def _get_dealers_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.extract_members(
        bronze_sales(spark, data_dir), DEALER, version="batch_no"
    )


DEALERS_FROM_SALES = f"""(
    SELECT business_key AS dealer_id, attribute AS dealername
    FROM {dimension_members_sql(SILVER)} WHERE dimension_name = 'dealer')"""


def empty_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up dealers in an empty placeholder dimension, as an initial load does."""
    incoming_df = _get_dealers_from_sales(spark, data_dir)
    return lookup(
        incoming_df,
        dimensions.build_key_map(
            dimensions.create_empty_dimension(incoming_df, DEALER), DEALER
        ),
        [DEALER.key],
    )


EMPTY_LIKE_SQL = f"SELECT *, NULL::BIGINT AS dim_dealer_id FROM {DEALERS_FROM_SALES}"


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored surrogate key for each dealer in the sales data. New dealers get a null key."""
    key_map_df = dimensions.build_key_map(
        read_stored_dimension(spark, data_dir, DEALER), DEALER
    )
    return lookup(_get_dealers_from_sales(spark, data_dir), key_map_df, [DEALER.key])


LOOKUP_KEYS_SQL = f"""
SELECT * FROM {DEALERS_FROM_SALES}
LEFT JOIN (SELECT dealer_id, min(dim_dealer_id) AS dim_dealer_id FROM stored_dim_dealer GROUP BY ALL) USING (dealer_id)
"""


def split_new_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each dealer in the sales data as new or already present in the dimension."""
    incoming_df = _get_dealers_from_sales(spark, data_dir)
    key_map_df = dimensions.build_key_map(
        read_stored_dimension(spark, data_dir, DEALER), DEALER
    )
    existing_df = having_key(incoming_df, key_map_df, [DEALER.key]).withColumn(
        "is_new", lit(False)
    )
    return existing_df.unionByName(
        lacking_key(incoming_df, key_map_df, [DEALER.key]).withColumn(
            "is_new", lit(True)
        )
    )


SPLIT_NEW_EXISTING_SQL = f"SELECT dealer_id, dealername, dim_dealer_id IS NULL AS is_new FROM ({LOOKUP_KEYS_SQL})"


def max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored dimension's maximum surrogate key (0 if empty), used as the offset for new keys."""
    stored_dimensions = read_stored_dimensions(spark, data_dir)
    return audits.union_dimension_reports(
        spark,
        lambda dimension: stored_dimensions[dimension].selectExpr(
            f"coalesce(max({dimension.surrogate_key}), 0) AS max_key"
        ),
    )


MAX_KEY_SQL = for_each_dimension(
    "SELECT '{name}' AS dimension_name, coalesce(max({surrogate_key}), 0) AS max_key FROM stored_dim_{name}"
)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to sale versions in ingestion order, exercising key generation at fact table scale."""
    versions_df = bronze_sales(spark, data_dir).select("batch_no", "sale_id").distinct()
    return number_rows(versions_df, ["batch_no", "sale_id"], "version_key")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT DISTINCT batch_no, sale_id, dense_rank() OVER (ORDER BY batch_no, sale_id) AS version_key FROM bronze_sales
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dealer upsert source: new dealers with generated keys plus existing dealers with stored keys."""
    new_df = dimensions.build_new_members(
        _get_dealers_from_sales(spark, data_dir),
        read_stored_dimension(spark, data_dir, DEALER),
        DEALER,
    )
    return merge.union_all(
        [new_df, filled(lookup_keys(spark, data_dir), [DEALER.surrogate_key])]
    )


UNION_ALL_SQL = f"""
SELECT dealer_id, dealername, coalesce(dim_dealer_id,
       row_number() OVER (PARTITION BY dim_dealer_id ORDER BY dealer_id)
       + (SELECT coalesce(max(dim_dealer_id), 0) FROM stored_dim_dealer)) AS dim_dealer_id
FROM ({LOOKUP_KEYS_SQL})
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four stored surrogate keys for each sale, so fact rows can be traced back to their source."""
    sales_df = bronze_sales(spark, data_dir).select(
        "sale_id", "batch_no", *BUSINESS_GRAIN
    )
    return with_surrogate_keys(
        sales_df, read_stored_dimensions(spark, data_dir)
    ).select("sale_id", "batch_no", *GRAIN)


STAR_JOIN_SQL = f"SELECT sale_id, batch_no, {SURROGATE_KEY_COLUMNS} FROM {with_stored_keys('bronze_sales')}"
