"""Queries that load the dimensions, the fact table and the full star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starhouse.model import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_SALES,
    GOLD_TABLES,
    MODEL,
    WIDE_COLUMNS,
)
from starhouse.operators.dimensions import Dimension
from starhouse.operators.joins import lookup
from starhouse.plans import audits, silver, star
from starhouse.plans.loading import list_batch_numbers
from starhouse.queries.inputs import bronze_sales, create_seeded_warehouse
from starhouse.queries.sql_fragments import (
    BUSINESS_KEY_COLUMNS,
    SURROGATE_KEY_COLUMNS,
    SILVER,
    STORED_FACT_KEYS,
    STORED_MEMBERS,
    for_each_dimension,
    dimension_members_sql,
    latest_measures_sql,
    denormalised_star_sql,
    with_stored_keys,
)
from starhouse.sources import feeds
from starhouse.sources.warehouse import Warehouse


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    table = DIMENSION_TABLES[dimension]
    warehouse = create_seeded_warehouse(spark, data_dir, table)
    silver_location = silver.load(
        warehouse, bronze_sales(spark, data_dir), with_checks=False
    )
    star.load_dimension(warehouse, dimension, silver_location, incremental_flag="1")
    return warehouse.read(table)


def _loaded_members_sql(
    stored_members: str, used_keys: str, sales: str = SILVER
) -> str:
    """Build SQL for all four dimensions after loading ``sales``, with new surrogate keys above ``used_keys``."""
    return f"""(
        WITH incoming AS {dimension_members_sql(sales)}, stored AS {stored_members}
        SELECT dimension_name, stored.business_key,
               if(incoming.business_key IS NULL, stored.attribute, incoming.attribute) AS attribute, surrogate_key
        FROM stored LEFT JOIN incoming USING (dimension_name, business_key)
        UNION ALL
        SELECT *, row_number() OVER (PARTITION BY dimension_name ORDER BY business_key) + (
            SELECT greatest(max(surrogate_key), 0) FROM {used_keys} used
            WHERE used.dimension_name = incoming.dimension_name)
        FROM incoming ANTI JOIN stored USING (dimension_name, business_key))"""


def _loaded_dimension_sql(
    dimension: Dimension, stored_members: str = STORED_MEMBERS
) -> str:
    attribute_columns = "".join(
        f"attribute AS {name}, " for name in dimension.attributes
    )
    return f"""
        SELECT business_key AS {dimension.key}, {attribute_columns}surrogate_key AS {dimension.surrogate_key}
        FROM {_loaded_members_sql(stored_members, stored_members)} WHERE dimension_name = '{dimension.name}'"""


def dim_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the branch dimension, preserving existing surrogate keys and branches absent from the source."""
    return _load_dimension(spark, data_dir, BRANCH)


DIM_BRANCH_LOAD_SQL = _loaded_dimension_sql(BRANCH)


def dim_dealer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dealer dimension. Names are overwritten in place (SCD Type 1), even with null."""
    return _load_dimension(spark, data_dir, DEALER)


DIM_DEALER_LOAD_SQL = _loaded_dimension_sql(DEALER)


def dim_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model dimension, including each model's derived category."""
    return _load_dimension(spark, data_dir, MODEL)


DIM_MODEL_LOAD_SQL = _loaded_dimension_sql(MODEL)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date dimension. It holds keys only; date IDs are never parsed."""
    return _load_dimension(spark, data_dir, DATE)


DIM_DATE_LOAD_SQL = _loaded_dimension_sql(DATE)


def _create_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    star.load_dimension(
        warehouse,
        dimension,
        silver.load(warehouse, bronze_sales(spark, data_dir), with_checks=False),
    )
    return warehouse.read(DIMENSION_TABLES[dimension])


EMPTY_MEMBERS = f"(SELECT * FROM {STORED_MEMBERS} WHERE false)"


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension after an initial load, with surrogate keys starting at 1."""
    return _create_dimension(spark, data_dir, BRANCH)


DIM_BRANCH_SQL = _loaded_dimension_sql(BRANCH, EMPTY_MEMBERS)


def dim_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer dimension after an initial load."""
    return _create_dimension(spark, data_dir, DEALER)


DIM_DEALER_SQL = _loaded_dimension_sql(DEALER, EMPTY_MEMBERS)


def dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dimension after an initial load."""
    return _create_dimension(spark, data_dir, MODEL)


DIM_MODEL_SQL = _loaded_dimension_sql(MODEL, EMPTY_MEMBERS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after an initial load."""
    return _create_dimension(spark, data_dir, DATE)


DIM_DATE_SQL = _loaded_dimension_sql(DATE, EMPTY_MEMBERS)


def incremental_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer dimension after an initial load of the first batch and an incremental load of the rest."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_sales(spark, data_dir)
    is_first_batch = col("batch_no") == min(list_batch_numbers(bronze), default=0)
    for load_flag, sales in (
        (star.INITIAL_LOAD, bronze.where(is_first_batch)),
        ("1", bronze.where(~is_first_batch)),
    ):
        star.load_dimension(
            warehouse,
            DEALER,
            silver.load(warehouse, sales, with_checks=False),
            load_flag,
        )
    return warehouse.read(DIMENSION_TABLES[DEALER])


INCREMENTAL_KEYS_SQL = f"""
SELECT dealer_id, attribute AS dealername, row_number() OVER (ORDER BY came_later, dealer_id) AS dim_dealer_id
FROM (
    SELECT dealer_id, min(batch_no) > (SELECT min(batch_no) FROM bronze_sales) AS came_later
    FROM bronze_sales GROUP BY dealer_id
) JOIN {dimension_members_sql(SILVER)} ON dimension_name = 'dealer' AND business_key = dealer_id
"""


def _load_fact(warehouse: Warehouse, data_dir: str) -> DataFrame:
    star.load_fact(
        warehouse,
        silver.load(
            warehouse, bronze_sales(warehouse.spark, data_dir), with_checks=False
        ),
    )
    return warehouse.read(FACT_SALES)


def fact_sales_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table with one row per sale, looking up surrogate keys in the stored dimensions."""
    return _load_fact(
        create_seeded_warehouse(spark, data_dir, *DIMENSION_TABLES.values()), data_dir
    )


FACT_SALES_FIRST_LOAD_SQL = f"SELECT revenue, units_sold, revperunit, {SURROGATE_KEY_COLUMNS} FROM {with_stored_keys(SILVER)}"


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all sales into the stored fact table on its four surrogate keys, overwriting measures on a match."""
    return _load_fact(create_seeded_warehouse(spark, data_dir, *GOLD_TABLES), data_dir)


def _merged_fact_sql(keyed_sales: str) -> str:
    join_condition = for_each_dimension(
        "stored.{surrogate_key} IS NOT DISTINCT FROM grains.{surrogate_key}", " AND "
    )
    return f"""
        WITH grains AS {latest_measures_sql(keyed_sales, SURROGATE_KEY_COLUMNS)}
        SELECT * FROM stored_fact_sales stored ANTI JOIN grains ON {join_condition}
        UNION ALL BY NAME SELECT * FROM grains"""


FACT_SALES_MERGE_SQL = _merged_fact_sql(with_stored_keys(SILVER))


def star_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the whole warehouse and return the fact table joined to its dimensions."""
    target = Warehouse.temporary(spark)
    warehouse = star.run(
        spark,
        feeds.location(data_dir, "bronze_sales"),
        target.root,
        schema_prefix=target.schema_prefix,
    )
    return star.wide_sales(warehouse)


INITIAL_SURROGATE_KEYS = for_each_dimension(
    "if({key} IS NULL, NULL, dense_rank() OVER (ORDER BY {key})) AS {surrogate_key}",
    ", ",
)

STAR_INITIAL_LOAD_SQL = f"SELECT * EXCLUDE ({SURROGATE_KEY_COLUMNS}), {SURROGATE_KEY_COLUMNS} FROM (SELECT *, {INITIAL_SURROGATE_KEYS} FROM ({denormalised_star_sql(SILVER)}))"


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after running the silver, dimension and fact jobs in sequence on an empty warehouse."""
    warehouse = Warehouse.temporary(spark)
    silver_location = silver.load(
        warehouse, bronze_sales(spark, data_dir), with_checks=False
    )
    for dimension in DIMENSIONS:
        star.load_dimension(warehouse, dimension, silver_location)
    star.load_fact(warehouse, silver_location)
    return warehouse.read(FACT_SALES)


FACT_SALES_SQL = f"SELECT revenue, units_sold, revperunit, {SURROGATE_KEY_COLUMNS} FROM (SELECT *, {INITIAL_SURROGATE_KEYS} FROM {SILVER})"


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches sequentially into the stored star schema and return the fact table joined to its dimensions."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    star.load_new_batches(warehouse, bronze_sales(spark, data_dir))
    return star.wide_sales(warehouse).select(WIDE_COLUMNS)


USED_KEYS = f"(SELECT * FROM {STORED_MEMBERS} UNION ALL BY NAME SELECT * FROM {STORED_FACT_KEYS})"
LOADED_KEY_JOINS = for_each_dimension(
    "LEFT JOIN (SELECT business_key AS {key}, min(surrogate_key) AS {surrogate_key}"
    " FROM loaded WHERE dimension_name = '{name}' GROUP BY 1) USING ({key})",
    separator=" ",
)
LOADED_ATTRIBUTE_JOINS = for_each_dimension(
    "LEFT JOIN (SELECT surrogate_key AS {surrogate_key}, business_key AS {key}, attribute AS {name}_attribute"
    " FROM loaded WHERE dimension_name = '{name}') USING ({surrogate_key})",
    separator=" ",
)

STAR_INCREMENTAL_LOAD_SQL = f"""
WITH loaded AS {_loaded_members_sql(STORED_MEMBERS, USED_KEYS)}
SELECT {BUSINESS_KEY_COLUMNS}, branch_attribute AS branchname, dealer_attribute AS dealername, model_attribute AS model_category,
       revenue, units_sold, revperunit
FROM ({_merged_fact_sql(f"(SELECT * FROM {SILVER} {LOADED_KEY_JOINS})")}) {LOADED_ATTRIBUTE_JOINS}
"""


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of bronze into the stored star schema in one load and return the fact table with its surrogate keys."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    bronze_location = feeds.location(data_dir, "bronze_sales")
    return star.run(
        spark, bronze_location, warehouse.root, "1", warehouse.schema_prefix
    ).read(FACT_SALES)


INCREMENTAL_STAR_LOAD_SQL = f"""
WITH loaded AS {_loaded_members_sql(STORED_MEMBERS, USED_KEYS)}
SELECT * FROM ({_merged_fact_sql(f"(SELECT * FROM {SILVER} {LOADED_KEY_JOINS})")})
"""


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the last batch's dimension and fact loads, resume, and return the load log."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_sales(spark, data_dir)
    last_batch_no = max(list_batch_numbers(bronze), default=0)
    star.load_new_batches(warehouse, bronze.where(col("batch_no") < last_batch_no))
    star.load_dimensions(warehouse, bronze, last_batch_no)

    resumed_warehouse = warehouse.reopened()
    star.load_new_batches(resumed_warehouse, bronze)
    return resumed_warehouse.read(star.LOAD_LOG).withColumn(
        "fact_revenue", col("fact_revenue").cast("bigint")
    )


STAR_LOAD_RESTART_SQL = f"""
WITH so_far AS (
    SELECT loads.batch_no AS load_no, sales.*,
           sales.batch_no = max(sales.batch_no) OVER (PARTITION BY loads.batch_no, {BUSINESS_KEY_COLUMNS}) AS stands
    FROM (SELECT DISTINCT batch_no FROM bronze_sales) loads JOIN bronze_sales sales ON sales.batch_no <= loads.batch_no
)
SELECT load_no AS batch_no, count(*) FILTER (so_far.batch_no = load_no) AS batch_rows,
       count(DISTINCT branch_id) AS branch_rows, count(DISTINCT dealer_id) AS dealer_rows,
       count(DISTINCT model_id) AS model_rows, count(DISTINCT date_id) AS date_rows,
       count(DISTINCT [{BUSINESS_KEY_COLUMNS}]) AS fact_rows, coalesce(sum(revenue) FILTER (stands), 0)::BIGINT AS fact_revenue
FROM so_far GROUP BY load_no
"""


def star_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from bronze with new surrogate keys and return each member with its fact row count."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    star.full_refresh(warehouse, bronze_sales(spark, data_dir))
    fact = warehouse.read(FACT_SALES)
    dimensions = star.read_dimensions(warehouse)

    def count_facts_per_member(dimension: Dimension) -> DataFrame:
        key = dimension.surrogate_key
        fact_counts = lookup(
            dimensions[dimension],
            fact.groupBy(key).agg(count("*").alias("fact_rows")),
            [key],
        )
        return fact_counts.select(
            dimension.key,
            audits.get_attribute_column(dimension).alias("member_attribute"),
            key,
            "fact_rows",
        )

    return audits.union_dimension_reports(spark, count_facts_per_member)


GRAIN_MEMBERS = for_each_dimension(
    "SELECT '{name}' AS dimension_name, {key} AS business_key FROM grains"
)

STAR_FULL_REFRESH_SQL = f"""
WITH grains AS (SELECT DISTINCT {BUSINESS_KEY_COLUMNS} FROM bronze_sales)
SELECT dimension_name, business_key, attribute AS member_attribute,
       row_number() OVER (PARTITION BY dimension_name ORDER BY business_key) AS surrogate_key, fact_rows
FROM {dimension_members_sql(SILVER)}
JOIN (SELECT *, count(*) AS fact_rows FROM ({GRAIN_MEMBERS}) GROUP BY ALL) USING (dimension_name, business_key)
"""


def star_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, then load and roll back the last batch, and return the restored fact rows."""
    warehouse = Warehouse.temporary(spark)
    bronze = bronze_sales(spark, data_dir)
    last_batch_no = max(list_batch_numbers(bronze), default=0)
    star.load(warehouse, bronze.where(col("batch_no") < last_batch_no))
    star.load(warehouse, bronze, last_batch_no)
    star.rollback_last_load(warehouse)
    return star.wide_sales(warehouse).select(WIDE_COLUMNS)


STAR_LOAD_ROLLBACK_SQL = denormalised_star_sql(
    f"(SELECT * FROM {SILVER} QUALIFY batch_no < max(batch_no) OVER ())"
)


def star_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into the stored star schema and count the rows added to and removed from each gold table."""
    warehouse = create_seeded_warehouse(spark, data_dir, *GOLD_TABLES)
    star.load(warehouse, bronze_sales(spark, data_dir))
    return star.diff_last_load(warehouse)


def _row_diff_sql(table: str, before: str, after: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM ({before})) AS rows_before,
               (SELECT count(*) FROM (({after}) EXCEPT ALL ({before}))) AS rows_added,
               (SELECT count(*) FROM (({before}) EXCEPT ALL ({after}))) AS rows_removed"""


DIMENSION_DIFFS = for_each_dimension(
    _row_diff_sql(
        "dim_{name}",
        "SELECT * FROM members_before WHERE dimension_name = '{name}'",
        "SELECT * FROM loaded WHERE dimension_name = '{name}'",
    )
)

STAR_LOAD_DIFF_SQL = f"""
WITH members_before AS {STORED_MEMBERS}, loaded AS {_loaded_members_sql(STORED_MEMBERS, USED_KEYS)}
{DIMENSION_DIFFS} UNION ALL {_row_diff_sql("fact_sales", "SELECT * FROM stored_fact_sales", INCREMENTAL_STAR_LOAD_SQL)}
"""
