"""Dealer and branch history, the dealer master and dealer relationships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import history
from starhouse.operators.joins import filled
from starhouse.operators.merge import union_all
from starhouse.plans import branches, dealers
from starhouse.queries.inputs import bronze_sales, dealer_changes, publish_and_read
from starhouse.queries.sql_fragments import (
    LATEST_DEALER_CHANGES,
    LATEST_SALES,
    NORMALISED_NAME,
    scd2_history_sql,
)
from starhouse.sources import feeds
from starhouse.sources.warehouse import Warehouse

STORED_HISTORY = "stored_dealer_history"
FIRST_COUNTED_MONTH = date(2020, 1, 1)
LAST_COUNTED_MONTH = date(2022, 12, 1)


def dealer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of dealer names and territories from the full change feed."""
    warehouse = Warehouse.temporary(spark)
    dealers.build_history(warehouse, dealer_changes(spark, data_dir))
    return warehouse.read(dealers.FEED_HISTORY)


DEALER_SCD2_HISTORY_SQL = (
    f"SELECT * FROM {scd2_history_sql('dealer_changes', 'dealername, territory')}"
)


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of dealer ownership from the change feed's ``parent_dealer_id``."""
    return history.versions(
        dealer_changes(spark, data_dir), dealers.build_scd2_config("parent_dealer_id")
    )


SCD2_HISTORY_SQL = (
    f"SELECT * FROM {scd2_history_sql('dealer_changes', 'parent_dealer_id')}"
)


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with warehouse.release() as release:
        release.adopt(
            dealers.HISTORY,
            feeds.location(data_dir, STORED_HISTORY),
            feeds.SCHEMAS[STORED_HISTORY],
        )
    return warehouse


def dealer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored SCD Type 2 history."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    dealers.merge_into_history(warehouse, dealer_changes(spark, data_dir))
    return warehouse.read(dealers.HISTORY)


DEALER_SCD2_MERGE_SQL = f"""
WITH last AS (
    SELECT * FROM stored_dealer_history WHERE dealer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY valid_from DESC, version_id DESC) = 1
), applied AS (
    SELECT c.* FROM dealer_changes c LEFT JOIN last USING (dealer_id)
    WHERE (changed_at <= valid_from OR changed_at <= valid_to) IS NOT TRUE
    UNION ALL BY NAME
    SELECT dealer_id, dealername, territory, valid_from AS changed_at FROM last WHERE valid_to IS NULL
), continued AS (
    SELECT last.version_id, v.* FROM {scd2_history_sql("applied", "dealername, territory")} v
    LEFT JOIN last USING (dealer_id, valid_from)
)
SELECT s.* REPLACE (coalesce(c.valid_to, s.valid_to) AS valid_to, s.is_current AND c.valid_to IS NULL AS is_current)
FROM stored_dealer_history s LEFT JOIN continued c USING (version_id)
UNION ALL BY NAME
SELECT * REPLACE (
    row_number() OVER (ORDER BY dealer_id, valid_from)
    + (SELECT coalesce(max(version_id), 0) FROM stored_dealer_history) AS version_id)
FROM continued WHERE continued.version_id IS NULL
"""


def dealer_scd2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the territory history incrementally and return the versions each batch inserted, updated or removed."""
    warehouse = Warehouse.temporary(spark)
    dealers.keep_territory_history(warehouse, dealer_changes(spark, data_dir))
    schema = (
        "batch_no int, dealer_id string, valid_from timestamp_ntz, effect string, territory string,"
        " valid_to timestamp_ntz"
    )
    return warehouse.read_or_empty(dealers.TERRITORY_HISTORY_CHANGES, schema)


DEALER_SCD2_LATE_CHANGES_SQL = f"""
WITH loads AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS load_no
    FROM (SELECT DISTINCT batch_no FROM dealer_changes)
), so_far AS (
    SELECT load_no, c.* FROM loads JOIN dealer_changes c ON c.batch_no <= loads.batch_no
), later AS {scd2_history_sql("so_far", "territory", entity="load_no, dealer_id")},
earlier AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM later)
SELECT batch_no, dealer_id, valid_from,
       CASE WHEN earlier.is_current IS NULL THEN 'inserted' WHEN later.is_current IS NULL THEN 'removed'
            ELSE 'updated' END AS effect,
       if(effect = 'removed', earlier.territory, later.territory) AS territory,
       if(effect = 'removed', earlier.valid_to, later.valid_to) AS valid_to
FROM later FULL JOIN earlier USING (load_no, dealer_id, valid_from) JOIN loads USING (load_no)
WHERE effect != 'updated' OR earlier.territory IS DISTINCT FROM later.territory
   OR earlier.valid_to IS DISTINCT FROM later.valid_to
"""


def branch_scd2_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the SCD Type 2 history of branch names from the sales batches."""
    return publish_and_read(
        branches.HISTORY, branches.build_name_history(bronze_sales(spark, data_dir))
    )


BRANCH_SCD2_FROM_LOADS_SQL = """
WITH opened AS (
    SELECT * FROM (
        SELECT branch_id, batch_no, max(branchname) AS branchname
        FROM bronze_sales WHERE branch_id IS NOT NULL GROUP BY ALL
    ) JOIN (SELECT batch_no, max(ingested_at) AS valid_from FROM bronze_sales GROUP BY ALL) USING (batch_no)
    QUALIFY [branchname] IS DISTINCT FROM lag([branchname]) OVER (PARTITION BY branch_id ORDER BY batch_no)
)
SELECT branch_id, batch_no AS from_batch_no, branchname, valid_from,
       lead(valid_from) OVER (PARTITION BY branch_id ORDER BY batch_no) AS valid_to, valid_to IS NULL AS is_current
FROM opened
"""


def dealer_master_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 dealer master after applying all batches of inserts, updates and deletes."""
    warehouse = Warehouse.temporary(spark)
    changes = dealer_changes(spark, data_dir)
    dealers.keep_master(warehouse, changes)
    schema = changes.selectExpr(*dealers.MASTER_COLUMNS, "true AS is_deleted").schema
    return (
        warehouse.read_or_empty(dealers.MASTER, schema)
        .where("NOT is_deleted")
        .select(dealers.MASTER_COLUMNS)
    )


DEALER_MASTER_APPLY_CHANGES_SQL = f"""
SELECT dealer_id, dealername, territory, parent_dealer_id, changed_at, change_id
FROM {LATEST_DEALER_CHANGES} WHERE change_type IS DISTINCT FROM 'delete'
"""


def sales_point_in_time_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its dealer's name and territory as of the sale date."""
    return dealers.join_dealer_as_of_sale_date(
        bronze_sales(spark, data_dir), dealer_changes(spark, data_dir)
    )


SALES_POINT_IN_TIME_DEALER_SQL = f"""
SELECT sale_id, s.dealer_id, sale_date, revenue,
       change_id IS NOT NULL AND change_type IS DISTINCT FROM 'delete' AS is_matched,
       if(is_matched, c.dealername, NULL) AS dealername, if(is_matched, c.territory, NULL) AS territory
FROM {LATEST_SALES} s ASOF LEFT JOIN (
    SELECT *, changed_at::DATE AS day FROM dealer_changes
    QUALIFY row_number() OVER (PARTITION BY dealer_id, day ORDER BY changed_at DESC, change_id DESC) = 1
) c ON c.dealer_id = s.dealer_id AND c.day <= s.sale_date
"""


def fact_dealer_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored history and assign each sale the key of the dealer version valid on its sale date."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    dealers.merge_into_history(warehouse, dealer_changes(spark, data_dir))
    dealers.key_sales_to_versions(warehouse, bronze_sales(spark, data_dir))
    return warehouse.read(dealers.SALES_BY_VERSION)


FACT_DEALER_VERSION_KEYS_SQL = f"""
SELECT sale_id, s.dealer_id, sale_date, revenue, units_sold,
       if(valid_to::DATE <= sale_date, NULL, v.version_id) AS version_id
FROM {LATEST_SALES} s
LEFT JOIN ({DEALER_SCD2_MERGE_SQL}) v ON v.dealer_id = s.dealer_id AND valid_from::DATE <= sale_date
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY valid_from DESC, v.version_id DESC) = 1
"""


def dealer_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored history for overlaps, gaps, incorrect ``is_current`` flags and redundant versions."""
    stored_history = feeds.read(spark, data_dir, STORED_HISTORY)
    return history.audit(
        stored_history, "dealer_id", ["dealername", "territory"], no_key="no_dealer"
    )


DEALER_HISTORY_AUDIT_SQL = """
SELECT * FROM (
    SELECT version_id, unnest([
        if(dealer_id IS NULL, 'no_dealer', NULL),
        if(valid_to <= valid_from, 'empty_interval', NULL),
        if(is_current = (valid_to IS NOT NULL), 'wrong_flag', NULL),
        if(coalesce(valid_to, 'infinity') > next_from, 'overlap', NULL),
        if(valid_to < next_from, 'gap', NULL),
        if(valid_to = next_from AND [dealername, territory] IS NOT DISTINCT FROM next_state, 'no_change', NULL)
    ]) AS problem, dealer_id
    FROM (
        SELECT *, if(dealer_id IS NULL, NULL, lead(valid_from) OVER in_order) AS next_from,
               lead([dealername, territory]) OVER in_order AS next_state
        FROM stored_dealer_history WINDOW in_order AS (PARTITION BY dealer_id ORDER BY valid_from, version_id)))
WHERE problem IS NOT NULL
"""


def dealer_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair audit violations in the stored history so each dealer has at most one valid version at a time."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    dealers.repair_history(warehouse)
    return warehouse.read(dealers.HISTORY)


DEALER_HISTORY_REPAIR_SQL = """
WITH usable AS (
    SELECT * FROM stored_dealer_history WHERE dealer_id IS NOT NULL AND coalesce(valid_to, 'infinity') > valid_from
    QUALIFY version_id = max(version_id) OVER (PARTITION BY dealer_id, valid_from)
), clipped AS (
    SELECT * REPLACE (least(valid_to, lead(valid_from) OVER (PARTITION BY dealer_id ORDER BY valid_from)) AS valid_to)
    FROM usable
), marked AS (
    SELECT *, lag(valid_to) OVER in_order IS DISTINCT FROM valid_from
           OR lag([dealername, territory]) OVER in_order IS DISTINCT FROM [dealername, territory] AS starts_run
    FROM clipped WINDOW in_order AS (PARTITION BY dealer_id ORDER BY valid_from)
)
SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT arg_min(version_id, valid_from) AS version_id, dealer_id, dealername, territory,
           min(valid_from) AS valid_from, arg_max_null(valid_to, valid_from) AS valid_to
    FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY dealer_id ORDER BY valid_from) AS run FROM marked)
    GROUP BY dealer_id, dealername, territory, run)
"""


def dealer_month_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dealers and new arrivals per territory at each month end over the three years of stored history."""
    stored_history = feeds.read(spark, data_dir, STORED_HISTORY)
    counts = history.count_members_at_month_end(
        stored_history,
        "dealer_id",
        "territory",
        FIRST_COUNTED_MONTH,
        LAST_COUNTED_MONTH,
    )
    return counts.withColumnRenamed("member_count", "dealer_count")


DEALER_MONTH_END_COUNTS_SQL = """
WITH in_force AS (
    SELECT moment, dealer_id, territory
    FROM generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH) months(moment)
    JOIN stored_dealer_history ON valid_from < moment AND coalesce(valid_to, 'infinity') >= moment
    WHERE dealer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY moment, dealer_id ORDER BY valid_from DESC, version_id DESC) = 1
)
SELECT now.moment::DATE - 1 AS month_end, now.territory, count(*) AS dealer_count,
       count(*) - count(earlier.dealer_id) AS arrival_count
FROM in_force now LEFT JOIN in_force earlier
    ON earlier.dealer_id = now.dealer_id AND earlier.moment + INTERVAL 1 MONTH = now.moment
   AND earlier.territory IS NOT DISTINCT FROM now.territory
GROUP BY ALL
"""


def sales_awaiting_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales deferred because their dealer had not arrived, with the batch that released them, if any."""
    warehouse = Warehouse.temporary(spark)
    dealers.release_sales_with_dealer(
        warehouse, bronze_sales(spark, data_dir), dealer_changes(spark, data_dir)
    )
    schema = "sale_id bigint, batch_no int, dealer_id string, revenue bigint, released_batch_no int"
    released = filled(
        warehouse.read_or_empty(dealers.RELEASED_SALES, schema), ["released_batch_no"]
    )
    deferred_sales = union_all(
        [released, warehouse.read_or_empty(dealers.PENDING_SALES, schema)]
    )
    return deferred_sales.select(
        "sale_id", "batch_no", "dealer_id", "revenue", "released_batch_no"
    )


SALES_AWAITING_DEALER_SQL = """
SELECT DISTINCT sale_id, batch_no, dealer_id, revenue, released_batch_no
FROM bronze_sales
LEFT JOIN (SELECT dealer_id, min(batch_no) AS released_batch_no FROM dealer_changes GROUP BY ALL) USING (dealer_id)
WHERE released_batch_no IS NULL OR released_batch_no > batch_no
"""


def dealer_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ownership hierarchy and roll revenue up to every ancestor."""
    return dealers.build_ownership_rollup(
        dealer_changes(spark, data_dir), bronze_sales(spark, data_dir)
    )


DEALER_GROUP_ROLLUP_SQL = f"""
WITH RECURSIVE alive AS (
    SELECT * FROM {LATEST_DEALER_CHANGES} WHERE change_type IS DISTINCT FROM 'delete'
), dealers AS (
    SELECT d.dealer_id, owner.dealer_id AS owner_id, coalesce(earned, 0)::BIGINT AS own_revenue
    FROM alive d LEFT JOIN alive owner ON owner.dealer_id = d.parent_dealer_id AND owner.dealer_id != d.dealer_id
    LEFT JOIN (SELECT dealer_id, sum(revenue) AS earned FROM {LATEST_SALES} GROUP BY ALL) s ON s.dealer_id = d.dealer_id
), rooted AS (
    SELECT dealer_id, [dealer_id] AS chain, own_revenue FROM dealers WHERE owner_id IS NULL
    UNION ALL
    SELECT d.dealer_id, list_append(chain, d.dealer_id), d.own_revenue
    FROM dealers d JOIN rooted ON owner_id = rooted.dealer_id
), group_totals AS (
    SELECT dealer_id, sum(own_revenue)::BIGINT AS group_revenue
    FROM (SELECT unnest(chain) AS dealer_id, own_revenue FROM rooted) GROUP BY ALL
)
SELECT dealer_id, chain[1] AS root_dealer_id, (len(chain) - 1)::INT AS levels_below_root,
       dealers.own_revenue, group_revenue
FROM dealers LEFT JOIN rooted USING (dealer_id) LEFT JOIN group_totals USING (dealer_id)
"""


def dealer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealer ids linked by shared names to identify likely duplicates."""
    return dealers.find_duplicate_clusters(bronze_sales(spark, data_dir))


DEALER_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id, {NORMALISED_NAME} AS name FROM bronze_sales WHERE dealer_id IS NOT NULL
), reached AS (
    SELECT dealer_id, dealer_id AS other FROM names
    UNION
    SELECT reached.dealer_id, b.dealer_id FROM reached JOIN names a ON a.dealer_id = other JOIN names b USING (name)
)
SELECT dealer_id, min(other) AS master_dealer_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""
