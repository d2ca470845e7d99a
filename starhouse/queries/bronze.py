"""Queries that ingest and conform the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhouse.model import DEALER
from starhouse.operators.merge import union_all
from starhouse.plans import bronze, legacy, unified
from starhouse.queries.inputs import (
    bronze_sales,
    read_additional_feeds,
    read_stored_dimension,
)
from starhouse.queries.sql_fragments import CATEGORY, LATEST_SALES, UNIT_PRICE
from starhouse.sources import feeds
from starhouse.sources.json_messages import profile_json_fields
from starhouse.sources.warehouse import Warehouse


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV lines into bronze or quarantine, and return each line's outcome."""
    warehouse = Warehouse.temporary(spark)
    bronze.ingest_csv(warehouse, feeds.read(spark, data_dir, "landed_csv"))
    loaded = warehouse.read(bronze.CSV_SALES).withColumn("outcome", lit("loaded"))
    return union_all([warehouse.read(bronze.CSV_QUARANTINE), loaded]).drop(
        "raw_line", "ingested_at"
    )


BRONZE_INGEST_CSV_SQL = """
WITH cut AS (
    SELECT line_id, file_name, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM landed_csv WHERE raw_line != '' AND NOT starts_with(raw_line, 'branch_id,')
), judged AS (
    SELECT line_id, file_name,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN regexp_full_match(coalesce(fields[7], '0'), '-?[0-9]{1,18}')
                 AND regexp_full_match(coalesce(fields[8], '0'), '-?[0-9]{1,18}') THEN 'loaded'
                ELSE 'bad_number' END AS outcome,
           if(outcome = 'loaded', fields, NULL) AS f
    FROM cut
)
SELECT line_id, file_name, outcome, f[1] AS branch_id, f[2] AS dealer_id, f[3] AS model_id, f[4] AS date_id,
       f[5] AS branchname, f[6] AS dealername, f[7]::BIGINT AS revenue, f[8]::BIGINT AS units_sold
FROM judged
"""


def bronze_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON messages, and return their line items and one row for each rejected message."""
    warehouse = Warehouse.temporary(spark)
    bronze.ingest_json(warehouse, feeds.read(spark, data_dir, "landed_json"))
    rejected = warehouse.read(bronze.JSON_QUARANTINE).selectExpr(
        "message_id", "0 AS line_no", "true AS is_rejected"
    )
    accepted = (
        warehouse.read(bronze.JSON_SALES)
        .withColumn("is_rejected", lit(False))
        .drop("ingested_at")
    )
    return union_all([rejected, accepted])


JSON_OBJECTS_SQL = """(
    SELECT DISTINCT message_id, ingested_at,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM landed_json)"""

BRONZE_INGEST_JSON_SQL = f"""
WITH messages AS {JSON_OBJECTS_SQL}, lines AS (
    SELECT *, unnest(items) AS line, generate_subscripts(items, 1)::INT AS line_no
    FROM (SELECT message_id, body, json_extract(body, '$.lines[*]') AS items FROM messages)
), accepted AS (
    SELECT * FROM lines
    QUALIFY bool_and(json_type(line) = 'OBJECT' AND list_bool_and([
        coalesce(json_type(v), 'NULL') = 'NULL'
        OR (json_type(v) IN ('BIGINT', 'UBIGINT') AND try_cast(v::VARCHAR AS BIGINT) IS NOT NULL)
        FOR v IN [json_extract(line, '$.revenue'), json_extract(line, '$.units_sold')]])) OVER (PARTITION BY message_id)
)
SELECT message_id, line_no, false AS is_rejected,
       body ->> '$.branch_id' AS branch_id, body ->> '$.dealer.id' AS dealer_id,
       line ->> '$.model_id' AS model_id, body ->> '$.date_id' AS date_id, body ->> '$.dealer.name' AS dealername,
       (line ->> '$.revenue')::BIGINT AS revenue, (line ->> '$.units_sold')::BIGINT AS units_sold
FROM accepted
UNION ALL BY NAME
SELECT message_id, 0 AS line_no, true AS is_rejected FROM messages ANTI JOIN accepted USING (message_id)
"""


def bronze_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current and legacy sales into one bronze table, using a separate load for each."""
    warehouse = Warehouse.temporary(spark)
    for origin in ("bronze_sales", "legacy_sales"):
        bronze.ingest_raw(warehouse, origin, feeds.read_raw(spark, data_dir, origin))
    return warehouse.read(bronze.LANDED_SALES)


BRONZE_UNION_SOURCES_SQL = """
SELECT 'bronze_sales' AS origin_table, * FROM bronze_sales
UNION ALL BY NAME SELECT 'legacy_sales' AS origin_table, * FROM legacy_sales
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the unparsed CSV lines and JSON messages into one bronze table so they can be reprocessed."""
    warehouse = Warehouse.temporary(spark)
    for origin in ("landed_csv", "landed_json"):
        bronze.ingest_raw(warehouse, origin, feeds.read_raw(spark, data_dir, origin))
    return warehouse.read(bronze.LANDED_SALES)


BRONZE_INGEST_SQL = """
SELECT 'landed_csv' AS origin_table, * FROM landed_csv
UNION ALL BY NAME SELECT 'landed_json' AS origin_table, * FROM landed_json
"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the JSON feed, with their first-seen and last-seen timestamps."""
    return profile_json_fields(
        feeds.read(spark, data_dir, "landed_json"),
        "message_id",
        "payload",
        "ingested_at",
    )


JSON_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT message_id, ingested_at, NULL::VARCHAR AS field_path, 'OBJECT' AS kind, body::JSON AS node
    FROM {JSON_OBJECTS_SQL} WHERE body IS NOT NULL
    UNION ALL
    SELECT message_id, ingested_at, if(kind = 'ARRAY', field_path || '[]', concat_ws('.', field_path, child.key)),
           child.type, child.value
    FROM nodes, json_each(node) AS child WHERE kind IN ('OBJECT', 'ARRAY')
)
SELECT field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(DISTINCT message_id) AS message_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM nodes WHERE field_path IS NOT NULL GROUP BY ALL
"""


def legacy_sales_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the string-typed legacy sales to the common sales schema and load them into silver."""
    warehouse = Warehouse.temporary(spark)
    legacy.load_conformed(warehouse, feeds.read(spark, data_dir, "legacy_sales"))
    return warehouse.read(legacy.CONFORMED_SALES)


LEGACY_SALES_CONFORM_SQL = r"""
WITH stripped AS (
    SELECT legacy_row_id, nullif(trim(COLUMNS(* EXCLUDE (legacy_row_id, ingested_at)), ' '), '') FROM legacy_sales
), converted AS (
    SELECT *,
           try_cast(CASE WHEN regexp_full_match(sold_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN sold_on
                         WHEN regexp_full_match(sold_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                         THEN sold_on[7:10] || '-' || sold_on[4:5] || '-' || sold_on[1:2] END AS DATE) AS any_day,
           if(any_day >= DATE '1900-01-01', any_day, NULL) AS sale_date,
           if(regexp_full_match(amount, '-?([0-9]{1,15}|[0-9]{1,3}(,[0-9]{3}){1,4})(\.[0-9]{1,2})?'),
              (replace(amount, ',', '')::DECIMAL(30, 2) * 100)::BIGINT, NULL) AS revenue,
           if(regexp_full_match(quantity, '-?[0-9]{1,9}'), quantity::BIGINT, NULL) AS units_sold
    FROM stripped
)
SELECT legacy_row_id,
       translate(outlet_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS branch_id,
       translate(dealer_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS dealer_id,
       model_id, coalesce(dealername, 'Unknown') AS dealername, sale_date, revenue, units_sold,
       (sold_on IS NOT NULL AND sale_date IS NULL)::INT + (amount IS NOT NULL AND revenue IS NULL)::INT
           + (quantity IS NOT NULL AND units_sold IS NULL)::INT AS failed_fields
FROM converted
"""


def legacy_dealer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing dealer ids in the legacy sales by fuzzy matching on dealer name."""
    return legacy.match_dealers(
        feeds.read(spark, data_dir, "legacy_sales"),
        read_stored_dimension(spark, data_dir, DEALER),
    )


def conform_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the latest version of each bronze sale to the common sales schema, normalising ids and names."""
    return unified.conform_current_sales(bronze_sales(spark, data_dir))


def _build_sale_entity_sql(origin: str, id_column: str, rows: str) -> str:
    normalise_id = "translate(nullif(trim({}, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')".format
    return f"""
        SELECT '{origin}' AS origin, {id_column} AS record_id, coalesce(line_no, 1) AS line_no,
               {normalise_id("branch_id")} AS branch_id, {normalise_id("dealer_id")} AS dealer_id,
               nullif(trim(model_id, ' '), '') AS model_id, {normalise_id("date_id")} AS date_id,
               nullif(trim(branchname, ' '), '') AS branchname,
               coalesce(nullif(trim(dealername, ' '), ''), 'Unknown') AS dealername,
               sale_date, revenue, units_sold, ingested_at
        FROM (({rows}) UNION ALL BY NAME
              SELECT NULL::INT AS line_no, NULL::VARCHAR AS date_id, NULL::VARCHAR AS branchname,
                     NULL::DATE AS sale_date WHERE false)"""


CONFORM_ENTITY_SQL = _build_sale_entity_sql("current", "sale_id", LATEST_SALES)


def silver_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales from all four feeds into one silver table with the common sales schema."""
    warehouse = Warehouse.temporary(spark)
    unified.ingest_feeds(warehouse, *read_additional_feeds(spark, data_dir))
    unified.load(warehouse, bronze_sales(spark, data_dir))
    return warehouse.read(unified.ALL_SALES)


def _build_landed_sales_sql(
    origin: str, id_column: str, feed: str, rows: str, predicate: str
) -> str:
    with_ingested_at = f"({rows}) JOIN (SELECT DISTINCT {id_column}, ingested_at FROM {feed}) USING ({id_column})"
    return _build_sale_entity_sql(
        origin, id_column, f"SELECT * FROM {with_ingested_at} WHERE {predicate}"
    )


SILVER_ALL_SOURCES_SQL = f"""
WITH sales AS (
    {CONFORM_ENTITY_SQL}
    UNION ALL {_build_landed_sales_sql("csv", "line_id", "landed_csv", BRONZE_INGEST_CSV_SQL, "outcome = 'loaded'")}
    UNION ALL {_build_landed_sales_sql("json", "message_id", "landed_json", BRONZE_INGEST_JSON_SQL, "NOT is_rejected")}
    UNION ALL {_build_landed_sales_sql("legacy", "legacy_row_id", "legacy_sales", LEGACY_SALES_CONFORM_SQL, "true")}
), pairs AS (
    SELECT date_id AS id, sale_date AS day, count(*) AS n
    FROM ({_build_sale_entity_sql("current", "sale_id", "SELECT * FROM bronze_sales")})
    WHERE date_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT sales.* REPLACE (coalesce(date_id, usual_id) AS date_id, coalesce(sale_date, usual_day) AS sale_date),
       {CATEGORY} AS model_category, {UNIT_PRICE} AS revperunit
FROM sales
LEFT JOIN (SELECT day, first(id ORDER BY n DESC, id) AS usual_id FROM pairs GROUP BY day) ON day = sale_date
LEFT JOIN (SELECT id, first(day ORDER BY n DESC, day) AS usual_day FROM pairs GROUP BY id) ON id = date_id
"""
