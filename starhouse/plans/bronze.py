"""Ingest raw feeds into bronze. Values are stored as received, and malformed records are quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, posexplode, when
from pyspark.sql.types import StructType

from starhouse.operators.joins import lacking_key
from starhouse.session import run_concurrently, ensure_parallelism
from starhouse.sources.csv_files import parse_lines
from starhouse.sources.json_messages import parse_strictly
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Table, Warehouse

CSV_SALES = Table("bronze", "csv_sales")
CSV_QUARANTINE = Table("audit", "csv_quarantine")
CSV_FILES = Table("audit", "csv_files")
JSON_SALES = Table("bronze", "json_sales")
JSON_QUARANTINE = Table("audit", "json_quarantine")
LANDED_SALES = Table("bronze", "landed_sales")

CSV_RECORD_SCHEMA = (
    "branch_id string, dealer_id string, model_id string, date_id string, branchname string, dealername string,"
    " revenue bigint, units_sold bigint"
)
JSON_MESSAGE_SCHEMA = (
    "branch_id string, date_id string, dealer struct<id: string, name: string>,"
    " lines array<struct<model_id: string, revenue: bigint, units_sold: bigint>>"
)


def ingest_csv(warehouse: Warehouse, lines: DataFrame) -> None:
    """Ingest lines from CSV files that have not been processed yet, skipping headers and empty lines."""
    record_schema = StructType.fromDDL(CSV_RECORD_SCHEMA)
    lineage_columns = ["line_id", "file_name", "ingested_at"]
    with warehouse.release() as release:
        ingested_files = release.read(CSV_FILES, like=lines.select("file_name"))
        new_files = lacking_key(
            lines.select("file_name").distinct(), ingested_files, ["file_name"]
        )
        is_record = (col("raw_line") != "") & ~col("raw_line").startswith(
            f"{record_schema.names[0]},"
        )
        parsed = parse_lines(
            lacking_key(ensure_parallelism(lines), ingested_files, ["file_name"]).where(
                is_record
            ),
            "raw_line",
            record_schema,
        )
        parsed = checkpoint(
            parsed.withColumn(
                "raw_line", expr("if(outcome = 'loaded', NULL, raw_line)")
            )
        )
        valid = parsed.where("outcome = 'loaded'").select(
            *lineage_columns, *record_schema.names
        )
        rejected = parsed.where("outcome != 'loaded'").select(
            *lineage_columns, "raw_line", "outcome"
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: release.append(CSV_SALES, valid),
                lambda: release.append(CSV_QUARANTINE, rejected),
                lambda: release.append(CSV_FILES, new_files),
            ],
        )


def ingest_json(warehouse: Warehouse, messages: DataFrame) -> None:
    """Ingest each new message once, as one row per sale line. Quarantine the whole message if any part is malformed."""
    with warehouse.release() as release:
        schema_template = messages.select("message_id", lit(1).alias("line_no"))
        ingested_ids = (
            release.read(JSON_SALES, like=schema_template)
            .where("line_no = 1")
            .select("message_id")
        )
        ingested_ids = ingested_ids.union(
            release.read(JSON_QUARANTINE, like=schema_template).select("message_id")
        )
        new_messages = lacking_key(messages.distinct(), ingested_ids, ["message_id"])
        is_valid = expr(
            "sale.unreadable IS NULL AND size(sale.lines) > 0 AND forall(sale.lines, x -> x IS NOT NULL)"
        )
        parsed = checkpoint(
            new_messages.withColumn(
                "sale", parse_strictly("payload", JSON_MESSAGE_SCHEMA)
            )
            .withColumn("sale", when(is_valid, col("sale")))
            .withColumn("payload", when(isnull("sale"), col("payload")))
        )
        sale_lines = parsed.select(
            "*", posexplode("sale.lines").alias("position", "line")
        ).selectExpr(
            "message_id",
            "position + 1 AS line_no",
            "sale.branch_id",
            "sale.dealer.id AS dealer_id",
            "line.model_id",
            "sale.date_id",
            "sale.dealer.name AS dealername",
            "line.revenue",
            "line.units_sold",
            "ingested_at",
        )
        rejected = parsed.where("sale IS NULL").drop("sale")
        run_concurrently(
            warehouse.spark,
            [
                lambda: release.append(JSON_SALES, sale_lines),
                lambda: release.append(JSON_QUARANTINE, rejected),
            ],
        )


def ingest_raw(warehouse: Warehouse, origin_table: str, rows: DataFrame) -> None:
    """Append source rows unchanged, tagged with ``origin_table``. New columns are added to the table schema."""
    with warehouse.release() as release:
        release.append(
            LANDED_SALES, rows.select(lit(origin_table).alias("origin_table"), "*")
        )
