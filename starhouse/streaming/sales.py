"""Streaming jobs for bronze sales.

None of them uses a watermark: rows can arrive months late, and results must not depend on arrival time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.measures import total
from starhouse.model import BUSINESS_GRAIN, MEASURES, model_category
from starhouse.operators.dimensions import build_key_map
from starhouse.operators.facts import sum_by
from starhouse.operators.joins import filled, lacking_key
from starhouse.operators.merge import get_latest_records, union_all
from starhouse.plans import silver, star
from starhouse.plans.loading import list_batch_numbers
from starhouse.session import run_concurrently
from starhouse.sources.scratch import checkpoint
from starhouse.sources.warehouse import Release, Table, Warehouse
from starhouse.streaming.running import (
    UNTIL_CAUGHT_UP,
    Trigger,
    small_state,
    start_parquet_sink,
    start_warehouse_sink,
)

UNIQUE_SALES = Table("bronze", "unique_sales")
WEEK_TOTALS = Table("gold", "category_week_totals")
WEEK_TOTALS_SEEN_SALES = Table("silver", "category_week_sales_seen")
LATE_SALES = Table("audit", "sales_too_late_for_week")
UNKNOWN_MEMBERS = Table("audit", "unknown_members")
QUALITY_WINDOWS = Table("audit", "quality_windows")

# Deduplication key: rows that match on these columns are duplicates.
SALE_VERSION = ["sale_id", "batch_no"]
MAX_DAYS_LATE = 14
QUALITY_WINDOW_DAYS = 7
QUALITY_CHECKS = {
    "row_count": "true",
    "null_key_rows": " OR ".join(f"{column} IS NULL" for column in BUSINESS_GRAIN),
    "null_measure_rows": " OR ".join(f"{column} IS NULL" for column in MEASURES),
    "unnamed_dealer_rows": silver.IS_DEALER_NAME_NULL,
    "equal_name_rows": silver.BRANCH_NAME_EQUALS_DEALER_NAME,
}


def append_silver(
    sales: DataFrame, folder: str, progress: str, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Enrich the sales stream and append it to a silver directory."""
    return start_parquet_sink(silver.enrich(sales), folder, progress, trigger)


def deduplicate_micro_batch(micro_batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Return one row per sale version in the micro-batch, excluding versions already in ``seen``.

    Duplicates can arrive arbitrarily late, so streaming ``dropDuplicates`` would need unbounded state, and it would
    send all duplicates of a row to one task. This instead deduplicates before the shuffle and keeps state in a
    table, reading only the batch numbers present in the micro-batch.
    """
    seen_keys = seen.select(*SALE_VERSION).where(
        col("batch_no").isin(list_batch_numbers(micro_batch))
    )
    combined = union_all(
        [
            micro_batch.withColumn("_seen", lit(False)),
            seen_keys.withColumn("_seen", lit(True)),
        ]
    )
    return (
        get_latest_records(combined, SALE_VERSION, ["_seen"])
        .where("NOT _seen")
        .drop("_seen")
    )


def drop_repeats(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Deduplicate the stream and append it to a table. Corrections are kept."""

    def process_batch(release: Release, rows: DataFrame) -> None:
        release.append(
            UNIQUE_SALES,
            deduplicate_micro_batch(rows, release.read(UNIQUE_SALES, like=rows)),
        )

    return start_warehouse_sink(
        sales.writeStream, warehouse, UNIQUE_SALES.name, process_batch, trigger
    )


def keep_week_totals(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain totals by sale week and category. Rows that lack a date or arrive too late go to an audit table."""
    is_on_time = expr(
        f"(datediff(CAST(ingested_at AS DATE), sale_date) <= {MAX_DAYS_LATE}) IS TRUE"
    )
    entries = sales.select(
        *SALE_VERSION,
        trunc("sale_date", "week").alias("week_start"),
        model_category().alias("model_category"),
        *[coalesce(measure, lit(0)).alias(measure) for measure in MEASURES],
        when(~is_on_time, struct("*")).alias("diverted"),
    )
    return start_warehouse_sink(
        entries.writeStream, warehouse, WEEK_TOTALS.name, _update_week_totals, trigger
    )


def _update_week_totals(release: Release, entries: DataFrame) -> None:
    new_sales = checkpoint(
        deduplicate_micro_batch(
            entries, release.read(WEEK_TOTALS_SEEN_SALES, like=entries)
        )
    )
    group_cols = ["week_start", "model_category"]
    sum_cols = ["sale_count", *MEASURES]
    on_time_sales = new_sales.where("diverted IS NULL").selectExpr(
        *group_cols, "1 AS sale_count", *MEASURES
    )
    totals = sum_by(
        release.read(WEEK_TOTALS, like=on_time_sales).unionByName(on_time_sales),
        group_cols,
        sum_cols,
    )
    run_concurrently(
        release.spark,
        [
            partial(release.replace, WEEK_TOTALS, totals),
            partial(
                release.append,
                LATE_SALES,
                filled(new_sales, ["diverted"]).select("diverted.*"),
            ),
            partial(
                release.append, WEEK_TOTALS_SEEN_SALES, new_sales.select(*SALE_VERSION)
            ),
        ],
    )


def watch_unknown_members(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Track business keys missing from the gold dimensions. A key is removed once it appears in its dimension."""
    writer = sales.select(*BUSINESS_GRAIN, "revenue", "ingested_at").writeStream
    return start_warehouse_sink(
        writer, warehouse, UNKNOWN_MEMBERS.name, _update_unknown_members, trigger
    )


def _update_unknown_members(release: Release, rows: DataFrame) -> None:
    key_cols = ["dimension_name", "business_key"]
    dimensions = star.read_dimensions(release)
    known_keys = union_all(
        build_key_map(members, dimension)
        .select(lit(dimension.name), dimension.key)
        .toDF(*key_cols)
        for dimension, members in dimensions.items()
    )
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in dimensions
    )
    unpivoted = rows.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension_name, business_key)",
        "1 AS row_count",
        "revenue",
        "ingested_at AS first_seen",
        "ingested_at AS last_seen",
    )
    key_stats = (
        filled(
            release.read(UNKNOWN_MEMBERS, like=unpivoted).unionByName(unpivoted),
            ["business_key"],
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            total("revenue").alias("revenue"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    release.replace(UNKNOWN_MEMBERS, lacking_key(key_stats, known_keys, key_cols))


def monitor_quality(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain data quality counts per source system, over seven-day sliding windows that start every midnight.

    The streaming state holds one row per day and source system. Windows are summed from these daily counts, so
    each sale is aggregated once instead of being exploded into seven windows.
    """
    counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in QUALITY_CHECKS.items()
    ]
    daily = sales.groupBy(
        col("ingested_at").cast("date").alias("day"), "source_system"
    ).agg(*counts)
    writer = daily.writeStream.outputMode("complete")
    with small_state(sales.sparkSession):
        return start_warehouse_sink(
            writer, warehouse, QUALITY_WINDOWS.name, _update_quality_windows, trigger
        )


def _update_quality_windows(release: Release, daily: DataFrame) -> None:
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(QUALITY_WINDOW_DAYS - 1)))
    )
    exploded = exploded.withColumn("window_start", date_sub("day", "age"))
    release.replace(
        QUALITY_WINDOWS,
        sum_by(exploded, ["window_start", "source_system"], list(QUALITY_CHECKS)),
    )
