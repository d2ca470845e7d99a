"""Data profiling and quality checks for any table. They only report, and never modify or drop rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    spark_partition_id,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from starhouse.functions.measures import total
from starhouse.functions.names import quoted
from starhouse.operators.dimensions import Dimension
from starhouse.operators.facts import Dimensions
from starhouse.operators.merge import union_all

# A sketch overestimates a count by at most 3.5 * rows / counters. This caps the error at a sixth of the minimum share.
COUNTERS_PER_FREQUENT_VALUE = 21
SKETCH_MERGE_GROUPS = 256
# For each check, the number of violations contributed by one surrogate key or business key.
INTEGRITY_CHECKS = {
    "null_business_key": "if(id IS NULL, bearers, 0)",
    "duplicate_business_key": "if(id IS NULL, 0, bearers - 1)",
    "unused_member": "if(facts = 0, listings, 0)",
    "null_foreign_key": "if(key IS NULL, facts, 0)",
    "orphan_foreign_key": "if(key IS NOT NULL AND listings = 0, facts, 0)",
    "duplicate_grain": "facts - grains",
}


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return a single row with each column's null count under that column's name."""
    return rows.selectExpr(
        *[f"count_if({name} IS NULL) AS {name}" for name in map(quoted, rows.columns)]
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, and its min, max and most frequent value.

    All columns share one scan and one large shuffle. Values are compared in their native type and output as strings.
    """
    column_types = {name: rows.schema[name].dataType for name in columns}
    field_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(
            dict.fromkeys([StringType(), *column_types.values()])
        )
    }
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *[
                (
                    col(quoted(name))
                    if data_type == column_types[name]
                    else lit(None).cast(data_type)
                ).alias(field)
                for data_type, field in field_by_type.items()
            ],
        )
        for name in columns
    ]
    value_counts = (
        rows.select(inline(array(*column_structs)))
        .groupBy("column_name", *field_by_type.values())
        .count()
    )
    # A placeholder row with a null count keeps each column in the report when the table is empty.
    placeholders = rows.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    display_value = coalesce(
        *[col(field).cast("string") for field in field_by_type.values()]
    )
    frequency = col("count")
    is_not_null = display_value.isNotNull()
    sort_key = when(is_not_null, struct(*field_by_type.values()))
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            total(when(~is_not_null, frequency)).alias("null_count"),
            total(when(trim(field_by_type[StringType()]) == "", frequency)).alias(
                "blank_count"
            ),
            count(display_value).alias("distinct_count"),
            min_by(display_value, sort_key).alias("min_value"),
            max_by(display_value, sort_key).alias("max_value"),
            min_by(
                display_value, when(is_not_null, struct(-frequency, sort_key))
            ).alias("top_value"),
            coalesce(F.max(when(is_not_null, frequency)), lit(0)).alias("top_count"),
        )
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values found in at least ``min_share`` of the rows, as strings with ``estimated_rows``.

    A single pass builds a fixed-size sketch per column, so the long tail of rare values is never shuffled. Counts
    are never underestimated, and are overestimated by at most a sixth of ``min_share``. There are no false
    negatives, but values just below the threshold may also be reported.
    """
    top_k = math.ceil(1 / min_share) + 1
    num_counters = top_k * COUNTERS_PER_FREQUENT_VALUE
    quoted_columns = [quoted(name) for name in columns]
    sketches = [
        expr(f"approx_top_k_accumulate(string({name}), {num_counters}) AS {name}")
        for name in quoted_columns
    ]
    merged_sketches = [
        expr(f"approx_top_k_combine({name}, {num_counters}) AS {name}")
        for name in quoted_columns
    ]
    # Merge in two stages so that no task receives a sketch from every input partition. The second stage groups
    # by a constant because a global merge fails on an empty partition.
    return (
        rows.withColumn("_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("total_rows"), *sketches)
        .groupBy(lit("all"))
        .agg(F.sum("total_rows").alias("total_rows"), *merged_sketches)
        .selectExpr(
            "total_rows",
            *[
                f"approx_top_k_estimate({name}, {top_k}) AS {name}"
                for name in quoted_columns
            ],
        )
        .unpivot(["total_rows"], quoted_columns, "column_name", "top")
        .selectExpr(
            "column_name", "inline(top) AS (value, estimated_rows)", "total_rows"
        )
        .where(
            col("value").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )


def count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table snapshots into one row of ``rows_before``, ``rows_added`` and ``rows_removed``.

    Duplicate rows are counted individually.
    """
    combined_df = union_all(
        [before.withColumn("_old", lit(1)), after.withColumn("_old", lit(0))]
    )
    grouped = combined_df.groupBy(*map(quoted, combined_df.drop("_old").columns))
    return grouped.agg(F.sum("_old").alias("_old"), expr("sum(1 - _old) AS _new")).agg(
        total("_old").alias("rows_before"),
        total(expr("greatest(_new - _old, 0)")).alias("rows_added"),
        total(expr("greatest(_old - _new, 0)")).alias("rows_removed"),
    )


def build_integrity_report(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count a star schema's integrity ``violations`` per ``subject`` and ``check_name``, including zero counts.

    The fact table is scanned once and counted by grain. Foreign key usage is derived from those counts.
    """
    surrogate_keys = [dimension.surrogate_key for dimension in dimensions]
    grain_counts = fact.groupBy(*surrogate_keys).agg(count("*").alias("facts"))
    foreign_keys = grain_counts.select(
        posexplode(array(*surrogate_keys)).alias("dimension", "key"), "facts"
    )
    members = union_all(
        dimension_df.selectExpr(
            f"{index} AS dimension",
            f"{dimension.surrogate_key} AS key",
            f"string({dimension.key}) AS id",
        )
        for index, (dimension, dimension_df) in enumerate(dimensions.items())
    )
    surrogate_key_counts = union_all(
        [foreign_keys, members.withColumn("listings", lit(1))]
    ).groupBy("dimension", "key")
    sums = [total(name).alias(name) for name in ("facts", "listings")]
    surrogate_key_counts = surrogate_key_counts.agg(
        *sums, count("facts").alias("grains")
    )
    business_key_counts = members.groupBy("dimension", "id").agg(
        count("*").alias("bearers")
    )
    all_dimensions = fact.sparkSession.range(
        len(surrogate_keys), numPartitions=1
    ).selectExpr("int(id) AS dimension")
    violation_counts = union_all(
        [surrogate_key_counts, business_key_counts, all_dimensions]
    ).groupBy("dimension")
    violation_counts = violation_counts.agg(
        *[
            total(expr(check_sql)).alias(name)
            for name, check_sql in INTEGRITY_CHECKS.items()
        ]
    )

    # Each dimension's counts cover the whole fact table, so duplicate grains are reported from just one of them.
    is_fact_check = col("check_name") == "duplicate_grain"
    dimension_names = lit([dimension.name for dimension in dimensions])
    checks = violation_counts.unpivot(
        ["dimension"], list(INTEGRITY_CHECKS), "check_name", "violations"
    )
    subject = (
        when(is_fact_check, "fact")
        .otherwise(dimension_names[col("dimension")])
        .alias("subject")
    )
    return checks.where(~is_fact_check | (col("dimension") == 0)).select(
        subject, "check_name", "violations"
    )


def get_key_high_water_marks(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each dimension's max and next surrogate key, and the count of fact rows at or above the next key.

    Those fact rows are currently orphans, and would silently join to a new member once their key is assigned.
    """

    def get_high_water_mark(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
        key = dimension.surrogate_key
        key_stats = dimension_df.selectExpr(
            "count(*) AS row_count",
            f"max({key}) AS max_key",
            f"coalesce(max({key}), 0) + 1 AS next_key",
        )
        orphan_count = fact.where(
            col(key) >= key_stats.select("next_key").scalar()
        ).agg(count("*"))
        return key_stats.select(
            lit(dimension.name).alias("dimension_name"),
            "*",
            orphan_count.scalar().alias("fact_rows_above"),
        )

    return union_all(
        get_high_water_mark(dimension, dimension_df)
        for dimension, dimension_df in dimensions.items()
    )
