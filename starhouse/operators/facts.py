"""Surrogate key lookups, dimension joins and aggregations for fact tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starhouse.operators.dimensions import Dimension, build_key_map
from starhouse.operators.joins import lookup

Dimensions = Mapping[Dimension, DataFrame]


def with_surrogate_keys(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace business keys with surrogate keys, preserving the row count. Unmatched keys become null."""
    return with_mapped_keys(
        rows, {dim: build_key_map(dim_df, dim) for dim, dim_df in dimensions.items()}
    )


def with_mapped_keys(rows: DataFrame, key_maps: Dimensions) -> DataFrame:
    """Replace business keys with surrogate keys, given the ``build_key_map`` result for each dimension."""
    for dim, key_map in key_maps.items():
        rows = lookup(rows, key_map, [dim.key]).drop(dim.key)
    return rows


def with_dimension_attributes(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Look up business keys and attributes by surrogate key. Unmatched rows get nulls.

    List dimensions from smallest to largest. The last is joined first, which keeps the other dimensions' string
    columns out of its shuffle.
    """
    for dim, dim_df in reversed(list(dimensions.items())):
        fact = lookup(fact, dim_df, [dim.surrogate_key])
    return fact


def sum_by(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures by key, keeping their column names. A sum is null if all its inputs are null."""
    return rows.groupBy(*keys).agg(
        *[expr(f"sum({measure}) AS {measure}") for measure in measures]
    )


def aggregate_to_grain(
    rows: DataFrame,
    grain: Sequence[str],
    measures: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Sum the measures to one row per grain. With ``version``, each group's highest version supersedes the rest."""
    if version is None:
        return sum_by(rows, grain, measures)
    latest_values = [
        expr(f"max_by({column}, {version}) AS {column}")
        for column in (*measures, version)
    ]
    return sum_by(rows, [*grain, version], measures).groupBy(*grain).agg(*latest_values)


def summarize(
    fact: DataFrame,
    dimensions: Dimensions,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the row count (``fact_rows``) and summed measures, grouped by the given dimension columns.

    The fact table is pre-aggregated by surrogate key, so only the aggregates are joined to the dimensions.
    """
    required_dims = {
        dim: dim_df
        for dim, dim_df in dimensions.items()
        if set(group_cols) & set(dim_df.columns)
    }
    sum_cols = ["fact_rows", *measures]
    aggregated = sum_by(
        fact.withColumn("fact_rows", lit(1)),
        [dim.surrogate_key for dim in required_dims],
        sum_cols,
    )
    return sum_by(
        with_dimension_attributes(aggregated, required_dims), group_cols, sum_cols
    )
