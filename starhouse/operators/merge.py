"""Key-based merge helpers: latest-record deduplication, unions and pre-upsert uniqueness validation."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starhouse.functions.names import quoted
from starhouse.operators.joins import estimate_byte_size, filled, with_join_hint
from starhouse.sources.scratch import checkpoint_measured


class DuplicateKeyError(ValueError):
    """Raised when an upsert source has duplicate merge keys. ``repeated`` lists them with their ``row_count``."""

    def __init__(self, keys: Sequence[str], duplicate_keys: DataFrame, key_count: int):
        super().__init__(
            f"{key_count} values of ({', '.join(keys)}) occur more than once in the source"
        )
        self.repeated = duplicate_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so partial aggregation reduces each key to one row per task before
    the shuffle.
    """
    value_columns = [quoted(column) for column in rows.columns if column not in keys]
    if not value_columns:
        return rows.distinct()
    latest = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(map(quoted, order))})) AS _newest"
    )
    output_columns = [
        quoted(column) if column in keys else f"_newest.{quoted(column)}"
        for column in rows.columns
    ]
    return rows.groupBy(*map(quoted, keys)).agg(latest).selectExpr(*output_columns)


def require_unique_keys(
    source: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> None:
    """Raise ``DuplicateKeyError`` if multiple source rows have the same merge key."""
    key_counts = (
        (source if match_nulls else filled(source, keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    duplicate_keys, metrics = checkpoint_measured(
        key_counts.where("row_count > 1"),
        keys=count("*"),
        size=estimate_byte_size(key_counts),
    )
    if metrics["keys"]:
        raise DuplicateKeyError(
            keys, with_join_hint(duplicate_keys, metrics["size"]), metrics["keys"]
        )
