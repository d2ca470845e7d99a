"""Skew-tolerant lag, lead and as-of joins, for tables where one key may hold a large share of the rows.

A window sends all rows of a key to one task. That is the cheapest plan for non-skewed keys, so they use it. Hot
keys are instead range-partitioned by time into slices. Each slice is windowed separately and receives the one
boundary value it needs from the neighbouring slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starhouse.operators.joins import (
    estimate_byte_size,
    filled,
    having_key,
    lacking_key,
    with_join_hint,
)
from starhouse.operators.merge import get_latest_records, union_all
from starhouse.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    range_partition,
    get_hot_key_threshold,
)
from starhouse.sources.scratch import checkpoint_measured


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with at most one row per key and ``order`` value."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        tie_break: Sequence[str] = (),
    ) -> "Timeline":
        """Build a timeline, deduplicating on ``keys`` and ``order`` by keeping the highest ``tie_break``.

        Without a ``tie_break``, the rows must already be unique on those columns. The input is read more than once,
        so checkpoint it if it is expensive to compute.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                get_latest_records(df, [*keys, *order], tie_break) if tie_break else df
            )

        threshold = get_hot_key_threshold(rows.sparkSession)
        hot_keys = (
            rows.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .where(col("_rows") > threshold)
            .drop("_rows")
        )
        hot_keys, metrics = checkpoint_measured(
            hot_keys, size=estimate_byte_size(hot_keys)
        )
        if not metrics["size"]:
            return cls(keys, order, deduplicate(rows.repartition(*keys)), None)
        hinted_hot_keys = with_join_hint(hot_keys, metrics["size"])
        hot_df, _ = range_partition(
            deduplicate(having_key(rows, hinted_hot_keys, keys, match_nulls=True)),
            [*keys, *order],
        )
        return cls(
            keys,
            order,
            deduplicate(
                lacking_key(rows, hinted_hot_keys, keys, match_nulls=True).repartition(
                    *keys
                )
            ),
            hot_df,
        )

    def with_previous(self, name: str, value: Column) -> "Timeline":
        """Add the previous non-null ``value`` within the key as column ``name``."""
        return self._with_neighbour(name, value, "lag", max_by)

    def with_next(self, name: str, value: Column) -> "Timeline":
        """Add the next non-null ``value`` within the key as column ``name``."""
        return self._with_neighbour(name, value, "lead", min_by)

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline. Later ``with_previous`` and ``with_next`` calls see only the remaining rows."""
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def rows(self) -> DataFrame:
        """Return the rows of both hot and non-skewed keys, including any added columns."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN, POSITION_COLUMN))
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_function: str, boundary_agg
    ) -> "Timeline":
        neighbour = expr(f"{offset_function}(_value) IGNORE NULLS")
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary_df = (
            self.ordinary.withColumn("_value", value)
            .withColumn(name, neighbour.over(key_window))
            .drop("_value")
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        hot_df = self.hot.withColumn("_value", value)
        key_struct = struct(*self.keys)
        keyed_value = struct(key_struct.alias("owner"), col("_value").alias("value"))
        # Safe to broadcast: one row per slice, so its size is bounded by the number of shuffle partitions.
        boundary_values = (
            hot_df.groupBy(SLICE_COLUMN)
            .agg(
                boundary_agg(
                    keyed_value, when(col("_value").isNotNull(), col(POSITION_COLUMN))
                ).alias("_value")
            )
            .select(
                SLICE_COLUMN,
                neighbour.over(Window.orderBy(SLICE_COLUMN)).alias("_handed"),
            )
        )
        slice_window = Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(
            POSITION_COLUMN
        )
        hot_df = (
            hot_df.withColumn(name, neighbour.over(slice_window))
            .join(broadcast(boundary_values), SLICE_COLUMN)
            .withColumn(
                name,
                coalesce(
                    name, when(col("_handed.owner") == key_struct, col("_handed.value"))
                ),
            )
            .drop("_value", "_handed")
        )
        return replace(self, ordinary=ordinary_df, hot=hot_df)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    probe_id_columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its time, as struct column ``name``.

    The struct holds the remaining event columns; ties on time go to the event with the highest values in them.
    It is null if no event matches, or if the probe's key or time is null. Probe rows are deduplicated.
    """
    payload_columns = [
        column for column in events.columns if column not in (*keys, time_column)
    ]
    combined_df = union_all(
        [
            probes.withColumn("_is_probe", lit(True)),
            filled(events, [*keys, time_column]).select(
                *keys,
                time_column,
                struct(*payload_columns).alias("_event"),
                lit(False).alias("_is_probe"),
            ),
        ]
    )
    timeline = Timeline.of(
        combined_df,
        keys,
        [time_column, "_is_probe", *probe_id_columns],
        tie_break=["_event"],
    )
    return (
        timeline.with_previous(name, col("_event"))
        .rows()
        .where("_is_probe")
        .select(*probes.columns, name)
    )
