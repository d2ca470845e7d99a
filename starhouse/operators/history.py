"""SCD Type 2 dimensions: one row per version, valid over ``[valid_from, valid_to)``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from starhouse.operators.dimensions import highest_key
from starhouse.operators.joins import filled, lookup
from starhouse.operators.merge import get_latest_records, union_all
from starhouse.operators.ordering import number_rows
from starhouse.operators.timeline import Timeline
from starhouse.session import get_shuffle_partitions
from starhouse.sources.scratch import checkpoint


@dataclass(frozen=True)
class SCD2Config:
    """Configuration for building SCD2 history from a change feed.

    ``attributes`` are the tracked columns whose changes open a new version. ``sequence`` breaks ties between changes
    with the same ``changed_at``, and ``deletes`` is a SQL predicate that identifies delete events.
    """

    keys: Sequence[str]
    attributes: Sequence[str]
    changed_at: str
    sequence: str
    deletes: str = "false"


def versions(changes: DataFrame, config: SCD2Config) -> DataFrame:
    """Build SCD2 history from change events, regardless of arrival order.

    Changes that alter no tracked attribute do not open a version. Changes with a null key or timestamp are ignored.
    """
    return _build_versions(_normalise_changes(changes, config), config)


def _normalise_changes(changes: DataFrame, config: SCD2Config) -> DataFrame:
    return filled(changes, [*config.keys, config.changed_at]).select(
        *config.keys,
        *config.attributes,
        col(config.changed_at).alias("valid_from"),
        col(config.sequence).alias("_sequence"),
        expr(f"({config.deletes}) IS TRUE").alias("_deleted"),
    )


def _build_versions(
    events: DataFrame, config: SCD2Config, carried: Sequence[str] = ()
) -> DataFrame:
    state = struct("_deleted", *config.attributes)
    return (
        Timeline.of(events, config.keys, ["valid_from"], tie_break=["_sequence"])
        .with_previous("_before", state)
        .where(~state.eqNullSafe(col("_before")))
        .with_next("valid_to", col("valid_from"))
        .rows()
        .where("NOT _deleted")
        .withColumn("is_current", isnull("valid_to"))
        .select(
            *config.keys,
            "valid_from",
            "valid_to",
            "is_current",
            *config.attributes,
            *carried,
        )
    )


def merge_changes(
    history: DataFrame, changes: DataFrame, config: SCD2Config
) -> tuple[DataFrame, DataFrame]:
    """Merge changes into a history that has a ``version_id``, returning the updated history and rejected changes.

    Only an entity's latest version can be closed; all other stored values are preserved. A change is rejected, with
    a ``reason``, if its key or timestamp is null, or it is not newer than the entity's last recorded change.
    """
    keys = list(config.keys)
    latest_versions = checkpoint(
        get_latest_records(filled(history, keys), keys, ["valid_from", "version_id"])
    )
    changed_at = col(config.changed_at)
    reason = (
        when(expr(" OR ".join(f"{key} IS NULL" for key in keys)), "no_key")
        .when(changed_at.isNull(), "no_time")
        .when(changed_at <= col("_settled"), "already_settled")
    )
    watermarks = latest_versions.select(
        *keys, greatest("valid_from", "valid_to").alias("_settled")
    )
    classified = checkpoint(
        lookup(changes, watermarks, keys).withColumn("reason", reason).drop("_settled")
    )

    open_versions = latest_versions.where("valid_to IS NULL").select(
        *keys,
        *config.attributes,
        "valid_from",
        "version_id",
        lit(False).alias("_deleted"),
    )
    events = union_all(
        [_normalise_changes(classified.where("reason IS NULL"), config), open_versions]
    )
    rebuilt_versions = checkpoint(
        _build_versions(events, config, carried=["version_id"])
    )

    closed_versions = filled(rebuilt_versions, ["valid_to"]).select(
        "version_id", col("valid_to").alias("_closed_at")
    )
    updated_history = lookup(history, closed_versions, ["version_id"]).withColumns(
        {
            "valid_to": coalesce("_closed_at", "valid_to"),
            "is_current": expr("is_current AND _closed_at IS NULL"),
        }
    )
    new_versions = number_rows(
        rebuilt_versions.where("version_id IS NULL").drop("version_id"),
        [*keys, "valid_from"],
        "version_id",
        start=highest_key(history, "version_id") + 1,
    )
    return union_all([updated_history, new_versions]).select(*history.columns), filled(
        classified, ["reason"]
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the rows ``inserted``, ``updated`` or ``removed`` (column ``effect``) between two keyed snapshots.

    The compared columns hold the new values, or the old values for removed rows.
    """
    old = before.select(*keys, struct(*compare_cols).alias("old"))
    new = after.select(*keys, struct(*compare_cols).alias("new"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "removed")
        .otherwise("updated")
    )
    return (
        old.join(new, list(keys), "full")
        .where("NOT old <=> new")
        .select(
            *keys, change_type.alias("effect"), coalesce("new", "old").alias("shown")
        )
        .select(*keys, "effect", "shown.*")
    )


def audit(
    history: DataFrame, key: str, attributes: Sequence[str], no_key: str = "no_key"
) -> DataFrame:
    """Validate an SCD2 history, returning one row per ``version_id`` and ``problem``.

    Problems between two versions are reported on the earlier one.
    """
    state = struct(*attributes)
    with_successor = (
        Timeline.of(history, [key], ["valid_from", "version_id"])
        .with_next(
            "successor",
            when(col(key).isNotNull(), struct("valid_from", state.alias("state"))),
        )
        .rows()
    )
    valid_to = col("valid_to")
    next_valid_from = col("successor.valid_from")
    checks = {
        no_key: isnull(key),
        "empty_interval": valid_to <= col("valid_from"),
        "wrong_flag": col("is_current") != valid_to.isNull(),
        "overlap": next_valid_from.isNotNull()
        & (valid_to.isNull() | (valid_to > next_valid_from)),
        "gap": valid_to < next_valid_from,
        "no_change": (valid_to == next_valid_from) & (state == col("successor.state")),
    }
    violations = array_compact(
        array(*[when(condition, problem) for problem, condition in checks.items()])
    )
    return with_successor.select(
        "version_id", explode(violations).alias("problem"), key
    )


def repair(history: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Fix every problem that ``audit`` reports except gaps, which may be legitimate.

    Versions with a null key or an empty interval are dropped. A version that overlaps its successor is truncated to
    the successor's start, and versions with the same start are deduplicated to the highest ``version_id``.
    Contiguous versions with identical attributes are merged into the earliest one.
    """
    valid_versions = filled(history, [key]).where(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    state = struct(*attributes)
    merge_prev = col("_earlier.state").eqNullSafe(state) & expr(
        "(_earlier.valid_to < valid_from) IS NOT TRUE"
    )
    merge_next = col("_later.state").eqNullSafe(state) & expr(
        "(valid_to < _later.valid_from) IS NOT TRUE"
    )
    # The end of a run of identical versions, wrapped in a struct so that it is non-null even for an open-ended run.
    end_of_run = when(
        ~merge_next, struct(least("valid_to", "_later.valid_from").alias("at"))
    )
    return (
        Timeline.of(valid_versions, [key], ["valid_from"], tie_break=["version_id"])
        .with_previous("_earlier", struct("valid_to", state.alias("state")))
        .with_next("_later", struct("valid_from", state.alias("state")))
        .with_next("_later_end", end_of_run)
        .rows()
        .where(~merge_prev)
        .withColumn("valid_to", coalesce(end_of_run, col("_later_end"))["at"])
        .withColumn("is_current", isnull("valid_to"))
        .select(*history.columns)
    )


def count_members_at_month_end(
    history: DataFrame, key: str, attribute: str, start: date, end: date
) -> DataFrame:
    """Return ``member_count`` and ``arrival_count`` (members new to the group) per ``month_end`` and attribute value.

    Covers the months of ``start`` through ``end``, inclusive. Where versions overlap, the latest to start is used.
    """
    first_month, last_month = (day.year * 12 + day.month - 1 for day in (start, end))
    # A version is active at each month end from its start month (inclusive) to its end month (exclusive).
    spans = filled(history, [key]).selectExpr(
        key,
        attribute,
        "valid_from",
        "version_id",
        f"greatest(year(valid_from) * 12 + month(valid_from) - 1, {first_month}) AS _first",
        f"least(year(valid_to) * 12 + month(valid_to) - 2, {last_month}) AS _last",
    )
    # Only the latest version per key and month range can count, so deduplicating leaves few rows even for a hot key.
    spans = get_latest_records(
        spans.where("_first <= _last"),
        [key, "_first", "_last"],
        ["valid_from", "version_id"],
    )
    spans = spans.repartition(get_shuffle_partitions(history.sparkSession), key)
    months = spans.withColumn("_month", explode(F.sequence("_first", "_last")))
    active_versions = get_latest_records(
        months.drop("_first", "_last"), [key, "_month"], ["valid_from", "version_id"]
    )
    month_window = Window.partitionBy(key).orderBy("_month")
    is_retained = lag("_month").over(month_window).eqNullSafe(col("_month") - 1) & (
        lag(attribute).over(month_window).eqNullSafe(col(attribute))
    )
    return (
        active_versions.withColumn("_arrived", ~is_retained)
        .groupBy(
            expr("last_day(make_date(_month div 12, _month % 12 + 1, 1))").alias(
                "month_end"
            ),
            attribute,
        )
        .agg(
            count("*").alias("member_count"),
            count_if("_arrived").alias("arrival_count"),
        )
    )
