"""Copy-on-write upserts whose cost scales with the size of the change rather than the size of the table.

Target rows are only scanned and matched against the incoming keys; unmatched rows are never aggregated. New rows are
appended in a new folder. An existing folder is rewritten only if it contains a row to update or delete.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, count_if, expr

from starhouse.functions.names import quoted
from starhouse.operators.joins import (
    SizedDataFrame,
    estimate_byte_size,
    can_broadcast,
    lacking_key,
    lookup,
    sparse_semi_join,
    prefilter_by_keys,
    overlap,
    sparse_join,
    with_join_hint,
)
from starhouse.operators.merge import require_unique_keys, union_all
from starhouse.operators.ordering import WIDE_DECIMAL_TYPE
from starhouse.sources.scratch import checkpoint_measured
from starhouse.sources.warehouse import Release, Table

# Bitmask of the folders that contain a row, with one bit per folder of the table.
PARTITION_MASK_COLUMN = "_folders"


class StoredRows(NamedTuple):
    """Checkpointed rows and their size, plus the keys and folder bitmask of those already stored in the table."""

    rows: DataFrame
    size: int
    keys: SizedDataFrame
    folders: int


class Totals(NamedTuple):
    """A row count and the sum of one amount, as absolute values or deltas."""

    rows: int
    amount: int


class MergeSource(NamedTuple):
    """The checkpointed source of a merge, with one row per key, and its metrics."""

    rows: DataFrame
    size: int
    amount: str
    totals: Totals


class MergePlan(NamedTuple):
    """A planned merge: the net change in the table's totals, whether any rows change, and a callable that runs it."""

    growth: Totals
    changes: bool
    write: Callable[[], object]


def read_with_partition_mask(
    release: Release, table: Table, like: DataFrame
) -> DataFrame:
    """Read a table, tagging each row with its folder's bit. A missing table reads as empty, with the schema of ``like``."""
    layout = release.layout(table)
    folder_dfs = (
        [layout.read(release.spark, [folder]) for folder in layout.folders]
        if layout
        else [like.limit(0)]
    )
    return union_all(
        df.selectExpr("*", f"{1 << index}L AS {PARTITION_MASK_COLUMN}")
        for index, df in enumerate(folder_dfs)
    )


def read_candidate_rows(
    release: Release, table: Table, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows that may match an incoming key, with their partition mask. Prefiltering avoids shuffling the rest."""
    target = read_with_partition_mask(release, table, incoming)
    return (
        prefilter_by_keys(target, incoming, keys, incoming.count())
        if release.layout(table)
        else target
    )


def checkpoint_selected_rows(selected_df: DataFrame, keys: Sequence[str]) -> StoredRows:
    """Checkpoint the selected rows. Those with a non-null partition mask correspond to stored rows."""
    is_stored = f"{PARTITION_MASK_COLUMN} IS NOT NULL"
    rows, metrics = checkpoint_measured(
        selected_df,
        folders=bit_or(PARTITION_MASK_COLUMN),
        size=estimate_byte_size(selected_df),
        keys=count(PARTITION_MASK_COLUMN),
        key_size=estimate_byte_size(selected_df.select(*keys), is_stored),
    )
    stored_keys = SizedDataFrame(
        rows.where(is_stored).select(*keys), metrics["keys"], metrics["key_size"]
    )
    return StoredRows(
        with_join_hint(rows.drop(PARTITION_MASK_COLUMN), metrics["size"]),
        metrics["size"],
        stored_keys,
        metrics["folders"] or 0,
    )


def find_matching_rows(
    release: Release, table: Table, incoming: DataFrame, keys: Sequence[str]
) -> StoredRows:
    """Return the target rows whose key matches an incoming row."""
    target = read_with_partition_mask(release, table, incoming)
    return checkpoint_selected_rows(
        sparse_semi_join(target, incoming, keys) if release.layout(table) else target,
        keys,
    )


def exchange(
    release: Release,
    table: Table,
    outgoing: StoredRows,
    incoming: DataFrame,
    match_nulls: bool = False,
) -> DataFrame:
    """Delete the rows matching the ``outgoing`` keys and append ``incoming``. Return the appended rows as written."""
    if not outgoing.folders:
        return release.append(table, incoming)
    folders = release.layout(table).folders
    drop_outgoing = sparse_join(
        lacking_key,
        release.read(table),
        outgoing.keys,
        outgoing.keys.rows.columns,
        match_nulls,
    )
    rewrites = {
        folder: drop_outgoing
        for index, folder in enumerate(folders)
        if outgoing.folders >> index & 1
    }
    return release.append(table, incoming, rewrites)


def upsert_table(
    release: Release,
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
    known_unique: bool = False,
) -> None:
    """Create the table from the source, or ``merge`` the source into it.

    Duplicate keys in the source raise ``DuplicateKeyError`` before anything is written. Pass
    ``known_unique`` to skip that check when the source was just grouped by the keys.
    """
    if not known_unique:
        require_unique_keys(source, keys, match_nulls)
    if release.layout(table):
        merge(release, table, prepare_merge_source(source), keys, match_nulls).write()
    else:
        release.replace(table, source)


def prepare_merge_source(source: DataFrame, amount_expr: str = "0") -> MergeSource:
    """Checkpoint the source of a merge. ``amount_expr`` is an integer SQL expression whose sum the caller tracks."""
    rows, metrics = checkpoint_measured(
        source,
        size=estimate_byte_size(source),
        rows=count("*"),
        total=_exact_total(amount_expr),
    )
    return MergeSource(
        rows,
        metrics["size"],
        amount_expr,
        Totals(metrics["rows"], int(metrics["total"])),
    )


def merge(
    release: Release,
    table: Table,
    source: MergeSource,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> MergePlan:
    """Plan an SCD Type 1 merge: each source row overwrites all target rows with its key, even with nulls, or is inserted.

    A source row identical to its only matching target row is skipped, so merging the same rows again writes nothing.
    """
    if not release.layout(table):
        return MergePlan(
            source.totals, True, partial(release.replace, table, source.rows)
        )
    target = read_with_partition_mask(release, table, source.rows)
    if can_broadcast(release.spark, source.size):
        source_rows = with_join_hint(source.rows, source.size)
    else:
        target, source_rows = overlap(target, source.rows, keys, source.totals.rows)
    matches = _summarize_matches(target, source_rows, keys, match_nulls, source.amount)
    matches, metrics = checkpoint_measured(
        matches,
        rows=_exact_total("_rows"),
        amount=_exact_total("_amount"),
        unchanged=count_if("_same"),
        stale=count_if(~col("_same")),
        folders=expr(f"coalesce(bit_or(if(_same, 0, {PARTITION_MASK_COLUMN})), 0)"),
        same_size=estimate_byte_size(matches.select(*keys), "_same"),
        stale_size=estimate_byte_size(matches.select(*keys), "NOT _same"),
    )
    net_change = Totals(
        source.totals.rows - int(metrics["rows"]),
        source.totals.amount - int(metrics["amount"]),
    )
    if metrics["unchanged"] == source.totals.rows:
        return MergePlan(net_change, False, lambda: None)
    unchanged_keys = with_join_hint(
        matches.where("_same").select(*keys), metrics["same_size"]
    )
    stale_keys = SizedDataFrame(
        matches.where("NOT _same").select(*keys),
        metrics["stale"],
        metrics["stale_size"],
    )
    upsert_rows = (
        lacking_key(source.rows, unchanged_keys, keys, match_nulls)
        if metrics["unchanged"]
        else source.rows
    )
    outgoing = StoredRows(
        stale_keys.rows, stale_keys.size, stale_keys, metrics["folders"]
    )
    return MergePlan(
        net_change,
        True,
        partial(exchange, release, table, outgoing, upsert_rows, match_nulls),
    )


def _summarize_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    match_nulls: bool,
    amount_expr: str,
) -> DataFrame:
    """Return each matched key's target row count, total amount and folder bitmask, and whether it is unchanged."""
    value_columns = [quoted(name) for name in source.columns if name not in keys]
    columns_match = sorted(
        map(str.lower, [*source.columns, PARTITION_MASK_COLUMN])
    ) == sorted(map(str.lower, target.columns))
    is_unchanged = (
        " AND ".join([f"{name} <=> _new.{name}" for name in value_columns] or ["true"])
        if columns_match
        else "false"
    )
    source_structs = source.selectExpr(
        *map(quoted, keys), f"struct({', '.join([*value_columns, 'true'])}) AS _new"
    )
    return (
        lookup(target, source_structs, keys, match_nulls)
        .where("_new IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS _rows"),
            _exact_total(amount_expr).alias("_amount"),
            expr(f"bit_or({PARTITION_MASK_COLUMN}) AS {PARTITION_MASK_COLUMN}"),
            expr(f"count(*) = 1 AND bool_and({is_unchanged}) AS _same"),
        )
    )


def _exact_total(amount_expr: str) -> Column:
    return expr(f"coalesce(sum(CAST({amount_expr} AS {WIDE_DECIMAL_TYPE})), 0)")
