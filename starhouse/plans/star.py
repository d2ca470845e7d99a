"""Load the star schema: bronze to silver, then the four dimensions, then the fact table.

A load has three steps. *Staging* writes silver and its quality checks without reading gold. The first release
publishes those with the upserted dimensions, which remain consistent with the existing fact table. The second
publishes the fact table with an entry in the load log. A load interrupted at any step can safely be rerun.

Writes are incremental: unchanged dimensions are skipped, and new members and fact rows are appended.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starhouse.model import (
    BUSINESS_GRAIN,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_SALES,
    GOLD_TABLES,
    GRAIN,
    MEASURES,
    SILVER_SALES,
    WIDE_COLUMNS,
    with_unit_price,
)
from starhouse.operators.dimensions import (
    Dimension,
    build_upsert_rows,
    build_key_map,
    extract_members,
    create_empty_dimension,
)
from starhouse.operators.facts import (
    Dimensions,
    aggregate_to_grain,
    with_mapped_keys,
    with_dimension_attributes,
    with_surrogate_keys,
)
from starhouse.operators.joins import (
    estimate_byte_size,
    can_broadcast,
    lacking_key,
    lookup,
    with_join_hint,
)
from starhouse.operators.merge import union_all
from starhouse.operators.ordering import WIDE_DECIMAL_TYPE, number_rows
from starhouse.operators.quality import count_row_changes
from starhouse.plans import silver
from starhouse.plans.loading import filter_batch, list_batch_numbers
from starhouse.plans.upserts import (
    MergeSource,
    merge,
    prepare_merge_source,
    upsert_table,
)
from starhouse.session import run_concurrently, running_ahead
from starhouse.sources.scratch import checkpoint_measured
from starhouse.sources.warehouse import (
    NotLoadedError,
    Release,
    Snapshot,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)

LOAD_LOG = Table("audit", "load_log")
LOG_COUNTS = [
    "batch_rows",
    "branch_rows",
    "dealer_rows",
    "model_rows",
    "date_rows",
    "fact_rows",
]
FACT_TOTAL_EXPRS = {
    "rows": "count(*)",
    "revenue": f"sum(CAST(revenue AS {WIDE_DECIMAL_TYPE}))",
}
# Streaming state that tracks each row's source batch, so the gold tables do not have to store it.
STREAMED_GRAINS = Table("silver", "streamed_grains")
STREAMED_MEMBERS = {
    dimension: Table("silver", f"streamed_{dimension.name}_members")
    for dimension in DIMENSIONS
    if dimension.attributes
}
STAR_TABLES = (*GOLD_TABLES, LOAD_LOG, STREAMED_GRAINS, *STREAMED_MEMBERS.values())

# Value of the incremental flag that indicates an initial load.
INITIAL_LOAD = "0"

# Keys of the release metadata published with the tables.
LAST_BATCH_KEY = "star.last_batch"
HIGH_WATER_MARKS_KEY = "star.key_floors"
PRE_LOAD_RELEASE_KEY = "star.release_before_load"
FACT_PENDING_KEY = "star.fact_pending"
TOTALS_KEYS = {table: f"star.totals.{table.name}" for table in GOLD_TABLES}
STAR_METADATA_KEYS = (
    LAST_BATCH_KEY,
    HIGH_WATER_MARKS_KEY,
    PRE_LOAD_RELEASE_KEY,
    FACT_PENDING_KEY,
    *TOTALS_KEYS.values(),
)


@dataclass(frozen=True)
class StagedLoad:
    """A load's staged silver tables, row count and batch range, computed without reading gold."""

    silver_tables: Release
    rows: int
    # None if the load is empty or its source has no batch numbers.
    first_batch: int | None = None
    last_batch: int | None = None

    @property
    def version(self) -> str | None:
        """The column that orders row versions. None for a single batch: no row supersedes another, which saves a shuffle."""
        return None if self.first_batch == self.last_batch else "batch_no"


@dataclass(frozen=True)
class KeyedLoad:
    """A staged load, the release that holds its silver tables and upserted dimensions, and its surrogate key maps."""

    staged: StagedLoad
    release: Release
    keys: Dimensions

    def with_grains(self) -> tuple["KeyedLoad", MergeSource]:
        """Compute the load's fact rows, joining its sales to its own key maps rather than the full dimensions."""
        sales = with_mapped_keys(
            self.release.read(SILVER_SALES).drop(*GRAIN), self.keys
        )
        return self, prepare_merge_source(
            _to_fact_grain(sales, self.staged.version), "revenue"
        )


def run(
    spark: SparkSession,
    bronze_location: str,
    warehouse_location: str,
    incremental_flag: str = INITIAL_LOAD,
    schema_prefix: str = "",
) -> Warehouse:
    """Load all data at a bronze location into a warehouse, creating any missing tables."""
    warehouse = Warehouse(spark, warehouse_location, schema_prefix)
    _check_incremental_flag(warehouse, FACT_SALES, incremental_flag)
    load(warehouse, spark.read.parquet(bronze_location))
    return warehouse


def load(warehouse: Warehouse, bronze: DataFrame, batch_no: int | None = None) -> None:
    """Load one bronze batch, or all of bronze as a single load. The load is idempotent.

    Measures are overwritten, not accumulated, so a batch must contain all rows for every grain key it touches.
    """
    _publish_load(
        warehouse,
        *_assign_surrogate_keys(
            warehouse.draft(), _stage_load(warehouse, bronze, batch_no)
        ).with_grains(),
    )


def load_new_batches(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Load each batch after the last completed one, in order. This also resumes an interrupted load.

    The steps are pipelined: while one batch merges into the fact table, later ones are staged, keyed and aggregated.
    Batches are published strictly in order, so the result is the same as calling ``load`` for each one.
    """
    spark = warehouse.spark
    batch_numbers = list_batch_numbers(
        bronze, after=warehouse.current.notes.get(LAST_BATCH_KEY)
    )
    with running_ahead(
        spark,
        [
            partial(_stage_load, warehouse, bronze, batch_no)
            for batch_no in batch_numbers
        ],
    ) as staged_loads:
        # Assign keys on a single background thread, since each load depends on the keys issued by the previous one.
        key_assignments = _assign_keys_sequentially(warehouse, staged_loads)
        with running_ahead(
            spark, [partial(next, key_assignments) for _ in batch_numbers], at_once=1
        ) as keyed_loads:
            aggregations = map(KeyedLoad.with_grains, keyed_loads)
            with running_ahead(
                spark, [partial(next, aggregations) for _ in batch_numbers], at_once=1
            ) as aggregated_loads:
                for keyed_load, grains in aggregated_loads:
                    _publish_load(warehouse, keyed_load, grains)
    if not warehouse.exists(LOAD_LOG):
        # Create the tables even if there are no batches, so readers can query them.
        load(warehouse, bronze.limit(0))


def load_dimensions(
    warehouse: Warehouse, bronze: DataFrame, batch_no: int | None = None
) -> None:
    """Run the first half of a load: publish silver, its checks and the dimensions, leaving the fact table pending."""
    with warehouse.release() as release:
        _assign_surrogate_keys(release, _stage_load(warehouse, bronze, batch_no))
        _record_rollback_point(release)


def full_refresh(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Rebuild the star schema from bronze alone. Surrogate keys are reassigned, so all tables change in one release."""
    with warehouse.release(hiding=[FACT_SALES]) as release:
        for table in STAR_TABLES:
            release.restore(table, warehouse.snapshot(0))
        release.notes.update({HIGH_WATER_MARKS_KEY: None, LAST_BATCH_KEY: None})
        _record_rollback_point(release)
        _upsert_fact(
            release,
            *_assign_surrogate_keys(
                release, _stage_load(warehouse, bronze, None)
            ).with_grains(),
        )


def rollback_last_load(warehouse: Warehouse) -> None:
    """Restore gold and the load log to their state before the latest load, complete or not. Only metadata is touched.

    A no-op rerun of that load does not count as a separate load.
    """
    snapshot = _get_pre_load_snapshot(warehouse)
    with warehouse.release(hiding=[FACT_SALES]) as release:
        for table in STAR_TABLES:
            release.restore(table, snapshot)
        release.notes.update(
            {key: snapshot.notes.get(key) for key in STAR_METADATA_KEYS}
        )


def diff_last_load(warehouse: Warehouse) -> DataFrame:
    """Count the rows the latest load added to and removed from each gold table, to help decide on a rollback.

    An updated row counts as one removed and one added.
    """
    snapshot = _get_pre_load_snapshot(warehouse)

    def diff_table(table: Table) -> DataFrame:
        current_df = warehouse.read(table)
        previous_df = (
            snapshot.layouts[table.key].read(warehouse.spark)
            if table.key in snapshot.layouts
            else current_df.limit(0)
        )
        return count_row_changes(previous_df, current_df).select(
            lit(table.name).alias("table_name"), "*"
        )

    return union_all(map(diff_table, GOLD_TABLES))


def adopt(
    warehouse: Warehouse,
    locations: Mapping[Table, str],
    schemas: Mapping[Table, str] | None = None,
) -> None:
    """Register externally written gold tables as the base for later loads. Their files are read but never modified."""
    with warehouse.release(hiding=[FACT_SALES]) as release:
        for table, location in locations.items():
            release.adopt(table, location, (schemas or {}).get(table))
        release.notes[HIGH_WATER_MARKS_KEY] = None


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    silver_location: str,
    incremental_flag: str = INITIAL_LOAD,
) -> None:
    """Create or upsert one dimension from a silver folder, as a standalone job."""
    _check_incremental_flag(warehouse, DIMENSION_TABLES[dimension], incremental_flag)
    sales = warehouse.spark.read.parquet(silver_location)
    with warehouse.release() as release:
        upsert_dimensions(
            release,
            {dimension: extract_members(sales, dimension, _version_column(sales))},
        )


def load_fact(warehouse: Warehouse, silver_location: str) -> None:
    """Load the fact table from a silver folder and the published dimensions, as a standalone job.

    A missing fact table is created with one row per sale. An existing one is merged at its grain.
    """
    sales = warehouse.spark.read.parquet(silver_location)
    dimensions = read_dimensions(warehouse)
    with warehouse.release() as release:
        if warehouse.exists(FACT_SALES):
            merge_fact(
                release, build_fact_rows(sales, dimensions, _version_column(sales))
            )
        else:
            release.replace(
                FACT_SALES, with_surrogate_keys(sales, dimensions).select(FACT_COLUMNS)
            )


def read_dimensions(source: Warehouse | Release) -> Dimensions:
    """Read the four dimensions by name from a warehouse, or from a release including its pending writes."""
    return {
        dimension: source.read(table) for dimension, table in DIMENSION_TABLES.items()
    }


def wide_sales(warehouse: Warehouse, per_grain: DataFrame | None = None) -> DataFrame:
    """Return the fact rows denormalized with their business keys and attributes, followed by the surrogate keys.

    The non-key columns of ``per_grain`` come last. They are joined first, while the fact rows are still narrow.
    """
    dimensions = {
        dimension: df.select(dimension.columns)
        for dimension, df in read_dimensions(warehouse).items()
    }
    fact = warehouse.read(FACT_SALES)
    extra_columns = []
    if per_grain is not None:
        fact = lookup(fact, per_grain, GRAIN, hot_keys=False)
        extra_columns = per_grain.drop(*GRAIN).columns
    return with_dimension_attributes(fact, dimensions).select(
        *WIDE_COLUMNS, *GRAIN, *extra_columns
    )


def build_fact_rows(
    sales: DataFrame, dimensions: Dimensions, version_column: str | None = None
) -> DataFrame:
    """Aggregate sales into fact rows, one per combination of the four surrogate keys."""
    keyed_sales = with_surrogate_keys(
        sales.select(*BUSINESS_GRAIN, *MEASURES, *filter(None, [version_column])),
        dimensions,
    )
    return _to_fact_grain(keyed_sales, version_column)


def _to_fact_grain(keyed_sales: DataFrame, version_column: str | None) -> DataFrame:
    return with_unit_price(
        aggregate_to_grain(keyed_sales, GRAIN, MEASURES, version_column)
    ).select(FACT_COLUMNS)


def merge_fact(release: Release, grains: DataFrame) -> None:
    """Upsert fact rows with null-safe key matching, so replays do not duplicate the sales of unknown members."""
    upsert_table(
        release, FACT_SALES, grains, GRAIN, match_nulls=True, known_unique=True
    )


def upsert_dimensions(release: Release, incoming: Dimensions) -> Dimensions:
    """Create or upsert dimensions concurrently from ``extract_members`` output, and return those members' key maps.

    New members get consecutive surrogate keys in business key order, above any key the dimension or fact has used.
    """
    high_water_marks = _get_key_high_water_marks(release)
    upserts = [
        partial(
            _upsert_dimension,
            release,
            dimension,
            members,
            high_water_marks.get(dimension.surrogate_key, 0),
        )
        for dimension, members in incoming.items()
    ]
    return dict(zip(incoming, run_concurrently(release.spark, upserts)))


def _get_key_high_water_marks(release: Release) -> Mapping[str, int]:
    """Return the highest keys in an externally loaded fact table. Reusing a key would link orphaned rows to a new member.

    The fact table is scanned once, which also computes its totals. Later loads only use keys present in the dimensions.
    """
    if release.notes.get(HIGH_WATER_MARKS_KEY) is None:
        release.notes[HIGH_WATER_MARKS_KEY] = {}
        if release.layout(FACT_SALES):
            metrics = _compute_totals(
                release,
                FACT_SALES,
                {key: f"greatest(max({key}), 0)" for key in GRAIN} | FACT_TOTAL_EXPRS,
            )
            release.notes[HIGH_WATER_MARKS_KEY] = {
                key: metrics.pop(key) for key in GRAIN
            }
            _record_totals(release, FACT_SALES, **metrics)
    return release.notes[HIGH_WATER_MARKS_KEY]


def _get_pre_load_snapshot(warehouse: Warehouse) -> Snapshot:
    if PRE_LOAD_RELEASE_KEY not in warehouse.current.notes:
        raise NotLoadedError(
            f"{warehouse.root} has had no load since it was created or streamed into"
        )
    return warehouse.snapshot(warehouse.current.notes[PRE_LOAD_RELEASE_KEY])


def _version_column(sales: DataFrame) -> str | None:
    """Return the batch number column, if any. Without one, the sales are a single batch and no row supersedes another."""
    return "batch_no" if "batch_no" in map(str.lower, sales.columns) else None


def _stage_load(
    warehouse: Warehouse, bronze: DataFrame, batch_no: int | None
) -> StagedLoad:
    batch_df = bronze if batch_no is None else filter_batch(bronze, batch_no)
    version_column = _version_column(batch_df)
    batch_range_exprs = (
        {"first_batch": F.min(version_column), "last_batch": F.max(version_column)}
        if version_column
        else {}
    )
    draft = warehouse.draft()
    return StagedLoad(
        draft,
        **silver.write_with_checks(
            draft, batch_df, rows=count("*"), **batch_range_exprs
        ),
    )


def _get_totals(release: Release, table: Table, **aggregates: str) -> Mapping[str, int]:
    """Return integer aggregates of a gold table, scanning it only if another job wrote to it since they were cached."""
    layout = release.layout(table)
    cached_totals = release.notes.get(TOTALS_KEYS[table])
    if not layout:
        return dict.fromkeys(aggregates, 0)
    if cached_totals and cached_totals["of"] == layout.digest():
        return cached_totals
    return _compute_totals(release, table, aggregates)


def _compute_totals(
    release: Release, table: Table, aggregates: Mapping[str, str]
) -> dict[str, int]:
    totals_row = release.read(table).selectExpr(*aggregates.values()).first()
    return {name: int(value or 0) for name, value in zip(aggregates, totals_row)}


def _record_totals(release: Release, table: Table, **totals: int) -> None:
    release.notes[TOTALS_KEYS[table]] = {"of": release.layout(table).digest(), **totals}


def _upsert_dimension(
    release: Release, dimension: Dimension, incoming: DataFrame, floor: int
) -> DataFrame:
    table = DIMENSION_TABLES[dimension]
    surrogate_key = dimension.surrogate_key
    target = (
        release.read(table)
        if release.layout(table)
        else create_empty_dimension(incoming, dimension)
    )
    upsert_rows = build_upsert_rows(target, incoming, dimension)
    count_exprs = {
        change_type: expr(f"count_if(_verdict = '{change_type}')")
        for change_type in ("new", "changed")
    }
    key_pairs = upsert_rows.select(dimension.key, surrogate_key)
    size_exprs = {
        "map_size": estimate_byte_size(key_pairs),
        "changed_size": estimate_byte_size(key_pairs, "_verdict = 'changed'"),
    }
    previous_totals, (upsert_rows, metrics) = run_concurrently(
        release.spark,
        [
            partial(
                _get_totals,
                release,
                table,
                rows="count(*)",
                highest=f"max({surrogate_key})",
            ),
            partial(
                checkpoint_measured,
                upsert_rows,
                size=estimate_byte_size(upsert_rows),
                **size_exprs,
                **count_exprs,
            ),
        ],
    )

    max_key = max(previous_totals["highest"], floor)
    inserts, updates = (
        upsert_rows.where(f"_verdict = '{change_type}'").drop("_verdict")
        for change_type in count_exprs
    )
    inserts = number_rows(
        inserts, [dimension.key], surrogate_key, max_key + 1, counted=metrics["new"]
    )
    if metrics["changed"]:
        updated_keys = with_join_hint(
            updates.select(dimension.key, surrogate_key), metrics["changed_size"]
        )
        release.replace(
            table,
            union_all(
                [
                    lacking_key(target, updated_keys, [dimension.key, surrogate_key]),
                    updates,
                    inserts,
                ]
            ),
        )
    elif metrics["new"] or not release.layout(table):
        release.append(table, inserts)
    _record_totals(
        release,
        table,
        rows=previous_totals["rows"] + metrics["new"],
        highest=max_key + metrics["new"],
    )
    keyed_members = union_all([upsert_rows.where("_verdict != 'new'"), inserts])
    # Data small enough to broadcast can be grouped in a single partition, which avoids a shuffle.
    keyed_members = (
        keyed_members.coalesce(1)
        if can_broadcast(release.spark, metrics["size"])
        else keyed_members
    )
    return with_join_hint(build_key_map(keyed_members, dimension), metrics["map_size"])


def _assign_surrogate_keys(release: Release, staged_load: StagedLoad) -> KeyedLoad:
    release.include(staged_load.silver_tables)
    sales = release.read(SILVER_SALES)
    incoming = {
        dimension: extract_members(sales, dimension, staged_load.version)
        for dimension in DIMENSIONS
    }
    return KeyedLoad(staged_load, release, upsert_dimensions(release, incoming))


def _assign_keys_sequentially(
    warehouse: Warehouse, staged_loads: Iterable[StagedLoad]
) -> Iterator[KeyedLoad]:
    """Assign surrogate keys to each load, building on the previous load's dimensions even if they are unpublished."""
    release = warehouse.draft()
    _get_key_high_water_marks(release)
    for staged_load in staged_loads:
        keyed_load = _assign_surrogate_keys(release, staged_load)
        release = warehouse.draft(after=release)
        yield keyed_load


def _publish_load(
    warehouse: Warehouse, keyed_load: KeyedLoad, grains: MergeSource
) -> None:
    _record_rollback_point(keyed_load.release)
    warehouse.publish(keyed_load.release)
    with warehouse.release() as release:
        _upsert_fact(release, keyed_load, grains)
    log.info(
        "the star is loaded up to batch %s", warehouse.current.notes.get(LAST_BATCH_KEY)
    )


def _record_rollback_point(release: Release) -> None:
    """Record the release that a rollback restores. A resumed load keeps the one from before its first attempt."""
    current = release.warehouse.current
    if not current.notes.get(FACT_PENDING_KEY):
        release.notes.update(
            {PRE_LOAD_RELEASE_KEY: current.number, FACT_PENDING_KEY: True}
        )


def _upsert_fact(release: Release, keyed_load: KeyedLoad, grains: MergeSource) -> None:
    previous_totals = _get_totals(release, FACT_SALES, **FACT_TOTAL_EXPRS)
    plan = merge(release, FACT_SALES, grains, GRAIN, match_nulls=True)
    totals = {
        "rows": previous_totals["rows"] + plan.growth.rows,
        "revenue": previous_totals["revenue"] + plan.growth.amount,
    }
    batch_no, previous_batch_no = keyed_load.staged.last_batch, release.notes.get(
        LAST_BATCH_KEY
    )
    pre_load_snapshot = release.warehouse.snapshot(release.notes[PRE_LOAD_RELEASE_KEY])
    has_changes = plan.changes or any(
        release.layout(table) != pre_load_snapshot.layouts.get(table.key)
        for table in GOLD_TABLES
    )

    if (
        not has_changes
        and previous_batch_no is not None
        and (batch_no is None or batch_no <= previous_batch_no)
    ):
        release.notes[PRE_LOAD_RELEASE_KEY] = pre_load_snapshot.notes.get(
            PRE_LOAD_RELEASE_KEY
        )
    else:
        if batch_no is None and keyed_load.staged.rows:
            batch_no = (previous_batch_no or 0) + 1
        run_concurrently(
            release.spark,
            [
                plan.write,
                partial(_log_load, release, batch_no, keyed_load.staged.rows, totals),
            ],
        )
        release.notes[LAST_BATCH_KEY] = max(
            (number for number in (batch_no, previous_batch_no) if number is not None),
            default=None,
        )
    _record_totals(release, FACT_SALES, **totals)
    release.notes[FACT_PENDING_KEY] = None


def _log_load(
    release: Release, batch_no: int | None, batch_rows: int, fact: Mapping[str, int]
) -> None:
    """Write the control totals maintained by the upserts to the load log. An empty load gets no entry."""
    batch_no_sql = f"int({'NULL' if batch_no is None else batch_no})"
    counts = {
        f"{dimension.name}_rows": release.notes[TOTALS_KEYS[table]]["rows"]
        for dimension, table in DIMENSION_TABLES.items()
    }
    counts |= {"batch_rows": batch_rows, "fact_rows": fact["rows"]}
    entry = release.spark.range(
        0 if batch_no is None else 1, numPartitions=1
    ).selectExpr(
        f"{batch_no_sql} AS batch_no",
        *[f"{counts[name]}L AS {name}" for name in LOG_COUNTS],
        f"CAST('{fact['revenue']}' AS {WIDE_DECIMAL_TYPE}) AS fact_revenue",
    )
    other_entries = release.read(LOAD_LOG, like=entry).where(
        f"NOT batch_no <=> {batch_no_sql}"
    )
    release.replace(LOAD_LOG, other_entries.unionByName(entry).coalesce(1))


def _check_incremental_flag(
    warehouse: Warehouse, table: Table, incremental_flag: str
) -> None:
    """Warn if the flag contradicts the table's state. The flag is advisory, so a wrong value cannot cause key reuse."""
    if (incremental_flag == INITIAL_LOAD) == warehouse.exists(table):
        state = (
            "exists and is merged into"
            if warehouse.exists(table)
            else "is missing and is created"
        )
        log.warning(
            "incremental flag is %r, but %s %s",
            incremental_flag,
            warehouse.name(table),
            state,
        )
