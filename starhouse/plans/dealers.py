"""Dealer change feed jobs: SCD Type 2 histories, the Type 1 master, and the sales datasets that depend on them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starhouse.functions.text import normalise_name
from starhouse.model import MEASURES
from starhouse.operators import history
from starhouse.operators.clusters import cluster_by_shared_value
from starhouse.operators.facts import sum_by
from starhouse.operators.hierarchy import roll_up
from starhouse.operators.history import SCD2Config
from starhouse.operators.joins import (
    checkpoint_for_join,
    filled,
    having_key,
    lacking_key,
    lookup,
)
from starhouse.operators.merge import get_latest_records, union_all
from starhouse.operators.timeline import as_of_join
from starhouse.plans.loading import apply_batches
from starhouse.plans.silver import enrich, get_latest_versions
from starhouse.plans.silver import distinct_sales
from starhouse.plans.upserts import (
    exchange,
    read_with_partition_mask,
    checkpoint_selected_rows,
    find_matching_rows,
)
from starhouse.session import run_concurrently
from starhouse.sources import feeds
from starhouse.sources.catalog import empty
from starhouse.sources.scratch import checkpoint, write_with_metrics
from starhouse.sources.warehouse import Release, Table, Warehouse

# Fully rebuilt from the feed on every run, so its versions have no stable keys for other tables to reference.
FEED_HISTORY = Table("silver", "dealer_feed_history")
# Updated incrementally; each ``version_id`` is stable across runs.
HISTORY = Table("silver", "dealer_history")
REJECTED_CHANGES = Table("audit", "dealer_changes_set_aside")
TERRITORY_HISTORY = Table("silver", "dealer_territory_history")
TERRITORY_HISTORY_CHANGES = Table("audit", "dealer_territory_effects")
MASTER = Table("silver", "dealer_master")
KNOWN_DEALERS = Table("silver", "known_dealers")
PENDING_SALES = Table("silver", "sales_held")
RELEASED_SALES = Table("silver", "sales_with_dealer")
SALES_BY_VERSION = Table("gold", "sales_by_dealer_version")

IS_DELETE = "change_type <=> 'delete'"
MASTER_COLUMNS = [
    "dealer_id",
    "dealername",
    "territory",
    "parent_dealer_id",
    "changed_at",
    "change_id",
]


def build_scd2_config(*attributes: str) -> SCD2Config:
    """Build the SCD Type 2 config that tracks the given attributes of the change feed."""
    return SCD2Config(
        ["dealer_id"],
        attributes,
        changed_at="changed_at",
        sequence="change_id",
        deletes=IS_DELETE,
    )


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each dealer's latest change by effective time, regardless of arrival order."""
    key_columns = ["dealer_id", "changed_at", "change_id"]
    valid_changes = filled(changes, ["dealer_id", "changed_at"]).select(
        *dict.fromkeys([*key_columns, *columns])
    )
    return get_latest_records(valid_changes, ["dealer_id"], ["changed_at", "change_id"])


def get_latest_territories(changes: DataFrame) -> DataFrame:
    """Return each dealer's latest territory. Deleted dealers are included because their sales remain."""
    return get_latest_changes(changes, ["territory"]).select("dealer_id", "territory")


def build_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Rebuild the name and territory history from the full change feed."""
    with warehouse.release() as release:
        release.replace(
            FEED_HISTORY,
            history.versions(changes, build_scd2_config("dealername", "territory")),
        )


def merge_into_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Create or update the history, closing and opening versions atomically, and quarantine rejected changes."""
    with warehouse.release() as release:
        existing = release.read(
            HISTORY, like=empty(warehouse.spark, feeds.schema("stored_dealer_history"))
        )
        merged, rejected = history.merge_changes(
            existing, changes, build_scd2_config("dealername", "territory")
        )
        quarantined_ids = (
            release.read(REJECTED_CHANGES, like=rejected).select("change_id").distinct()
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(release.replace, HISTORY, merged),
                partial(
                    release.append,
                    REJECTED_CHANGES,
                    lacking_key(rejected, quarantined_ids, ["change_id"]),
                ),
            ],
        )


def repair_history(warehouse: Warehouse) -> None:
    """Rewrite the history to fix overlaps and incorrect flags and to drop empty or redundant versions."""
    with warehouse.release() as release:
        release.replace(
            HISTORY,
            history.repair(
                release.read(HISTORY), "dealer_id", ["dealername", "territory"]
            ),
        )


def absorb_changes(
    release: Release, table: Table, changes: DataFrame, attribute: str
) -> tuple[DataFrame, DataFrame]:
    """Merge changes, including late-arriving ones, into an attribute's history. Return the removed and added versions.

    The history omits no-op changes, but a late-arriving change can make them relevant again, so changes are also
    stored in a time-ordered log. Each affected dealer is replayed from the version in effect just before its
    earliest new change; older versions and changes are not reprocessed.
    """
    log_table = Table(table.layer, f"{table.name}_changes")
    scd2_config = build_scd2_config(attribute)
    valid_changes = filled(changes, ["dealer_id", "changed_at"])
    valid_changes = valid_changes.select(
        "dealer_id", "changed_at", "change_id", "change_type", attribute
    )
    changes, metrics = write_with_metrics(
        partial(release.append, log_table),
        valid_changes.sortWithinPartitions("changed_at"),
        since=expr("string(min(changed_at))"),
    )
    if not release.layout(table):
        new_versions = release.replace(table, history.versions(changes, scd2_config))
        return new_versions.limit(0), new_versions

    replay_starts = checkpoint_for_join(
        changes.groupBy("dealer_id").agg(F.min("changed_at").alias("_since"))
    )
    existing = lookup(
        read_with_partition_mask(release, table, changes), replay_starts, ["dealer_id"]
    )
    old_versions = checkpoint_selected_rows(
        existing.where("coalesce(valid_to, _since) >= _since"),
        ["dealer_id", "valid_from"],
    )
    initial_states = old_versions.rows.where("valid_from < _since").selectExpr(
        "dealer_id", "valid_from AS changed_at", attribute
    )
    recent_changes = release.read(log_table).where(
        col("changed_at") >= lit(metrics["since"]).cast("timestamp_ntz")
    )
    changes_to_replay = lookup(recent_changes, replay_starts, ["dealer_id"]).where(
        "changed_at >= _since"
    )
    new_versions = history.versions(
        union_all([changes_to_replay, initial_states]), scd2_config
    )
    return old_versions.rows.drop("_since"), exchange(
        release, table, old_versions, new_versions
    )


def keep_territory_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Update the territory history incrementally and record which versions each batch changed."""

    def process_batch(release: Release, batch_no: int, batch: DataFrame) -> None:
        old_versions, new_versions = absorb_changes(
            release, TERRITORY_HISTORY, batch, "territory"
        )
        diff = history.diff_snapshots(
            old_versions,
            new_versions,
            ["dealer_id", "valid_from"],
            ["territory", "valid_to"],
        )
        release.append(
            TERRITORY_HISTORY_CHANGES, diff.select(lit(batch_no).alias("batch_no"), "*")
        )

    apply_batches(warehouse, TERRITORY_HISTORY.name, process_batch, changes)


def keep_master(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply unprocessed batches of inserts, updates and deletes to the Type 1 master."""
    apply_batches(
        warehouse,
        MASTER.name,
        lambda release, _, batch: apply_to_master(release, batch),
        changes,
    )


def apply_to_master(release: Release, changes: DataFrame) -> None:
    """Upsert each dealer's latest change. Deletes are kept as tombstones so older changes cannot restore a dealer."""
    columns = [*MASTER_COLUMNS, "is_deleted"]
    incoming = checkpoint(
        get_latest_changes(changes.withColumn("is_deleted", expr(IS_DELETE)), columns)
    )
    existing = find_matching_rows(release, MASTER, incoming, ["dealer_id"])
    exchange(
        release,
        MASTER,
        existing,
        get_latest_changes(existing.rows.unionByName(incoming), columns),
    )


def release_sales_with_dealer(
    warehouse: Warehouse, bronze: DataFrame, changes: DataFrame
) -> None:
    """Publish sales with a known dealer. Keep the rest pending and retry them with every batch."""
    apply_batches(
        warehouse,
        PENDING_SALES.name,
        _release_sales,
        bronze,
        changes,
        prepare=distinct_sales,
    )


def _release_sales(
    release: Release, batch_no: int, sales: DataFrame, changes: DataFrame
) -> None:
    incoming_dealers = filled(changes, ["dealer_id"]).select("dealer_id").distinct()
    known_dealers = release.read(KNOWN_DEALERS, like=incoming_dealers)
    release.append(
        KNOWN_DEALERS, lacking_key(incoming_dealers, known_dealers, ["dealer_id"])
    )

    known_dealers = release.read(KNOWN_DEALERS)
    candidates = sales.unionByName(release.read(PENDING_SALES, like=sales))
    matched = enrich(having_key(candidates, known_dealers, ["dealer_id"]))
    matched = matched.withColumn(
        "released_batch_no", when(col("batch_no") < batch_no, batch_no)
    )
    unmatched = lacking_key(candidates, known_dealers, ["dealer_id"])
    run_concurrently(
        release.spark,
        [
            partial(release.append, RELEASED_SALES, matched),
            partial(release.replace, PENDING_SALES, unmatched),
        ],
    )


def join_dealer_as_of_sale_date(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each sale to its dealer's name and territory as of the end of the sale date."""
    sales = checkpoint(
        get_latest_versions(bronze, "dealer_id", "sale_date", "revenue").drop(
            "batch_no"
        )
    )
    dealer_states = changes.selectExpr(
        "dealer_id",
        "CAST(changed_at AS DATE) AS sale_date",
        "changed_at",
        "change_id",
        f"if({IS_DELETE}, NULL, struct(dealername, territory)) AS dealer",
    )
    return as_of_join(
        sales, dealer_states, ["dealer_id"], "sale_date", ["sale_id"], "in_force"
    ).selectExpr(
        *sales.columns,
        "in_force.dealer IS NOT NULL AS is_matched",
        "in_force.dealer.dealername",
        "in_force.dealer.territory",
    )


def key_sales_to_versions(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Write each sale with its dealer's ``version_id`` as of the end of the sale date, or null if there is none.

    Reports can then use an equi-join to the history instead of repeating a range join.
    """
    sales = checkpoint(
        get_latest_versions(bronze, "dealer_id", "sale_date", *MEASURES).drop(
            "batch_no"
        )
    )
    with warehouse.release() as release:
        dealer_versions = release.read(HISTORY).selectExpr(
            "dealer_id",
            "CAST(valid_from AS DATE) AS sale_date",
            "valid_from",
            "version_id",
            "valid_to",
        )
        keyed_sales = as_of_join(
            sales, dealer_versions, ["dealer_id"], "sale_date", ["sale_id"], "begun"
        ).selectExpr(
            *sales.columns,
            "if(CAST(begun.valid_to AS DATE) <= sale_date, NULL, begun.version_id) AS version_id",
        )
        release.replace(SALES_BY_VERSION, keyed_sales)


def build_ownership_rollup(changes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each active dealer with its root owner, its own revenue and the total revenue of its subtree."""
    active_dealers = get_latest_changes(
        changes, ["parent_dealer_id", "change_type"]
    ).where(f"NOT {IS_DELETE}")
    dealer_revenue = sum_by(
        get_latest_versions(bronze, "dealer_id", "revenue"), ["dealer_id"], ["revenue"]
    )
    dealers = active_dealers.join(dealer_revenue, "dealer_id", "left").withColumn(
        "own_revenue", coalesce("revenue", lit(0))
    )
    return roll_up(dealers, "dealer_id", "parent_dealer_id", "own_revenue").selectExpr(
        "dealer_id",
        "root AS root_dealer_id",
        "depth AS levels_below_root",
        "own_revenue",
        "subtree_total AS group_revenue",
    )


def find_duplicate_clusters(bronze: DataFrame) -> DataFrame:
    """Find likely duplicate dealers by clustering ids that are transitively linked by shared names."""
    names = (
        bronze.select("dealer_id", "dealername")
        .distinct()
        .withColumn("name", normalise_name("dealername"))
    )
    return cluster_by_shared_value(names, "dealer_id", "name").withColumnRenamed(
        "lowest", "master_dealer_id"
    )
