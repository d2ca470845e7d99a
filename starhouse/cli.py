"""Run warehouse jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starhouse.model import DIMENSIONS, FACT_SALES, GOLD_TABLES, SILVER_SALES
from starhouse.operators.quality import build_integrity_report
from starhouse.plans import (
    anomalies,
    bronze,
    dealers,
    incremental,
    ledger,
    legacy,
    maintenance,
    publishing,
    screening,
    segments,
    silver,
    star,
    territories,
    unified,
)
from starhouse.queries.catalogue import discover_queries
from starhouse.session import build_session
from starhouse.sources import feeds
from starhouse.sources.warehouse import NotLoadedError, Table, Warehouse
from starhouse.streaming.running import UNTIL_CAUGHT_UP, read_landing_stream
from starhouse.streaming.sales import (
    drop_repeats,
    keep_week_totals,
    monitor_quality,
    watch_unknown_members,
)
from starhouse.streaming.star import keep_dealer_names, keep_star

DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}
GOLD_TABLES_BY_NAME = {table.name: table for table in GOLD_TABLES}
OTHER_FEEDS = {
    "legacy": "legacy sales",
    "csv": "landed CSV lines",
    "json": "landed JSON messages",
}
MAX_DISPLAY_ROWS = 50

# Batch jobs. Each takes the warehouse and one feed's DataFrame.
FEED_JOBS = {
    "ingest-csv": bronze.ingest_csv,
    "ingest-json": bronze.ingest_json,
    "conform-legacy": legacy.load_conformed,
    "all-sources": unified.load,
    "validate": silver.validate,
    "screen": anomalies.screen,
    "sales-by-month": maintenance.keep_sales_by_month,
    "current-sales": silver.keep_current_sales,
    "archive": silver.archive_new_rows,
    "change-feed": incremental.keep_change_feed,
    "monthly-summary": incremental.keep_monthly_summary,
    "ledger": ledger.book_sales,
    "dealer-history": dealers.build_history,
    "dealer-history-merge": dealers.merge_into_history,
    "territory-history": dealers.keep_territory_history,
    "dealer-master": dealers.keep_master,
    "dealer-names": maintenance.take_master_names,
    "dealer-territory": maintenance.add_dealer_territory,
    "dealer-segment": segments.add_dealer_segment,
    "sales-by-version": dealers.key_sales_to_versions,
}
# Streaming jobs. Each takes the warehouse and a stream: dealer changes for "dealer-names", bronze sales otherwise.
STREAM_JOBS = {
    "star": keep_star,
    "drop-repeats": drop_repeats,
    "week-totals": keep_week_totals,
    "unknown-members": watch_unknown_members,
    "quality": monitor_quality,
    "dealer-names": keep_dealer_names,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="starhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    warehouse_opts, bronze_opts, incremental_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    warehouse_opts.add_argument(
        "--schema-prefix",
        default="",
        help="put before the catalog schemas silver, gold and so on",
    )
    bronze_opts.add_argument(
        "--bronze", required=True, help="Parquet data of the raw sales"
    )
    incremental_opts.add_argument(
        "--incremental-flag",
        default=star.INITIAL_LOAD,
        help="0 if a first load is expected",
    )

    def add_command(
        name: str, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name,
            help=description,
            description=description,
            parents=parents,
            formatter_class=argparse.RawTextHelpFormatter,
        )

    add_command(
        "load",
        "load all of bronze into silver, the dimensions and the fact",
        warehouse_opts,
        bronze_opts,
        incremental_opts,
    )
    catch_up_parser = add_command(
        "catch-up",
        "load the unfinished batches one by one; also resumes a stopped load",
        warehouse_opts,
        bronze_opts,
    )
    screen_help = "rules: hold back invalid rows and deliveries at abnormal prices\nscores: hold back anomalous deliveries"
    catch_up_parser.add_argument(
        "--screen", choices=("rules", "scores"), help=screen_help
    )
    load_all_parser = add_command(
        "load-all",
        "load the complete sales of all four feeds into the star",
        warehouse_opts,
        bronze_opts,
    )
    for name, feed in OTHER_FEEDS.items():
        load_all_parser.add_argument(
            f"--{name}", required=True, help=f"Parquet data of the {feed}"
        )
    territories_parser = add_command(
        "territories",
        "report the sales per territory after each new batch",
        warehouse_opts,
        bronze_opts,
    )
    territories_parser.add_argument(
        "--changes", required=True, help="Parquet data of the dealer changes"
    )
    add_command(
        "refresh",
        "rebuild the star from bronze with new keys",
        warehouse_opts,
        bronze_opts,
    )
    add_command(
        "silver",
        "only replace silver and publish its checks",
        warehouse_opts,
        bronze_opts,
    )
    dimension_parser = add_command(
        "dimension",
        "only load one dimension from silver",
        warehouse_opts,
        incremental_opts,
    )
    dimension_parser.add_argument("name", choices=DIMENSIONS_BY_NAME)
    add_command("fact", "only load the fact from silver", warehouse_opts)
    adopt_parser = add_command(
        "adopt",
        "continue from a gold table that was written elsewhere; its files never change",
        warehouse_opts,
    )
    adopt_parser.add_argument("name", choices=GOLD_TABLES_BY_NAME)
    adopt_parser.add_argument("location", help="Parquet data of the table")
    backfill_parser = add_command(
        "backfill",
        "rebuild the fact for a range of date ids",
        warehouse_opts,
        bronze_opts,
    )
    backfill_parser.add_argument("first_date_id")
    backfill_parser.add_argument("last_date_id")

    job_parser = add_command(
        "job", "run one of the other jobs on a feed", warehouse_opts
    )
    _add_job_argument(job_parser, FEED_JOBS)
    job_parser.add_argument("--input", required=True, help="Parquet data of the feed")
    stream_parser = add_command(
        "stream",
        "keep tables current from the files that land in a folder",
        warehouse_opts,
    )
    _add_job_argument(stream_parser, STREAM_JOBS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )

    add_command("check", "count the star's integrity violations", warehouse_opts)
    add_command(
        "repair",
        "merge twin members and add placeholders for unknown ones",
        warehouse_opts,
    )
    add_command(
        "diff", "count the rows that the latest load added and removed", warehouse_opts
    )
    add_command(
        "undo", "return the star to its state before the latest load", warehouse_opts
    )
    add_command(
        "export", "export the star as flat CSV files", warehouse_opts
    ).add_argument("--out", required=True)
    consolidate_parser = add_command(
        "consolidate", "merge the folders of a table into one", warehouse_opts
    )
    consolidate_parser.add_argument("table", type=_table, help="<layer>.<name>")
    expired_parser = add_command(
        "expired",
        "list the folders that the latest releases no longer need",
        warehouse_opts,
    )
    expired_parser.add_argument(
        "--keep",
        type=int,
        default=10,
        help="number of releases that must stay readable",
    )
    expired_parser.add_argument(
        "--grace-days", type=float, default=7, help="younger folders are not listed"
    )

    query_parser = add_command("query", "run a query on a folder of input tables")
    _add_job_argument(
        query_parser, {name: query.run for name, query in discover_queries().items()}
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _table(text: str) -> Table:
    layer, _, name = text.partition(".")
    if not name:
        raise argparse.ArgumentTypeError("name the layer too, as in gold.sales_changes")
    return Table(layer, name)


def _add_job_argument(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    """Add a ``name`` argument whose help lists each job with the first line of its docstring."""
    help_text = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser.add_argument(
        "name", choices=jobs, metavar="name", help=help_text.replace("%", "%%")
    )


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return the DataFrame to display, if any."""
    if args.command != "query":
        return _execute_warehouse_command(
            Warehouse(spark, args.warehouse, args.schema_prefix), args
        )
    result_df = discover_queries()[args.name].run(spark, args.data)
    if not args.out:
        return result_df
    result_df.write.parquet(args.out)
    return None


def _execute_warehouse_command(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame | None:
    spark = warehouse.spark
    sales_df = spark.read.parquet(args.bronze) if "bronze" in args else None
    match args.command:
        case "load":
            loaded_warehouse = star.run(
                spark,
                args.bronze,
                warehouse.root,
                args.incremental_flag,
                warehouse.schema_prefix,
            )
            return loaded_warehouse.read(star.LOAD_LOG)
        case "catch-up" if args.screen == "rules":
            screening.load_screened(warehouse, sales_df)
            return warehouse.read(star.LOAD_LOG)
        case "catch-up":
            star.load_new_batches(
                warehouse,
                anomalies.screen(warehouse, sales_df) if args.screen else sales_df,
            )
            return warehouse.read(star.LOAD_LOG)
        case "load-all":
            unified.load_star(
                warehouse,
                sales_df,
                *[spark.read.parquet(getattr(args, name)) for name in OTHER_FEEDS],
            )
            return warehouse.read(unified.FEED_BALANCE)
        case "territories":
            territories.update_reports(
                warehouse, sales_df, spark.read.parquet(args.changes)
            )
        case "refresh":
            star.full_refresh(warehouse, sales_df)
            return warehouse.read(star.LOAD_LOG)
        case "silver":
            silver.load(warehouse, sales_df)
            return warehouse.read(silver.NULL_PROFILE)
        case "dimension":
            dimension = DIMENSIONS_BY_NAME[args.name]
            star.load_dimension(
                warehouse,
                dimension,
                warehouse.location(SILVER_SALES),
                args.incremental_flag,
            )
        case "fact":
            star.load_fact(warehouse, warehouse.location(SILVER_SALES))
        case "adopt":
            star.adopt(warehouse, {GOLD_TABLES_BY_NAME[args.name]: args.location})
        case "backfill":
            maintenance.backfill_period(
                warehouse, sales_df, args.first_date_id, args.last_date_id
            )
        case "job":
            FEED_JOBS[args.name](warehouse, spark.read.parquet(args.input))
        case "stream":
            job = STREAM_JOBS[args.name]
            schema = feeds.SCHEMAS[
                "dealer_changes" if job is keep_dealer_names else "bronze_sales"
            ]
            trigger = {"processingTime": args.every} if args.every else UNTIL_CAUGHT_UP
            job(
                warehouse, read_landing_stream(spark, args.landing, schema), trigger
            ).awaitTermination()
        case "check":
            return build_integrity_report(
                warehouse.read(FACT_SALES), star.read_dimensions(warehouse)
            )
        case "repair":
            maintenance.merge_duplicate_members(warehouse)
            return maintenance.add_placeholder_members(warehouse)
        case "diff":
            return star.diff_last_load(warehouse)
        case "undo":
            star.rollback_last_load(warehouse)
        case "export":
            publishing.export_wide(
                warehouse.read(FACT_SALES), star.read_dimensions(warehouse), args.out
            )
        case "consolidate":
            maintenance.consolidate(warehouse, args.table)
        case "expired":
            for folder in warehouse.expired_folders(
                args.keep, timedelta(days=args.grace_days)
            ):
                print(folder)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session and show its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    try:
        result_df = execute(build_session(), args)
    except NotLoadedError as error:
        raise SystemExit(f"starhouse: {error}") from error
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
