"""A partitioned Parquet table with appends and small-file compaction.

Every change is a numbered *step*, fully staged next to the table directory before it is moved in. An interrupted
move is resumed from the staged files before the next step begins, so no rows are lost or duplicated.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, map_from_arrays
from pyspark.sql.types import StructType

from starhouse.functions.names import quote_literal
from starhouse.operators.joins import checkpoint_for_join, lookup
from starhouse.sources import editions, files
from starhouse.sources.scratch import checkpoint

ROWS_PER_FILE = 1_000_000
APPEND, COMPACT = "append", "compact"


@dataclass(frozen=True)
class PartitionedTable:
    """An external table partitioned by a string ``column``, which must not be null or empty."""

    spark: SparkSession
    name: str
    location: str
    column: str

    def register(self, schema: StructType) -> None:
        """Register the table and its partitions, and resume any interrupted step. Call this first in every run."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.column}) LOCATION {quote_literal(self.location)}"
        )
        self._finish_last_step()
        self._show_in_catalog()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. Rebalancing keeps tasks from each writing to every partition, and splits skewed partitions."""
        self._take_step(f"{APPEND}_{label}", rows.hint("rebalance", self.column).write)

    def appended(self) -> list[str]:
        """Return the labels of previous appends. An append is only listed once all its rows are written."""
        steps = (
            name.split("_", 2) for name in files.list_names(self.spark, self._steps)
        )
        return [label for _, operation, label in steps if operation == APPEND and label]

    def read(self) -> DataFrame:
        """Read the table, adding each row's source file path as ``data_file``."""
        return self.spark.table(self.name).select(
            "*", col("_metadata.file_path").alias("data_file")
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Compact each partition into as few files as the row limit allows, and return the rewritten partitions.

        Replaced files are moved to the versions directory for a retention job to clean up.
        """
        if self._finish_last_step():
            self._show_in_catalog()
        row_counts = checkpoint(
            self.read().groupBy(self.column, "data_file").agg(count("*").alias("held"))
        )
        partitions_to_compact = (
            row_counts.groupBy(self.column)
            .agg(
                expr(
                    f"(sum(held) + {rows_per_file - 1}) div {rows_per_file} AS needed"
                ),
                count("*").alias("present"),
                F.max("held").alias("largest"),
            )
            .where(f"present > needed OR largest > {rows_per_file}")
        )
        files_needed = dict(
            sorted(partitions_to_compact.select(self.column, "needed").collect())
        )
        if not files_needed:
            return []

        repartitioned = self._one_task_per_file(row_counts, files_needed, rows_per_file)
        self._take_step(
            f"{COMPACT}_",
            repartitioned.write.option("maxRecordsPerFile", rows_per_file),
        )
        return list(files_needed)

    @property
    def _shelf(self) -> str:
        return editions.get_versions_dir(self.location)

    @property
    def _steps(self) -> str:
        return f"{self._shelf}/steps"

    def _take_step(self, name: str, writer: DataFrameWriter) -> None:
        self._finish_last_step()
        staging_dir = editions.new_timestamped_path(self._shelf)
        writer.parquet(staging_dir, partitionBy=self.column)
        files.move(
            self.spark,
            staging_dir,
            f"{self._steps}/{len(files.list_names(self.spark, self._steps)):010d}_{name}",
        )
        try:
            self._finish_last_step()
        finally:
            self._show_in_catalog()

    def _finish_last_step(self) -> bool:
        """Move the last step's remaining staged partitions into the table, and return whether there were any."""
        partitions = []
        for name in files.list_names(self.spark, self._steps)[-1:]:
            step_dir = f"{self._steps}/{name}"
            partitions = [
                entry
                for entry in files.list_names(self.spark, step_dir)
                if entry.startswith(f"{self.column}=")
            ]
            for partition in partitions:
                source = f"{step_dir}/{partition}"
                target = f"{self.location}/{partition}"
                if name.split("_")[1] == COMPACT or not files.exists(
                    self.spark, target
                ):
                    editions.swap_folder(
                        self.spark,
                        source,
                        target,
                        aside=editions.new_timestamped_path(self._shelf),
                    )
                    continue
                for data_file in files.list_names(self.spark, source):
                    files.move(
                        self.spark, f"{source}/{data_file}", f"{target}/{data_file}"
                    )
        return bool(partitions)

    def _show_in_catalog(self) -> None:
        if files.exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)

    def _one_task_per_file(
        self, row_counts: DataFrame, files_needed: Mapping[str, int], rows_per_file: int
    ) -> DataFrame:
        """Repartition the rows of the selected partitions so that each output file is written by its own task.

        A row's position is its index in the source file plus the row counts of the preceding files. This avoids
        sorting the rows, and lets a large partition be written by as many tasks as it has output files.
        """
        *file_offsets, total_files = accumulate(files_needed.values(), initial=0)
        file_offset = map_from_arrays(lit(list(files_needed)), lit(file_offsets))[
            col(self.column)
        ]
        preceding_rows = F.sum("held").over(
            Window.partitionBy(self.column).orderBy("data_file")
        ) - col("held")
        row_offsets = row_counts.select(
            "data_file",
            (file_offset.cast("bigint") * rows_per_file + preceding_rows).alias(
                "_start"
            ),
        )

        rows = self.spark.table(self.name).where(
            col(self.column).isin(list(files_needed))
        )
        indexed = rows.selectExpr(
            "*", "_metadata.file_path AS data_file", "_metadata.row_index AS _index"
        )
        with_offsets = lookup(indexed, checkpoint_for_join(row_offsets), ["data_file"])
        file_id = expr(f"int((_start + _index) div {rows_per_file})")
        return (
            with_offsets.select(*rows.columns, file_id.alias("_file"))
            .repartitionById(total_files, "_file")
            .drop("_file")
        )
