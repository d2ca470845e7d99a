"""Atomic table updates on plain Parquet, using staged writes and a manifest.

Spark cannot merge into a Parquet table, and overwriting a directory deletes it before the new data is complete.
Jobs therefore write to new directories and publish them as a *release*: a small manifest records every table's
location, and the catalog entries are then repointed. A job that fails before writing the manifest changes
nothing, and tables published together are committed together. Old directories are retained, which makes rolling
back a load cheap.

Only one application may write to a warehouse at a time; a second one fails on publish. Within that application,
jobs that share the ``Warehouse`` object may run concurrently as long as they write different tables.
"""

import json
import threading
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.session import run_concurrently
from starhouse.sources import editions, files, scratch
from starhouse.sources.catalog import ExternalTable, Layout, empty

# Compact once this many directories have the same append count, so n appends leave fewer than 8 log8(8n) directories.
FOLDERS_PER_MERGE = 8


class NotLoadedError(LookupError):
    """The data that a job requires is missing from the warehouse."""


class ConcurrentWriteError(RuntimeError):
    """Another job published a table while this one was writing it."""


@dataclass(frozen=True)
class Table:
    """A warehouse table identifier.

    A ``by_path`` table is stored directly in its base directory so that jobs can read it at a fixed path. It only
    supports full overwrites, and its earlier versions cannot be restored.
    """

    layer: str
    name: str
    by_path: bool = False

    @property
    def key(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Snapshot:
    """The warehouse state as of a release: every table's layout, and job progress metadata in ``notes``."""

    number: int
    layouts: Mapping[str, Layout]
    notes: Mapping[str, Any]


class Warehouse:
    """The tables under ``root``, registered in one catalog schema per layer: ``<schema_prefix><layer>``."""

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema_prefix = schema_prefix
        self._publishing = threading.Lock()
        manifests = [
            name
            for name in files.list_names(spark, f"{self.root}/_releases")
            if name.endswith(".json")
        ]
        self.current = self.snapshot(
            int(manifests[-1].removesuffix(".json")) if manifests else 0
        )
        # The release registered in the catalog; it lags behind ``current`` only after a catalog error.
        self._in_catalog = self.snapshot(0)
        self._catch_up_catalog()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the scratch directory, with a unique schema prefix."""
        name = scratch.unique_name("warehouse")
        return cls(spark, f"{scratch.get_scratch_root(spark)}/{name}", f"{name}_")

    def reopened(self) -> "Warehouse":
        """Return a new instance loaded only from persisted state, as after a restart."""
        return Warehouse(self.spark, self.root, self.schema_prefix)

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return self.schema_prefix + table.key

    def exists(self, table: Table) -> bool:
        """Return whether the table is published and registered in the catalog."""
        return table.key in self.current.layouts and self.spark.catalog.tableExists(
            self.name(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table by its qualified name."""
        self._layout(table)
        return self.spark.table(self.name(table))

    def read_or_empty(self, table: Table, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist."""
        if self.exists(table):
            return self.read(table)
        return empty(
            self.spark,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )

    def location(self, table: Table) -> str:
        """Return the path from which Spark reads the table's current files."""
        return self._layout(table).location

    def snapshot(self, number: int) -> Snapshot:
        """Load the snapshot for a release number. Release 0 is the empty warehouse."""
        if number == 0:
            return Snapshot(0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self._release_file(number)))
        layouts = {
            key: Layout.from_dict(layout) for key, layout in manifest["tables"].items()
        }
        return Snapshot(number, layouts, manifest["notes"])

    @contextmanager
    def release(self, hiding: Sequence[Table] = ()) -> Iterator["Release"]:
        """Stage writes, and ``publish`` them together if the block exits without an error."""
        release = self.draft()
        yield release
        self.publish(release, hiding)

    def draft(self, after: "Release | None" = None) -> "Release":
        """Create an unpublished release based on the current snapshot, or on the result of the draft ``after``."""
        return Release(self, after.applied_to(after.base) if after else self.current)

    def publish(self, release: "Release", hiding: Sequence[Table] = ()) -> None:
        """Commit a release, failing if one of its tables has changed since its base snapshot.

        Catalog entries are updated one at a time, in write order. Tables in ``hiding`` are unregistered first;
        use this when their old data must not be visible alongside the other tables' new data.
        """
        with self._publishing:
            if self._in_catalog is not self.current:
                self._catch_up_catalog()
            self.current = self._record(release)
            self._switch_names(release.staged, hiding)

    def expired_folders(
        self, keep: int, grace: timedelta = timedelta(days=7)
    ) -> list[str]:
        """List data directories not referenced by the last ``keep`` releases, including orphans from failed jobs.

        Directories newer than ``grace`` are excluded because they may belong to a running job. Nothing is deleted
        here: a retention job must decide when readers no longer need the old data.
        """
        if keep < 1:
            raise ValueError("the current release must be kept")
        oldest = max(self.current.number - keep + 1, 1)
        retained = [
            self.snapshot(number) for number in range(oldest, self.current.number + 1)
        ]
        in_use = {
            folder
            for snapshot in retained
            for layout in snapshot.layouts.values()
            for folder in layout.folders
        }
        parent_dirs = sorted(
            {
                self.external(key).home
                for snapshot in retained
                for key in snapshot.layouts
            }
        )
        for layer in files.list_names(self.spark, self.root):
            parent_dirs += editions.list_versions_dirs(
                self.spark, f"{self.root}/{layer}"
            )
        return [
            folder
            for parent in parent_dirs
            for folder in editions.list_folders_older_than(self.spark, parent, grace)
            if folder not in in_use
        ]

    def external(self, key: str) -> ExternalTable:
        """Return the catalog entry for the table ``<layer>.<name>``."""
        return ExternalTable(
            self.spark, self.schema_prefix + key, f"{self.root}/{key.replace('.', '/')}"
        )

    def _layout(self, table: Table) -> Layout:
        if table.key not in self.current.layouts:
            raise NotLoadedError(f"{table.key} has not been loaded into {self.root}")
        return self.current.layouts[table.key]

    def _record(self, release: "Release") -> Snapshot:
        """Write the release manifest. This is the job's commit point."""
        for key in release.staged:
            if key not in release.by_path and self.current.layouts.get(
                key
            ) != release.base.layouts.get(key):
                raise ConcurrentWriteError(
                    f"{key} was changed by another job; run this one again"
                )
            if key not in self.current.layouts:
                self.external(key).registered_columns()
        for key in release.by_path:
            staged_layout = release.staged[key]
            table_dir = self.external(key).home
            editions.swap_folder(self.spark, staged_layout.location, table_dir)
            release.staged[key] = Layout(staged_layout.schema, {table_dir: 0})
        snapshot = release.applied_to(self.current)
        manifest = {
            "tables": {
                key: layout.to_dict() for key, layout in snapshot.layouts.items()
            },
            "notes": snapshot.notes,
        }
        files.create_text(
            self.spark, self._release_file(snapshot.number), json.dumps(manifest)
        )
        return snapshot

    def _switch_names(
        self, staged: Mapping[str, Layout | None], hiding: Sequence[Table]
    ) -> None:
        registered = dict(self._in_catalog.layouts)
        for table in hiding:
            if table.key in staged and registered.pop(table.key, None):
                self.external(table.key).drop()
        for key, layout in staged.items():
            if layout and key in registered:
                self.external(key).repoint(registered[key], layout)
            elif layout:
                self.external(key).register(layout)
            elif key in registered:
                self.external(key).drop()
        self._in_catalog = self.current

    def _catch_up_catalog(self) -> None:
        """Sync the catalog in a new session or after an interrupted publish, without exposing mixed versions."""
        stale_tables = {
            self.external(key): layout
            for key, layout in self.current.layouts.items()
            if not self.external(key).shows(layout)
        }
        for external_table in stale_tables:
            external_table.drop()
        for external_table, layout in stale_tables.items():
            external_table.register(layout)
        self._in_catalog = self.current

    def _release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"


class Release:
    """Staged writes that are committed together. Different tables may be written from different threads.

    ``notes`` holds small JSON metadata values that are published with the tables. Setting one to None removes it.
    """

    def __init__(self, warehouse: Warehouse, base: Snapshot):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.base = base
        self.staged: dict[str, Layout | None] = {}
        self.by_path: set[str] = set()
        self.new_notes: dict[str, Any] = {}
        self.notes = ChainMap(self.new_notes, dict(self.base.notes))

    def layout(self, table: Table) -> Layout | None:
        """Return the table's layout including staged writes, or None if the table does not exist."""
        return self.staged.get(table.key, self.base.layouts.get(table.key))

    def applied_to(self, snapshot: Snapshot) -> Snapshot:
        """Return the snapshot that results from applying this release to ``snapshot``."""
        layouts = {**snapshot.layouts, **self.staged}
        notes = {**snapshot.notes, **self.new_notes}
        return Snapshot(
            snapshot.number + 1,
            {key: layout for key, layout in layouts.items() if layout is not None},
            {name: note for name, note in notes.items() if note is not None},
        )

    def include(self, draft: "Release") -> None:
        """Add another draft's staged tables to this release."""
        self.staged.update(draft.staged)
        self.by_path |= draft.by_path

    def read(self, table: Table, like: DataFrame | None = None) -> DataFrame:
        """Read the table including staged writes. Later releases do not affect the result.

        A missing table yields an empty DataFrame with the schema of ``like``, so initial and incremental loads
        can share code.
        """
        layout = self.layout(table)
        if layout:
            return layout.read(self.spark)
        if like is None:
            raise NotLoadedError(
                f"{table.key} has not been loaded into {self.warehouse.root}"
            )
        return like.limit(0)

    def adopt(self, table: Table, location: str, schema: str | None = None) -> None:
        """Initialize a table from existing immutable Parquet files. Data on another filesystem is copied."""
        table_schema = (
            StructType.fromDDL(schema)
            if schema
            else self.spark.read.parquet(location).schema
        )
        layout = Layout(table_schema, {files.qualify_path(self.spark, location): 0})
        if table.by_path or files.get_scheme_and_authority(
            layout.location
        ) != files.get_scheme_and_authority(self.warehouse.root):
            self.replace(table, layout.read(self.spark))
        else:
            self.staged[table.key] = layout

    def restore(self, table: Table, snapshot: Snapshot) -> None:
        """Roll a table back to an earlier snapshot. This is a metadata-only operation."""
        layout = snapshot.layouts.get(table.key)
        if layout and not all(
            files.exists(self.spark, folder) for folder in layout.folders
        ):
            raise NotLoadedError(
                f"the files that {table.key} had in release {snapshot.number} have been removed"
            )
        self.staged[table.key] = layout

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage a full overwrite of the table and return the written rows."""
        self.staged[table.key] = self._write(table, rows)
        if table.by_path:
            self.by_path.add(table.key)
        return self.read(table)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        transforms: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> DataFrame:
        """Append rows in a new directory, add any new columns to the schema, and return the written rows.

        Each directory in ``transforms`` is replaced by a transformed copy at the same time. Other existing files
        are unaffected, apart from periodic compaction of earlier appends.
        """
        existing, transforms = (
            self.layout(table) or Layout(StructType(), {}),
            transforms or {},
        )
        outputs = [
            rows,
            *(
                transform(existing.read(self.spark, [folder]))
                for folder, transform in transforms.items()
            ),
        ]
        appended, *rewritten = run_concurrently(
            self.spark, [partial(self._write, table, df) for df in outputs]
        )
        replacements = {
            folder: layout.location for folder, layout in zip(transforms, rewritten)
        }
        folders = {
            replacements.get(folder, folder): append_count
            for folder, append_count in existing.folders.items()
        }
        updated = Layout(
            _merge_schemas(existing.schema, appended.schema),
            folders | {appended.location: 1},
        )
        self.staged[table.key] = self._merged(table, updated)
        return appended.read(self.spark)

    def _merged(self, table: Table, layout: Layout, append_count: int = 1) -> Layout:
        candidates = [
            folder for folder, count in layout.folders.items() if count == append_count
        ]
        if len(candidates) < FOLDERS_PER_MERGE:
            return layout
        compacted = self._write(table, layout.read(self.spark, candidates))
        folders = {
            folder: count
            for folder, count in layout.folders.items()
            if count != append_count
        }
        append_count *= FOLDERS_PER_MERGE
        return self._merged(
            table,
            Layout(layout.schema, folders | {compacted.location: append_count}),
            append_count,
        )

    def _write(self, table: Table, rows: DataFrame) -> Layout:
        table_dir = self.warehouse.external(table.key).home
        folder = editions.new_timestamped_path(
            editions.get_versions_dir(table_dir) if table.by_path else table_dir
        )
        rows.write.parquet(folder)
        return Layout(rows.schema.toNullable(), {folder: 0})


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Type changes are rejected because old files keep the old type."""
    types = {field.name.lower(): field.dataType for field in existing}
    conflicts = [
        field.name
        for field in incoming
        if types.get(field.name.lower(), field.dataType) != field.dataType
    ]
    if conflicts:
        raise TypeError(
            f"columns differ in type from the stored table: {', '.join(conflicts)}"
        )
    return StructType(
        [*existing, *[field for field in incoming if field.name.lower() not in types]]
    )
