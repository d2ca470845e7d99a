"""External catalog tables backed by Parquet directories. Dropping or repointing a table never modifies its files."""

import hashlib
import json
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starhouse.functions.names import quote_literal

OWNER_PROPERTY = "starhouse.home"
COLUMNS_PROPERTY = "starhouse.columns"


class TableNameConflictError(RuntimeError):
    """Raised when the catalog already has a table with the same name and a different owner."""


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class Layout:
    """A table's schema and data directories. ``folders`` maps each path to its append count (0 for a full write)."""

    schema: StructType
    folders: Mapping[str, int]

    @property
    def location(self) -> str:
        """The path of the data directory, or a glob such as ``home/{a,b}`` if there are several."""
        if len(self.folders) == 1:
            return next(iter(self.folders))
        common_parent = os.path.commonprefix(list(self.folders)).rpartition("/")[0]
        return (
            common_parent
            + "/{"
            + ",".join(folder[len(common_parent) + 1 :] for folder in self.folders)
            + "}"
        )

    def read(
        self, spark: SparkSession, folders: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given data directories (all by default), bypassing the catalog."""
        return spark.read.schema(self.schema).parquet(*(folders or self.folders))

    def to_dict(self) -> dict:
        return {"schema": self.schema.jsonValue(), "folders": self.folders}

    @classmethod
    def from_dict(cls, data: Mapping) -> "Layout":
        return cls(StructType.fromJson(data["schema"]), data["folders"])

    def digest(self) -> str:
        """Return a hash of the location, which changes on every write to the table."""
        return _digest(self.location)


@dataclass(frozen=True)
class ExternalTable:
    """An external table with a qualified name. Its root data directory, ``home``, identifies the owner."""

    spark: SparkSession
    name: str
    home: str

    def registered_columns(self) -> str | None:
        """Return the registered schema hash, or None if the table does not exist.

        Raises ``TableNameConflictError`` if the table has a different owner.
        """
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(OWNER_PROPERTY) != _digest(self.home):
            raise TableNameConflictError(
                f"{self.name} exists and does not belong to {self.home}"
            )
        return properties[COLUMNS_PROPERTY]

    def shows(self, layout: Layout) -> bool:
        """Check whether the catalog entry matches ``layout``. Refreshes the cached file listing if the schema matches."""
        if self.registered_columns() != _digest(layout.schema.json()):
            return False
        self.spark.catalog.refreshTable(self.name)
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()
        return json.loads(metadata_json)["location"] == layout.location

    def register(self, layout: Layout) -> None:
        """Create or update the catalog entry to match ``layout``, regardless of the state left by earlier runs."""
        schema_hash = _digest(layout.schema.json())
        registered_hash = self.registered_columns()
        if registered_hash == schema_hash:
            self._move_to(layout)
            return
        if registered_hash:
            self.drop()
        self.create_schema()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({layout.schema.toDDL()}) USING parquet LOCATION {quote_literal(layout.location)} "
            f"TBLPROPERTIES ('{OWNER_PROPERTY}' = '{_digest(self.home)}', '{COLUMNS_PROPERTY}' = '{schema_hash}')"
        )

    def repoint(self, old_layout: Layout, new_layout: Layout) -> None:
        """Switch the table location in one catalog call, so readers never see a mix of old and new rows.

        The table stays queryable throughout, unless existing columns are dropped or changed.
        """
        old_column_count = len(old_layout.schema)
        if new_layout.schema[:old_column_count] != old_layout.schema:
            self.register(new_layout)
            return
        if len(new_layout.schema) > old_column_count:
            self._alter(f"ADD COLUMNS ({new_layout.schema[old_column_count:].toDDL()})")
            self._alter(
                f"SET TBLPROPERTIES ('{COLUMNS_PROPERTY}' = '{_digest(new_layout.schema.json())}')"
            )
        self._move_to(new_layout)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def create_schema(self) -> None:
        """Create the catalog schema for the table's layer if it does not exist."""
        schema_name = self.name.rsplit(".", 1)[0]
        layer_path = self.home.rsplit("/", 1)[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {quote_literal(layer_path)}"
        )

    def _move_to(self, layout: Layout) -> None:
        self._alter(f"SET LOCATION {quote_literal(layout.location)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
