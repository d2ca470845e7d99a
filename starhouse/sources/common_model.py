"""Read and write Common Data Model (CDM) folders: a manifest, plus Parquet data and a definition per entity."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.session import run_concurrently
from starhouse.sources import files

MANIFEST = "default.manifest.cdm.json"
SCHEMA_VERSION = "1.0.0"

# Maps CDM data formats to Spark SQL types.
SPARK_TYPES = {
    "Boolean": "boolean",
    "Date": "date",
    "DateTime": "timestamp_ntz",
    "Double": "double",
    "Int32": "int",
    "Int64": "bigint",
    "String": "string",
}


@dataclass(frozen=True)
class Attribute:
    """A CDM attribute with its source column and, for a foreign key, the entity it references."""

    name: str
    data_format: str
    source: str
    description: str
    refers_to: str | None = None


@dataclass(frozen=True)
class Entity:
    """A CDM entity whose first attribute is the primary key."""

    name: str
    description: str
    attributes: tuple[Attribute, ...]

    @property
    def path(self) -> str:
        return f"{self.name}.cdm.json/{self.name}"


def write_folder(
    spark: SparkSession,
    folder: str,
    manifest_name: str,
    entity_dfs: Mapping[Entity, DataFrame],
) -> None:
    """Write the entity data and definitions. The manifest is written last because it makes them discoverable."""
    run_concurrently(
        spark,
        [partial(_write_rows, folder, entity, df) for entity, df in entity_dfs.items()],
    )
    for entity in entity_dfs:
        files.create_text(
            spark,
            f"{folder}/{entity.name}.cdm.json",
            json.dumps(_build_entity_definition(entity), indent=2),
        )
    files.create_text(
        spark,
        f"{folder}/{MANIFEST}",
        json.dumps(_build_manifest(manifest_name, list(entity_dfs)), indent=2),
    )


def read_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return DataFrames by entity name, resolving paths and schemas from the CDM metadata as an external tool would."""
    entity_dfs = {}
    for entry in json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["entities"]:
        definition_file = entry["entityPath"].rsplit("/", 1)[0]
        (definition,) = json.loads(
            files.read_text(spark, f"{folder}/{definition_file}")
        )["definitions"]
        schema = ", ".join(
            f"{attr['name']} {SPARK_TYPES[attr['dataFormat']]}"
            for attr in definition["hasAttributes"]
        )
        data_paths = [
            f"{folder}/{pattern['rootLocation']}"
            for pattern in entry["dataPartitionPatterns"]
        ]
        entity_dfs[entry["entityName"]] = spark.read.schema(schema).parquet(*data_paths)
    return entity_dfs


def _write_rows(folder: str, entity: Entity, rows: DataFrame) -> None:
    cast_exprs = [
        f"CAST({attr.source} AS {SPARK_TYPES[attr.data_format]}) AS {attr.name}"
        for attr in entity.attributes
    ]
    rows.selectExpr(*cast_exprs).write.parquet(f"{folder}/{entity.name}")


def _build_entity_definition(entity: Entity) -> dict:
    attributes = [
        {
            "name": attr.name,
            "dataFormat": attr.data_format,
            "description": attr.description,
            "purpose": "hasA" if position else "identifiedBy",
            "isNullable": position > 0,
        }
        for position, attr in enumerate(entity.attributes)
    ]
    return {
        "jsonSchemaSemanticVersion": SCHEMA_VERSION,
        "imports": [{"corpusPath": "cdm:/foundations.cdm.json"}],
        "definitions": [
            {
                "entityName": entity.name,
                "description": entity.description,
                "hasAttributes": attributes,
            }
        ],
    }


def _build_manifest(manifest_name: str, entities: list[Entity]) -> dict:
    entities_by_name = {entity.name: entity for entity in entities}
    return {
        "jsonSchemaSemanticVersion": SCHEMA_VERSION,
        "imports": [{"corpusPath": "cdm:/foundations.cdm.json"}],
        "manifestName": manifest_name,
        "entities": [
            {
                "type": "LocalEntity",
                "entityName": entity.name,
                "entityPath": entity.path,
                "dataPartitionPatterns": [
                    {
                        "name": entity.name,
                        "rootLocation": entity.name,
                        "globPattern": "/*.parquet",
                        "exhibitsTraits": ["is.partition.format.parquet"],
                    }
                ],
            }
            for entity in entities
        ],
        "relationships": [
            {
                "fromEntity": entity.path,
                "fromEntityAttribute": attr.name,
                "toEntity": entities_by_name[attr.refers_to].path,
                "toEntityAttribute": entities_by_name[attr.refers_to]
                .attributes[0]
                .name,
            }
            for entity in entities
            for attr in entity.attributes
            if attr.refers_to
        ],
    }
