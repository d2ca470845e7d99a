"""Strict schema parsing and field profiling for JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    regexp_replace,
    struct,
    try_parse_json,
    when,
)

from starhouse.operators.merge import union_all
from starhouse.session import ensure_parallelism
from starhouse.sources.scratch import checkpoint_measured

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
FIELD_NAME_OR_STRING_PATTERN = (
    rf'("{STRING_BODY_PATTERN}"\s*+:)|("){STRING_BODY_PATTERN}(")'
)
NEXT_NUMBER_PATTERN = rf'\G((?:"{STRING_BODY_PATTERN}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'

JSON_TYPE = """
    CASE left(to_json(value), 1)
        WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
    END
"""


def parse_strictly(payload: Column | str, schema: str) -> Column:
    """Parse JSON into a struct of ``schema``, plus an ``unreadable`` field that is set on any parse failure."""
    return from_json(payload, f"{schema}, unreadable string", STRICT_JSON)


def profile_json_fields(
    messages: DataFrame, id_col: str, payload_col: str, time_col: str
) -> DataFrame:
    """Return the message count and first and last seen times per ``field_path`` and ``json_type``, at any depth.

    Only valid JSON objects are counted, once per ``id_col``. Messages are first normalized to their shape by
    emptying strings and zeroing numbers. A feed has few distinct shapes, so only those are exploded, level by level.
    """
    is_object = (
        col(payload_col).rlike(r"\A\s*\{") & try_parse_json(payload_col).isNotNull()
    )
    shape = regexp_replace(
        regexp_replace(payload_col, FIELD_NAME_OR_STRING_PATTERN, "$1$2$3"),
        NEXT_NUMBER_PATTERN,
        "$1 0",
    )
    usage = struct(
        count("*").alias("messages"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    )
    containers = (
        ensure_parallelism(messages)
        .select(id_col, time_col, when(is_object, shape).otherwise("{}").alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(usage.alias("usage"))
        .selectExpr(
            "sha2(shape, 256) AS shape_id",
            "usage",
            "string(NULL) AS field_path",
            "parse_json(shape) AS node",
        )
    )
    levels = []
    while True:
        children = containers.lateralJoin(
            messages.sparkSession.tvf.variant_explode(col("node").outer())
        )
        fields = children.selectExpr(
            "shape_id",
            "usage",
            "if(key IS NULL, concat(field_path, '[]'), concat_ws('.', field_path, key)) AS field_path",
            f"{JSON_TYPE} AS json_type",
            "if(json_type IN ('object', 'array'), value, NULL) AS node",
        )
        level, metrics = checkpoint_measured(fields, containers=count("node"))
        levels.append(level.drop("node"))
        if not metrics["containers"]:
            break
        containers = level.where("node IS NOT NULL").drop("json_type")
    return (
        union_all(levels)
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("usage.messages").alias("message_count"),
            F.min("usage.first").alias("first_seen"),
            F.max("usage.last").alias("last_seen"),
        )
    )
