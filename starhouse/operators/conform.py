"""Conform source columns to a common entity schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StringType, StructType

from starhouse.functions.names import quoted
from starhouse.functions.text import trim_to_null


@dataclass(frozen=True)
class FieldRule:
    """A target field's source column, optional conversion to apply before casting, and default for nulls."""

    source: str
    convert: Callable[[Column], Column] | None = None
    default: Any = None


def conform_to_schema(
    rows: DataFrame, schema: StructType, mapping: Mapping[str, FieldRule]
) -> DataFrame:
    """Rename, trim and cast columns to match ``schema``, apply defaults, and count each row's ``failed_fields``.

    A field without a rule is read from the column of the same name. A value that cannot be converted becomes null
    or the default and counts as a failure; blank values do not count. No rows are dropped.
    """
    unknown_fields = mapping.keys() - set(schema.names)
    if unknown_fields:
        raise ValueError(
            f"rules for fields that the schema lacks: {', '.join(sorted(unknown_fields))}"
        )
    inputs = {}
    casts = {}
    outputs = []
    failed_count = lit(0)
    for index, field in enumerate(schema):
        rule = mapping.get(field.name, FieldRule(field.name))
        source = col(quoted(rule.source))
        raw_col = f"_given_{index}"
        cast_col = f"_converted_{index}"
        is_string = isinstance(rows.select(source).schema[0].dataType, StringType)
        inputs[raw_col] = trim_to_null(source) if is_string else source
        casts[cast_col] = (
            rule.convert(col(raw_col)) if rule.convert else col(raw_col)
        ).try_cast(field.dataType)
        failed_count += expr(f"int({raw_col} IS NOT NULL AND {cast_col} IS NULL)")
        outputs.append(
            coalesce(cast_col, lit(rule.default).cast(field.dataType)).alias(field.name)
        )
    # Use three projections so each value is trimmed and converted only once, however often it is referenced.
    return (
        rows.withColumns(inputs)
        .withColumns(casts)
        .select(*outputs, failed_count.alias("failed_fields"))
    )
