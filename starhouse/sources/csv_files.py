"""Strict parsing of raw CSV lines, and CSV exports that round-trip losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from starhouse.functions.names import quoted
from starhouse.functions.parsing import is_full_match, parse_integer

# The quantifiers are possessive, so a long or malformed line is matched in one pass without backtracking.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
FIELD_PARSERS = {StringType(): lambda text: text, LongType(): parse_integer}

EXPORT_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Values may contain line breaks, so files are not splittable. Cap the rows per file to keep reads parallel.
EXPORT_ROWS_PER_FILE = 1_000_000


def parse_lines(lines_df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse each line as one CSV record, adding the schema's string and bigint columns and an ``outcome`` column.

    A field must either contain no quotes or commas, or be fully quoted with inner quotes doubled. The outcome is
    ``malformed`` if the line does not split into exactly the schema's fields, ``bad_number`` if a number fails to
    parse, and ``loaded`` otherwise. Parsed columns are null unless the outcome is ``loaded``. Spark's built-in CSV
    reader is not used because it tolerates unescaped quotes instead of reporting them.
    """
    raw_columns = {
        f"_text_{i}": expr(f"nullif(get(_fields, {i}), '')") for i in range(len(schema))
    }
    parsed_columns = {
        field.name: FIELD_PARSERS[field.dataType](col(raw_name))
        for field, raw_name in zip(schema, raw_columns)
    }
    has_parse_error = " OR ".join(
        f"{raw_name} IS NOT NULL AND {quoted(name)} IS NULL"
        for raw_name, name in zip(raw_columns, parsed_columns)
    )
    outcome = (
        when(expr(f"_fields IS NULL OR size(_fields) != {len(schema)}"), "malformed")
        .when(expr(has_parse_error), "bad_number")
        .otherwise("loaded")
    )
    return (
        lines_df.withColumn("_fields", _split_fields(col(column)))
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: expr(f"if(outcome = 'loaded', {quoted(name)}, NULL)")
                for name in parsed_columns
            }
        )
        .drop("_fields", *raw_columns)
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid.

    Most lines contain no quotes and only need a plain split on commas.
    """

    def unquote(field: Column) -> Column:
        inner_text = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
        ).otherwise(field)

    terminated_line = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),")), unquote
    )
    has_valid_quoting = is_full_match(terminated_line, f"(?:{FIELD_PATTERN},)*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )


def write_export(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls are written as empty fields and empty strings as ``""``."""
    rows.write.options(**EXPORT_DIALECT, maxRecordsPerFile=EXPORT_ROWS_PER_FILE).csv(
        folder
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``write_export``, preserving string values exactly."""
    lossless_options = {
        # Spark reads values equal to nullValue (the empty string by default) as null. Use a marker no value matches.
        "nullValue": uuid.uuid4().hex,
        # By default, a NUL character next to a quote is treated as an escape character and dropped.
        "charToEscapeQuoteEscaping": '"',
    }
    return (
        spark.read.schema(schema)
        .options(**EXPORT_DIALECT, **lossless_options)
        .csv(folder, multiLine=True, mode="FAILFAST")
    )
