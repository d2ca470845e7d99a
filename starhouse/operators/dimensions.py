"""SCD Type 1 dimensions: members have stable surrogate keys, and attributes are overwritten in place."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from starhouse.functions.names import quoted
from starhouse.operators.joins import filled, lacking_key, lookup
from starhouse.operators.merge import get_latest_records
from starhouse.operators.ordering import number_rows
from starhouse.session import run_concurrently


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key column, as named in the source, and its attribute columns."""

    name: str
    key: str
    attributes: tuple[str, ...] = ()

    @property
    def surrogate_key(self) -> str:
        return f"dim_{self.name}_id"

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes, self.surrogate_key]


def extract_members(
    rows: DataFrame, dimension: Dimension, version: str | None = None
) -> DataFrame:
    """Return one row per non-null business key, with its attributes.

    Without deduplication, a key with conflicting attributes would get several surrogate keys and fan out its facts.
    The row with the highest ``version`` is kept. Ties go to the greatest attribute values, with nulls ranked lowest.
    """
    order_cols = list(
        dict.fromkeys(
            [version, *dimension.attributes] if version else dimension.attributes
        )
    )
    valid_rows = filled(rows, [dimension.key])
    if not dimension.attributes:
        return valid_rows.select(dimension.key).distinct()
    # Picking the greatest string requires a sort, so shrink its input with a hash-based distinct first.
    distinct_rows = valid_rows.select(dimension.key, *order_cols).distinct()
    return get_latest_records(distinct_rows, [dimension.key], order_cols).select(
        dimension.key, *dimension.attributes
    )


def build_key_map(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each business key to its surrogate key, using the lowest if the member has duplicates."""
    valid_rows = filled(stored, [dimension.key])
    return valid_rows.groupBy(dimension.key).agg(
        F.min(dimension.surrogate_key).alias(dimension.surrogate_key)
    )


def highest_key(stored: DataFrame, column: str) -> int:
    """Return the highest key in use, or 0 for an empty table."""
    return stored.agg(F.max(column)).first()[0] or 0


def build_new_members(
    incoming: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return new members with consecutive surrogate keys above the stored maximum, assigned in business key order."""
    key = dimension.surrogate_key
    new_rows = lacking_key(incoming, build_key_map(stored, dimension), [dimension.key])
    max_key, numbered = run_concurrently(
        incoming.sparkSession,
        [
            partial(highest_key, stored, key),
            partial(number_rows, new_rows, [dimension.key], key),
        ],
    )
    return numbered.withColumn(key, col(key) + max_key)


def create_empty_dimension(incoming: DataFrame, dimension: Dimension) -> DataFrame:
    """Return an empty dimension with the source's column types, for use when the table does not exist yet."""
    return (
        incoming.withColumn(dimension.surrogate_key, lit(None).cast("bigint"))
        .select(dimension.columns)
        .limit(0)
    )


def build_upsert_rows(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build upsert rows from the output of ``extract_members``, with a ``_verdict`` as in ``diff_members``.

    Existing rows take the incoming attributes, including nulls, and keep their surrogate key and any columns that
    the source does not supply. New members have a null surrogate key.
    """
    key = dimension.key
    attributes = dimension.attributes
    preserved_cols = [
        f"_stored.{quoted(name)}"
        for name in stored.columns
        if name.lower() not in (key, *attributes)
    ]
    is_unchanged = (
        " AND ".join(f"{name} <=> _stored.{name}" for name in attributes) or "true"
    )
    status = f"CASE WHEN _stored IS NULL THEN 'new' WHEN {is_unchanged} THEN 'unchanged' ELSE 'changed' END AS _verdict"
    joined = lookup(incoming, stored.selectExpr(key, "struct(*) AS _stored"), [key])
    return joined.selectExpr(key, *attributes, *preserved_cols, status)


def diff_members(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a load: return each member's change status (``verdict``) and ``stored_`` and ``source_`` attributes."""
    key = dimension.key
    attributes = dimension.attributes
    min_key_record = F.min(struct(dimension.surrogate_key, *attributes)).alias("stored")
    before = filled(stored, [key]).groupBy(key).agg(min_key_record)
    after = incoming.select(key, struct(key, *attributes).alias("source"))
    status = (
        when(isnull("stored"), "new")
        .when(isnull("source"), "absent")
        .when(
            expr(
                " AND ".join(f"stored.{name} <=> source.{name}" for name in attributes)
                or "true"
            ),
            "unchanged",
        )
        .otherwise("changed")
    )
    return before.join(after, key, "full").select(
        key,
        f"stored.{dimension.surrogate_key}",
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in attributes
            for side in ("stored", "source")
        ],
        status.alias("verdict"),
    )


def find_duplicate_members(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the redundant surrogate keys of duplicate members, each with the ``survivor`` key that replaces it."""
    survivors = build_key_map(stored, dimension).withColumnRenamed(
        dimension.surrogate_key, "survivor"
    )
    joined = lookup(stored, survivors, [dimension.key])
    return joined.where(col(dimension.surrogate_key) != col("survivor")).select(
        dimension.surrogate_key, "survivor"
    )
