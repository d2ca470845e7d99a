"""Skew-tolerant joins against a lookup table that has one row per join key.

The table is broadcast only after a size check: either Spark's own threshold or a measurement taken by
``checkpoint_for_join``. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions.
For selective joins, a compact key filter is broadcast instead to keep non-matching rows out of the shuffle.
"""

import warnings
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from starhouse.functions.names import quoted
from starhouse.session import get_tuning_threshold
from starhouse.sources.scratch import checkpoint, checkpoint_measured

BROADCAST_BYTES = 32 << 20
WORD_BYTES = 8
SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
# Blocked Bloom filter: each key sets one bit in every word of its block. The false positive rate is about 0.3% at
# 16 keys per block and over 50% at 128, where the filter is no longer worth its cost.
BLOCK_WORDS = 4
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 128

Step = Callable[[DataFrame], DataFrame]


class SizedDataFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with its row count and its size from ``estimate_byte_size``."""

    rows: DataFrame
    length: int
    size: int


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Left join ``rows`` to ``table``, adding its non-key columns. Unmatched rows get nulls.

    If ``rows`` is not skewed, pass ``hot_keys=False`` to avoid reshuffling a table that was just grouped by the keys.
    """
    return _join(rows, table, keys, "left", match_nulls, hot_keys)


def having_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``table`` (left semi join)."""
    return _join(rows, table, keys, "left_semi", match_nulls)


def lacking_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``table`` (left anti join)."""
    return _join(rows, table, keys, "left_anti", match_nulls)


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Keep rows whose key may be in ``table`` (null-safe). Follow with an exact join to remove false positives.

    The key filter can be broadcast even when the table is far too large. If no filter fits, all rows are returned.
    """
    key_filter = _build_key_filter(rows, table, keys, key_count)
    return rows.join(*key_filter, "left_semi") if key_filter else rows


def overlap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Apply ``prefilter_by_keys`` to both sides of a large join, so its cost scales with the number of matches."""
    candidates, metrics = checkpoint_measured(
        prefilter_by_keys(rows, table, keys, key_count), rows=count("*")
    )
    return candidates, checkpoint_for_join(
        prefilter_by_keys(table, candidates, keys, metrics["rows"])
    )


def sparse_semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join like ``having_key``, optimized for few matching rows. Reads ``table`` several times."""
    table, key_count = table.select(*map(quoted, keys)), table.count()
    if _can_broadcast_hashes(rows.sparkSession, key_count):
        return having_key(prefilter_by_keys(rows, table, keys, key_count), table, keys)
    return having_key(*overlap(rows, table, keys, key_count), keys)


def with_key_prefilter(
    step: Step,
    template: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_count: int,
) -> Step:
    """Wrap ``step`` so that rows whose key is definitely not in ``table`` bypass it. It must be a no-op for them.

    The returned step expects the schema of ``template`` and reads its input twice. Columns added by ``step`` are null
    for bypassed rows.
    """
    key_filter = _build_key_filter(template, table, keys, key_count)

    def apply_to_candidates(rows: DataFrame) -> DataFrame:
        candidates = rows.join(*key_filter, "left_semi")
        unmatched = rows.join(*key_filter, "left_anti")
        return step(candidates).unionByName(unmatched, allowMissingColumns=True)

    return apply_to_candidates if key_filter else step


def sparse_join(
    join: Callable[..., DataFrame],
    template: DataFrame,
    table: SizedDataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> Step:
    """Wrap ``lookup`` or ``lacking_key`` in a step that shuffles at most the rows that may match ``table``."""
    step = partial(
        join,
        table=with_join_hint(table.rows, table.size),
        keys=keys,
        match_nulls=match_nulls,
    )
    if can_broadcast(template.sparkSession, table.size):
        return step
    return with_key_prefilter(step, template, table.rows, keys, table.length)


def filled(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.where(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def checkpoint_for_join(table: DataFrame) -> DataFrame:
    """Checkpoint a derived table and choose its join hint from the measured size.

    Spark can only estimate the size of a filtered or aggregated table, and by the time AQE has runtime statistics,
    the large side has already been shuffled.
    """
    checkpointed, metrics = checkpoint_measured(table, size=estimate_byte_size(table))
    return with_join_hint(checkpointed, metrics["size"])


def estimate_byte_size(table: DataFrame, predicate: str = "true") -> Column:
    """Return an aggregate that estimates the in-memory size of the rows matching ``predicate``.

    Counts one 8-byte word per row and per value, plus the byte length of each variable-width value as a string.
    """
    varlen_cols = [
        quoted(field.name)
        for field in table.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    length_terms = "".join(
        f" + coalesce(octet_length(string({name})), 0)" for name in varlen_cols
    )
    return expr(
        f"coalesce(sum(if({predicate}, {WORD_BYTES * (len(table.columns) + 1)}L{length_terms}, 0)), 0)"
    )


def can_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= _get_broadcast_limit(spark)


def with_join_hint(table: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` bytes is within the limit, otherwise a sort-merge join, which can spill."""
    return table.hint(
        "broadcast" if can_broadcast(table.sparkSession, size) else "merge"
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return get_tuning_threshold(spark, "broadcastBytes", BROADCAST_BYTES)


def _can_broadcast_hashes(spark: SparkSession, key_count: int) -> bool:
    return can_broadcast(spark, 2 * WORD_BYTES * key_count)


def _build_key_filter(
    template: DataFrame, table: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, Column] | None:
    """Build a broadcastable key filter and a join condition that matches every row whose key is in ``table``.

    Uses key hashes if they fit the broadcast limit, otherwise a blocked Bloom filter. Returns None if neither is usable.
    """
    spark = template.sparkSession
    fields = template.select(*map(quoted, keys)).schema
    if any(
        getattr(field.dataType, "collation", "UTF8_BINARY") != "UTF8_BINARY"
        for field in fields
    ):
        # Strings that are equal under a collation may have different hashes.
        return None
    probe_hash = xxhash64(*map(quoted, keys))
    build_hash = xxhash64(
        *[col(quoted(field.name)).try_cast(field.dataType) for field in fields]
    )
    if _can_broadcast_hashes(spark, key_count):
        return broadcast(table.select(build_hash.alias("_hash"))), probe_hash == col(
            "_hash"
        )

    num_blocks = min(
        key_count // KEYS_PER_BLOCK + 1,
        _get_broadcast_limit(spark) // (WORD_BYTES * (BLOCK_WORDS + 2)),
    )
    if num_blocks < 1 or key_count > num_blocks * MAX_KEYS_PER_BLOCK:
        return None
    # A key's slot packs its block index, followed by a 6-bit offset per word that selects which of the 64 bits to set.
    num_slots = num_blocks << 6 * BLOCK_WORDS
    block, masks = _get_bloom_block_and_bits(col("_place"))
    # Shuffle slots instead of partially aggregated blocks, which are five times as wide and almost as numerous.
    slots = table.select(pmod(build_hash, lit(num_slots)).alias("_place")).repartition(
        block
    )
    bloom = slots.groupBy(block.alias("_block")).agg(
        *[bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    block, masks = _get_bloom_block_and_bits(pmod(probe_hash, lit(num_slots)))
    all_bits_set = least(
        *[col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    )
    return broadcast(checkpoint(bloom)), (block == col("_block")) & all_bits_set


def _get_bloom_block_and_bits(slot: Column) -> tuple[Column, dict[str, Column]]:
    positions = {
        f"_word_{word}": shiftright(slot, 6 * word).bitwiseAND(63)
        for word in range(BLOCK_WORDS)
    }
    masks = {
        word: call_function("shiftleft", expr("1L"), pos.cast("int"))
        for word, pos in positions.items()
    }
    return shiftright(slot, 6 * BLOCK_WORDS), masks


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    hot_keys: bool = True,
) -> DataFrame:
    for setting in SKEW_SETTINGS:
        if rows.sparkSession.conf.get(setting).lower() != "true":
            warnings.warn(
                f"{setting} is off, so all rows of a hot join key go to one task",
                RuntimeWarning,
            )
    # AQE does not split a skewed partition if the join shares its shuffle with an aggregate or a window on the same
    # key. Joining on expressions instead of bare columns gives the join its own shuffles; greatest(k, k) is just k.
    equality = "greatest({0}, {0}) = greatest({1}, {1})" if hot_keys else "{0} = {1}"
    comparison = "{0} <=> {1}" if match_nulls else equality
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        comparison.format(quoted(key), alias) for key, alias in aliases.items()
    )
    table = (table if match_nulls else filled(table, keys)).withColumnsRenamed(aliases)
    return rows.join(table, expr(condition), how).drop(*aliases.values())
