"""Deduplication for high-cardinality data, where nearly all rows are unique.

Spark partially aggregates within each task before shuffling. On such data this saves nothing and builds a hash table
of the task's entire input. These helpers instead scale the number of partitions with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starhouse.functions.names import quoted
from starhouse.operators.joins import Step, with_key_prefilter
from starhouse.operators.ordering import get_hot_key_threshold
from starhouse.session import get_shuffle_partitions
from starhouse.sources.scratch import checkpoint_measured


def drop_exact_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows using bounded-size partitions. Few distinct rows should share the same ``keys``."""
    return _repartition_if_many_groups(rows, keys, rows.count()).distinct()


def collapse_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], deduplicate: Step
) -> DataFrame:
    """Apply ``deduplicate`` to rows with duplicate keys, avoiding a shuffle of the other rows on large inputs.

    The step must process each key independently and leave single-row keys unchanged. Only the key columns are
    shuffled to find duplicates. The input is read several times, so pass a plain scan.
    """
    row_count = rows.count()
    quoted_keys = [quoted(key) for key in keys]
    if row_count <= get_hot_key_threshold(rows.sparkSession):
        return deduplicate(rows)
    key_counts = (
        repartition_bounded(rows.select(quoted_keys), keys, row_count)
        .groupBy(quoted_keys)
        .agg(count("*").alias("_rows"))
    )
    duplicate_keys, metrics = checkpoint_measured(
        key_counts.where("_rows > 1").select(quoted_keys), keys=count("*")
    )

    def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
        return deduplicate(
            _repartition_if_many_groups(candidates, keys, metrics["keys"])
        )

    return with_key_prefilter(
        deduplicate_candidates, rows, duplicate_keys, keys, metrics["keys"]
    )(rows)


def repartition_bounded(
    rows: DataFrame, keys: Sequence[str], num_groups: int
) -> DataFrame:
    """Hash-partition by key to bound the groups per partition. ``num_groups`` is an upper bound on the total."""
    num_partitions = math.ceil(
        num_groups / max(get_hot_key_threshold(rows.sparkSession), 1)
    )
    if num_partitions <= 1:
        return rows.repartition(*map(quoted, keys))
    return rows.repartition(
        max(num_partitions, get_shuffle_partitions(rows.sparkSession)),
        *map(quoted, keys)
    )


def _repartition_if_many_groups(
    rows: DataFrame, keys: Sequence[str], num_groups: int
) -> DataFrame:
    """Repartition unless the groups fit in one task, where partial aggregation reduces them before the shuffle."""
    return (
        rows
        if num_groups <= get_hot_key_threshold(rows.sparkSession)
        else repartition_bounded(rows, keys, num_groups)
    )
