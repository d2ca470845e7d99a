"""A fuzzy join that finds every pair of strings within a Levenshtein distance of two.

Each known string is split into segments. Two edits affect at most two segments, so a matching probe is identical
outside two gaps, each of which may have grown or shrunk by a character. Hashing the text outside every possible
choice of gaps gives *blocking keys*, and two strings can only match if they share one. Since a blocking key covers
two thirds of the string, a common word such as "Motors" is not enough to produce a candidate pair.

Strings that share long boilerplate can still produce an oversized block. Instead of comparing it pairwise, its gaps
are halved, which splits it into four finer blocks, until it is small enough or its gaps are single characters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from starhouse.operators.joins import filled, having_key, lacking_key
from starhouse.operators.merge import union_all
from starhouse.session import get_shuffle_partitions, get_tuning_threshold
from starhouse.sources.scratch import checkpoint, checkpoint_measured

MAX_EDITS = 2
INITIAL_SEGMENTS = 6
LARGE_BLOCK_THRESHOLD = 500


def find_fuzzy_matches(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Return all distinct (``probe``, ``known``, ``distance``) matches within two edits.

    Each input must have exactly one column, of string type.
    """
    limit = get_tuning_threshold(
        probes.sparkSession, "crowdedBlockTexts", LARGE_BLOCK_THRESHOLD
    )
    probes = _with_gaps(probes, growths=[-1, 0, 1])
    known = _with_gaps(known, growths=[0])
    num_segments, candidates = INITIAL_SEGMENTS, []
    while True:
        probes = _with_blocking_key(probes, num_segments)
        known = _with_blocking_key(known, num_segments)
        sizes = known.where(col("known_size") > num_segments).groupBy("block").count()
        skewed, metrics = checkpoint_measured(
            sizes.where(col("count") > limit).select("block"), blocks=count("*")
        )
        if not metrics["blocks"]:
            candidates.append(_join_on_blocking_key(probes, known))
            break
        candidates.append(
            _join_on_blocking_key(probes, lacking_key(known, skewed, ["block"]))
        )
        probes = checkpoint(having_key(probes, skewed, ["block"]))
        known = checkpoint(
            having_key(known, probes.select("block").distinct(), ["block"])
        )
        probes = _halve_gaps(probes)
        known = _halve_gaps(known)
        num_segments = num_segments * 2
    distance = levenshtein("probe", "known", MAX_EDITS)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )


def _with_gaps(texts: DataFrame, growths: list[int]) -> DataFrame:
    """Explode each distinct string into one row per pair of edited segments and their length changes (``growths``)."""
    distinct_texts = filled(texts.toDF("text"), ["text"]).distinct()
    last_segment = lit(INITIAL_SEGMENTS - 1)
    return (
        checkpoint(
            distinct_texts.repartition(get_shuffle_partitions(texts.sparkSession))
        )
        .withColumn("growth1", explode(lit(growths)))
        .withColumn("growth2", explode(lit(growths)))
        .withColumn("known_size", expr("bigint(length(text)) - growth1 - growth2"))
        .where("known_size >= 0")
        .withColumn("gap1", explode(sequence(lit(0), last_segment)))
        .withColumn("gap2", explode(sequence("gap1", last_segment)))
    )


def _halve_gaps(texts: DataFrame) -> DataFrame:
    """Explode each gap into its two halves when the segment count doubles, since the edit may be in either."""
    for gap in ("gap1", "gap2"):
        texts = texts.withColumn(gap, explode(array(col(gap) * 2, col(gap) * 2 + 1)))
    return texts.where("gap1 <= gap2")


def _with_blocking_key(texts: DataFrame, num_segments: int) -> DataFrame:
    """Set ``block`` to a hash of the gap positions and the text before, between and after the gaps."""
    gap_bounds = {
        "start1": expr(f"int(gap1 * known_size div {num_segments})"),
        "end1": expr(f"int((gap1 + 1) * known_size div {num_segments}) + growth1"),
        "start2": expr(f"int(gap2 * known_size div {num_segments}) + growth1"),
        "end2": expr(
            f"int((gap2 + 1) * known_size div {num_segments}) + growth1 + growth2"
        ),
    }
    unedited_parts = [
        expr("left(text, start1)"),
        expr("substr(text, end1 + 1, greatest(start2 - end1, 0))"),
        expr("substr(text, end2 + 1)"),
    ]
    return (
        texts.withColumns(gap_bounds)
        .where("if(gap1 = gap2, start1 <= end2, start1 <= end1 AND start2 <= end2)")
        .withColumn("block", xxhash64("known_size", "gap1", "gap2", *unedited_parts))
        .drop(*gap_bounds)
    )


def _join_on_blocking_key(probes: DataFrame, known: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it would broadcast far too much.
    known = known.selectExpr("block", "text AS known").hint("merge")
    return (
        probes.selectExpr("block", "text AS probe").join(known, "block").drop("block")
    )
