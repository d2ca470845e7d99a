"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle Hamming distance search.

Two fingerprints are within Hamming distance ``r`` if and only if some value is within ``r / 2`` of both (rounded up
for one and down for the other). Each distinct fingerprint is therefore exploded into all variants within half the
radius, and the rows are shuffled by variant. Fingerprints are deduplicated first, so the number of rows per variant
is bounded by the size of the Hamming ball, regardless of skew in the corpus.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from starhouse.llm.tasks import column, with_text_fields
from starhouse.operators.clusters import find_connected_components
from starhouse.operators.joins import (
    checkpoint_for_join,
    having_key,
    lacking_key,
    lookup,
)
from starhouse.session import get_shuffle_partitions
from starhouse.sources.scratch import checkpoint, unique_name

FINGERPRINT_BITS = 64
SEED = 42
# Row v contains the bits of byte value v, least significant first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
BYTE_HISTOGRAM_OFFSETS = np.arange(8, dtype=np.uint16) * 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and near-duplicate group (``component_id``) of each input row.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates; a tie gives 0. Fingerprints are connected if they differ in
    at most ``max_distance`` bits, and ``component_id`` is the smallest id in the connected component.

    A text shorter than a shingle is treated as a single shingle, and long texts are never truncated. Null and empty
    texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are matched
    too, but never supply the ``component_id``, so it is null for a group containing only such rows. Other columns
    are ignored, and empty input returns no rows.
    """
    members = _members(docs, shingle_words, max_distance, id_column, text_column)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified input row per group from ``find_near_duplicate_groups``.

    The row with the smallest id (nulls last) is kept. Ties are broken by smallest fingerprint, then arbitrarily.
    Input columns may have any names.
    """
    members = _members(docs, shingle_words, max_distance, id_column, text_column)
    min_sort_key = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    )
    representatives = (
        members.groupBy("component")
        .agg(min_sort_key.alias("best"))
        .select("best.doc_id", "best.fingerprint")
    )
    duplicate_ids = (
        members.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    dropped_ids = lacking_key(
        members.select("doc_id"), representatives, ["doc_id"], match_nulls=True
    )

    # Rows with a unique id can be filtered by id alone. Only rows that share an id need their fingerprints recomputed.
    excluded_ids = checkpoint_for_join(
        dropped_ids.union(duplicate_ids).distinct().toDF(id_column)
    )
    unique_id_docs = lacking_key(docs, excluded_ids, [id_column], match_nulls=True)
    if duplicate_ids.isEmpty():
        return unique_id_docs
    join_keys = [id_column, unique_name("fingerprint")]
    duplicate_id_docs = having_key(
        docs,
        checkpoint_for_join(duplicate_ids.toDF(id_column)),
        [id_column],
        match_nulls=True,
    )
    duplicate_id_docs = _with_fingerprint(
        duplicate_id_docs, text_column, shingle_words, join_keys[1]
    )
    deduplicated_docs = having_key(
        duplicate_id_docs, representatives.toDF(*join_keys), join_keys, match_nulls=True
    ).dropDuplicates(join_keys)
    return unique_id_docs.union(deduplicated_docs.drop(join_keys[1]))


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified ``high > low`` edges that connect all ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints that share a variant are each paired with a hub: one close enough to the variant to be within
    ``max_distance`` of all the others. This yields the same connected components as emitting every pair.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that a ball has over half a million values"
        )
    bit_combinations = (
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    masks_col = from_json(lit(str(masks.tolist())), "array<long>")
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    variants = distinct_fingerprints.withColumn("mask", explode(masks_col)).selectExpr(
        "fingerprint ^ mask AS variant", "mask"
    )

    hub_mask = F.min(when(bit_count("mask") <= max_distance // 2, col("mask")))
    return (
        variants.withColumn("hub_mask", hub_mask.over(Window.partitionBy("variant")))
        .where("mask != hub_mask")
        .selectExpr("variant ^ mask AS member", "variant ^ hub_mask AS hub")
        .selectExpr("greatest(member, hub) AS high", "least(member, hub) AS low")
        .distinct()
        .where(expr("bit_count(high ^ low)") <= max_distance)
    )


def _members(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component`` (the smallest fingerprint in its component)."""
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    fingerprints = checkpoint(
        _with_fingerprint(texts, "text", shingle_words, "fingerprint").drop("text")
    )
    components = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).withColumnRenamed("high", "fingerprint")
    joined = lookup(fingerprints, components, ["fingerprint"])
    return checkpoint(
        joined.select(
            "doc_id", "fingerprint", coalesce("low", "fingerprint").alias("component")
        )
    )


def _with_fingerprint(
    rows: DataFrame, text: str, shingle_words: int, output_column: str
) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> dict:
        return {
            output_column: np.concatenate(
                list(map(partial(_compute_fingerprint, shingle_words), texts))
            ).view("<i8")
        }

    return with_text_fields(rows, text, fingerprint_batch, f"{output_column} long")


def _compute_fingerprint(shingle_words: int, text: bytes) -> np.ndarray:
    """Return a text's SimHash as eight little-endian bytes. Set bits are counted with a histogram per byte position."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    histogram = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + BYTE_HISTOGRAM_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    return np.packbits(
        2 * (histogram.reshape(8, 256) @ BYTE_BITS) > len(hashes), bitorder="little"
    )
