"""Detect licence notices anywhere in a text with MinHash LSH, using only DataFrame functions.

A full document has low similarity to the short notice it contains, so MinHash compares sliding *windows* of the text
with similarly sized *pieces* of the templates. Windows overlap enough that a piece is fully contained in one of
them, which gives a lower bound on their similarity; the number of bands is derived from that bound and the target
recall. Each collision yields a candidate template and position, which is verified by an exact shingle count.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.license_templates import TEMPLATES
from starhouse.llm.tasks import column

# The shortest notice, "all rights reserved", has three words.
SHINGLE_WORDS = 3
# Piece sizes in shingles. Each template is split using the largest size that fits it.
PIECE_SHINGLES = (1, 3, 12)
# Padding on each side of a candidate span, as a fraction of the template length, to allow for insertions.
SLACK = 0.25
# The templates' band keys are broadcast. At this limit they take a few tens of megabytes.
MAX_TEMPLATE_CHARS = 2_000_000


class LSHParams(NamedTuple):
    """LSH settings: windows of ``window`` shingles every ``stride``, hashed to ``bands`` keys of ``rows`` MinHashes.

    ``similarity`` is the minimum Jaccard similarity between a matching ``piece`` and the window that contains it.
    """

    piece: int
    window: int
    stride: int
    similarity: float
    rows: int
    bands: int

    @property
    def collision_probability(self) -> float:
        return 1 - (1 - self.similarity**self.rows) ** self.bands


def choose_lsh_params(
    piece_size: int, min_containment: float, recall: float, rows: int = 2
) -> LSHParams:
    """Choose the fewest bands for which a piece matching at ``min_containment`` collides with the target ``recall``."""
    stride = (piece_size + 1) // 2
    window = piece_size + stride - 1
    min_overlap = math.ceil(min_containment * piece_size - 1e-9)
    similarity = min_overlap / (window + piece_size - min_overlap)
    bands = (
        1
        if similarity == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
    )
    return LSHParams(piece_size, window, stride, similarity, rows, bands)


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and detected licence: ``doc_id``, ``license``, ``containment`` and ``first_word``.

    Words are lower-cased runs of letters and digits. ``containment`` is the fraction of a template's distinct
    three-word shingles found in one span of the text, and ``first_word`` is the zero-based position of the first of
    them. A notice that reaches ``min_containment``, verbatim or with substituted words, is found with probability at
    least ``recall``; matches below the threshold are never reported. If templates of several licences overlap, such
    as two versions of one licence, only the best match is kept. Ties are all reported, each at its first position.

    Null and empty texts produce no matches, and long texts are not truncated. Rows that share an id, including null,
    are treated as one document. Other columns are ignored, and empty input returns no rows. The texts are read once,
    and only the candidate spans are shuffled.
    """
    if not (0 < min_containment <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_containment must be above 0 and at most 1, and recall between 0 and 1"
        )
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        _split_words(column(text_column)).alias("words"),
    )
    lsh_params = [
        choose_lsh_params(piece_size, min_containment, recall)
        for piece_size in PIECE_SHINGLES
    ]
    candidates = _find_candidates(texts, catalogue, lsh_params).join(
        broadcast(catalogue), "template"
    )

    compared = candidates.withColumn("present", _build_shingles(col("stretch")))
    compared = compared.withColumn("shared", array_intersect("present", "shingles"))
    first_word = col("stretch_start") + array_position("present", get("shared", 0)) - 1
    match = struct(
        (F.size("shared") / F.size(array_distinct("shingles"))).alias("containment"),
        (-first_word).alias("earliness"),
        F.size("shingles").alias("length"),
    )
    best = compared.groupBy("doc_id", "license", "template").agg(
        F.max(match).alias("match")
    )
    verified = best.select("doc_id", "license", "match.*").where(
        col("containment") >= min_containment
    )
    return _suppress_overlapping_matches(verified)


def _split_words(text: Column) -> Column:
    return regexp_extract_all(lower(text.cast("string")), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - SHINGLE_WORDS + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, SHINGLE_WORDS), " ")
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build one row per ``template`` with its ``license``, words, shingles and piece size."""
    entries = [
        (name, notice) for name, notices in templates.items() for notice in notices
    ]
    if not 0 < sum(len(notice) for _, notice in entries) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_CHARS} characters; scan for more in turns"
        )
    for _, notice in entries:
        if len(re.findall(r"[^\W_]+", notice)) < SHINGLE_WORDS:
            raise ValueError(f"a template needs {SHINGLE_WORDS} words: {notice}")
    entries_array = array(*[array(lit(name), lit(notice)) for name, notice in entries])
    df = spark.range(1, numPartitions=1).select(
        posexplode(entries_array).alias("template", "entry")
    )
    df = df.select(
        "template",
        col("entry")[0].alias("license"),
        _split_words(col("entry")[1]).alias("words"),
    )
    df = df.withColumn("shingles", _build_shingles(col("words")))
    valid_sizes = F.filter(
        lit(list(PIECE_SHINGLES)), lambda size: size <= F.size("shingles")
    )
    return df.withColumn("piece", array_max(valid_sizes))


def _select_by_piece_size(
    lsh_params: list[LSHParams], get_value: Callable[[LSHParams], object]
) -> Column:
    """Build a CASE expression that selects the value for each row's ``piece`` size. Only that branch is evaluated."""
    case_expr = lit(get_value(lsh_params[-1]))
    for params in lsh_params[:-1]:
        case_expr = when(
            col("piece") == params.piece, lit(get_value(params))
        ).otherwise(case_expr)
    return case_expr


def _build_band_seeds(bands: LSHParams) -> Column:
    """Build one struct of hash seeds per band. Seeds are distinct across all rows, bands and piece sizes."""

    def build_seed_fields(band: int) -> str:
        return ", ".join(
            f"hash({bands.piece}, {band}, {row}) AS seed_{row}"
            for row in range(bands.rows)
        )

    return array(
        *[expr(f"struct({build_seed_fields(band)})") for band in range(bands.bands)]
    )


def _with_band_keys(
    rows: DataFrame,
    starts: Column,
    get_width: Callable[[LSHParams], int],
    lsh_params: list[LSHParams],
) -> DataFrame:
    """Explode the rows by ``start`` and band, adding the LSH ``key`` of the ``width`` shingles beginning at ``start``.

    Shingles are stored as columns and bands as rows, rather than as arrays, so codegen produces a single tight loop.
    32-bit shingle hashes are sufficient: a hash collision only causes an extra candidate to be verified.
    """

    def hash_word(pos: int) -> Column:
        in_window = col("width") > pos - SHINGLE_WORDS + 1
        return when(in_window, F.hash(get("words", col("start") + pos))).otherwise(0)

    def hash_shingle(pos: int) -> Column:
        return reduce(
            Column.bitwiseXOR,
            [shiftleft(f"word_{pos + n}", n) for n in range(SHINGLE_WORDS)],
        )

    def build_band_key(bands: LSHParams) -> Column:
        shingles = [col(f"shingle_{pos}") for pos in range(get_width(bands))]
        permuted = [
            [F.hash(col(f"seed_{row}").bitwiseXOR(shingle)) for shingle in shingles]
            for row in range(bands.rows)
        ]
        return xxhash64(
            *[least(*hashes) if len(shingles) > 1 else hashes[0] for hashes in permuted]
        )

    max_width = max(map(get_width, lsh_params))
    windows = rows.withColumn(
        "width", _select_by_piece_size(lsh_params, get_width)
    ).withColumn("start", explode(starts))
    hashed = windows.withColumns(
        {f"word_{pos}": hash_word(pos) for pos in range(max_width + SHINGLE_WORDS - 1)}
    )
    hashed = hashed.withColumns(
        {f"shingle_{pos}": hash_shingle(pos) for pos in range(max_width)}
    )
    banded = hashed.select(
        "*", inline(_select_by_piece_size(lsh_params, _build_band_seeds))
    )
    return banded.select(
        *windows.columns, _select_by_piece_size(lsh_params, build_band_key).alias("key")
    )


def _find_candidates(
    texts: DataFrame, catalogue: DataFrame, lsh_params: list[LSHParams]
) -> DataFrame:
    """Return the distinct text spans in which a window shares a band key with a template piece."""
    last_start = F.size("words") - (SHINGLE_WORDS - 1) - col("piece")
    strided_starts = sequence(
        lit(0),
        greatest(last_start, lit(0)),
        _select_by_piece_size(lsh_params, attrgetter("stride")),
    )
    piece_starts = array_union(strided_starts, array(last_start))
    pieces = _with_band_keys(
        catalogue.select("template", "words", "piece"),
        piece_starts,
        attrgetter("piece"),
        lsh_params,
    )
    pieces = pieces.select(
        "key",
        "template",
        col("start").alias("piece_start"),
        F.size("words").alias("length"),
    )
    texts_by_piece_size = texts.withColumn(
        "piece", explode(lit([params.piece for params in lsh_params]))
    )
    collisions = _with_band_keys(
        texts_by_piece_size, strided_starts, attrgetter("window"), lsh_params
    ).join(broadcast(pieces), "key")

    # The shared shingles can be anywhere in the window and in the piece, so the notice's position is only approximate.
    slack = ceil(col("length") * SLACK).cast("int")
    start = greatest(
        col("start") - col("piece_start") - (col("piece") - 1) - slack, lit(0)
    )
    stop = (
        col("start") - col("piece_start") + (col("width") - 1) + col("length") + slack
    )
    span = F.slice("words", start + 1, stop - start)
    return collisions.select(
        "doc_id", "template", start.alias("stretch_start"), span.alias("stretch")
    ).distinct()


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-scoring one, then keep the best match per document and licence.

    Each document has at most one match per template, which bounds the size of the collected list.
    """
    match = struct("license", "containment", "earliness", "length")
    matches_by_doc = matches.groupBy("doc_id").agg(collect_list(match).alias("rivals"))

    def is_better_overlap(other: Column) -> Column:
        offset = other["earliness"] - col("earliness")
        return (
            (other["containment"] > col("containment"))
            & (offset < other["length"])
            & (-offset < col("length"))
        )

    retained = matches_by_doc.select("doc_id", "rivals", inline("rivals")).where(
        ~exists("rivals", is_better_overlap)
    )
    best = retained.groupBy("doc_id", "license").agg(
        F.max(struct("containment", "earliness")).alias("best")
    )
    return best.select(
        "doc_id",
        "license",
        "best.containment",
        (-col("best.earliness")).alias("first_word"),
    )
