"""Query functions that take ``(spark, data_dir)`` and apply one operator to a full table in a corpus directory.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds the DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from starhouse.llm import corpus, neighbours
from starhouse.llm.decontamination import find_contamination
from starhouse.llm.licenses import find_licenses
from starhouse.llm.main_text import extract_main_text
from starhouse.llm.packing import pack_documents
from starhouse.llm.quality import score_quality
from starhouse.llm.simhash import find_near_duplicate_groups
from starhouse.llm.substrings import remove_repeated_passages
from starhouse.llm.token_counts import count_tokens
from starhouse.llm.vocabulary import resolve_tokenizer_path

# Vectors whose id is a multiple of this value are used as nearest neighbour queries.
QUERY_SAMPLE_INTERVAL = 100


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and keep flag."""
    return score_quality(corpus.read(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "keep"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS wording FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows QUALIFY min(doc_id) OVER (PARTITION BY wording) < doc_id
), judged AS (
    SELECT doc_id, place, word, count(repeated) OVER behind > 0 AS gone
    FROM placed LEFT JOIN repeats USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of the remaining words."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_passages(docs, corpus.MIN_DUPLICATE_WORDS)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = corpus.read(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the short-context token limit."""
    counts_df = count_tokens(
        corpus.read(spark, data_dir, "documents"),
        resolve_tokenizer_path(corpus.TOKENIZER_FILE),
    )
    over_limit = col("n_tokens") > corpus.LONG_DOCUMENT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with recall measured against brute force."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    probes, recall = neighbours.calibrate_probes(index, queries, corpus.NUM_NEIGHBOURS)
    return neighbours.search(index, queries, corpus.NUM_NEIGHBOURS, probes).withColumn(
        "measured_recall", lit(recall)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(corpus.read(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = corpus.read(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(corpus.TOKENIZER_FILE),
        corpus.EOS_TOKEN_ID,
        corpus.SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, size, words[place + 1 : place + size] AS wording
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(greatest(len(words) - 9, 1))) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT id AS doc_id, place, words[place + 1 : place + size] AS wording
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place
          FROM texts, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM windows JOIN item_windows USING (wording))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap benchmark items, with a count and hash of the matched item ids."""
    docs, benchmark = (
        corpus.read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, corpus.BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return find_licenses(corpus.read(spark, data_dir, "documents"))
