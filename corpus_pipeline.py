"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Every stage except the last preserves the input columns.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from starhouse.llm import corpus, runs
from starhouse.llm.decontamination import find_contamination
from starhouse.llm.packing import assemble_sequences, pack_documents
from starhouse.llm.quality import score_quality
from starhouse.llm.simhash import drop_near_duplicates
from starhouse.llm.substrings import remove_repeated_passages
from starhouse.llm.tasks import prepare_session
from starhouse.llm.vocabulary import resolve_tokenizer_path
from starhouse.session import build_session
from starhouse.sources.scratch import IterationStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    Duplicate rows are either all kept or all dropped.
    """
    return _restore_column_names(
        score_quality(_alias_passthrough_columns(spark, docs)).where("keep"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return _restore_column_names(
        drop_near_duplicates(
            _alias_passthrough_columns(spark, docs),
            corpus.SHINGLE_WORDS,
            corpus.MAX_BIT_DISTANCE,
        ),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with a null text or ID, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        _alias_passthrough_columns(spark, docs), corpus.MIN_DUPLICATE_WORDS
    )
    is_unchanged = col("n_removed") == 0
    new_values = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updates = {
        name: when(is_unchanged, col(name)).otherwise(new_values[name])
        for name in new_values
        if name in docs.columns
    }
    return _restore_column_names(
        deduped_df.where(
            is_unchanged | (col("n_removed") < col("n_words"))
        ).withColumns(updates),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. All other rows, including null texts, are unchanged."""
    benchmark_df = corpus.read(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _alias_passthrough_columns(spark, docs), benchmark_df, corpus.BENCHMARK_WINDOW
    )
    return _restore_column_names(flagged_df.where("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequence chunks. Null or empty text yields only the EOS token."""
    tokenizer_path = resolve_tokenizer_path(corpus.TOKENIZER_FILE)
    chunks_df = pack_documents(
        _alias_passthrough_columns(spark, docs),
        tokenizer_path,
        corpus.EOS_TOKEN_ID,
        corpus.SEQUENCE_TOKENS,
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet to avoid recomputation.

    At most two intermediate copies of the corpus exist in the shared directory at a time. Returns no rows if the
    corpus is empty or a stage drops every document.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    store = IterationStore()
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def write_training_sequences(
    spark: SparkSession, corpus_dir: str, out_dir: str, pad_id: int = 0
) -> dict[str, DataFrame]:
    """Write each stage's output under ``out_dir`` and the padded training sequences to ``<out_dir>/sequences``.

    Rerunning resumes an interrupted run. Returns the input documents and all stage outputs, keyed by name.
    """

    def assemble(
        spark: SparkSession, chunks_df: DataFrame, corpus_dir: str
    ) -> DataFrame:
        return assemble_sequences(chunks_df, pad_id, corpus.SEQUENCE_TOKENS)

    return runs.run_stages(
        spark, [*STAGES, ("sequences", assemble)], corpus_dir, out_dir, pad_id=pad_id
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline in a new Spark session and show the output size of each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="a new folder, or that of a run which is to be finished",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the token id that fills up short sequences",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    try:
        results = write_training_sequences(
            build_session(), args.corpus, args.out, args.pad_id
        )
    except FileExistsError as error:
        parser.error(str(error))
    runs.summarize_stage_sizes(results).show(truncate=False)


def _alias_passthrough_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so they cannot collide with an operator's output columns."""
    prepare_session(spark)
    return docs.toDF(*_get_safe_column_names(docs))


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_get_safe_column_names(docs)).toDF(*docs.columns)


def _get_safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text", "n_chars") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]


if __name__ == "__main__":
    main()
