"""Table reader and preprocessing settings for a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.tasks import prepare_session

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
LONG_DOCUMENT_TOKENS = 1024
MIN_DUPLICATE_WORDS = 13
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
NUM_NEIGHBOURS = 10


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, first preparing the session so executors can run the corpus operators."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
