import pytest
from tokenizers import Tokenizer

from starhouse.llm import corpus
from starhouse.llm.tasks import prepare_session
from starhouse.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session", autouse=True)
def shipped_library(spark):
    prepare_session(spark)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return resolve_tokenizer_path(corpus.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def token_ids(tokenizer_file):
    """Return a function that encodes a full text into reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
