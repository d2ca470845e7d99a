"""Utilities for loading byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library."""

import json
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20

# Byte-level BPE maps each byte to a visible character: printable Latin-1 to itself, the rest to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def encode_byte_level(text: str) -> str:
    """Encode the UTF-8 bytes of ``text`` in the byte-level BPE alphabet."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def decode_byte_level(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a local tokenizer file and broadcast its JSON, so executors do not need a copy of the file."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in tokenizer["added_tokens"]),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
