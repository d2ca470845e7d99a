"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each task tokenizes its own documents and keeps a fixed number of sequences open. Each piece is added to the
best-fitting sequence; if none fits, the fullest is emitted to free a slot. Only the sequences still open at the end
are shuffled, to be repacked in the same way with those from other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
)

from starhouse.llm.encoding import ID, encoder_for
from starhouse.llm.tasks import ddl_to_arrow_schema, column, iter_text_slices, utf8
from starhouse.llm.vocabulary import broadcast_tokenizer
from starhouse.sources.scratch import save_iteration

PLACED = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
# Approximate number of upstream tasks whose open sequences are merged by one task.
MERGE_FAN_IN = 64
OUTPUT_ROWS = 1024
# A sequence id encodes the merge level, the task's partition id and a per-task counter.
TASK_BITS, COUNT_BITS = 26, 32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID.itemsize : stop * ID.itemsize]
        return Piece(
            self.doc_id,
            self.start + start,
            len(ids) // ID.itemsize,
            self.doc_tokens,
            ids,
        )


class Window(NamedTuple):
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: tuple[Piece, ...] = ()

    def plus(self, piece: Piece) -> "Window":
        return Window(self.room - piece.length, (*self.pieces, piece))


class Packer(NamedTuple):
    length: int
    open_windows: int
    max_padding: int

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[Window, bool]]:
        """Pack documents by best fit. Yield each window once, with a flag for whether it was still open at the end."""
        windows, capacity_key = [], attrgetter("room")
        for document in documents:
            for start in range(0, document.length, self.length):
                piece = document.part(start, start + self.length)
                while (
                    len(windows) == self.open_windows
                    and windows[-1].room < piece.length < self.length
                ):
                    fullest = windows.pop(0)
                    if fullest.room > self.max_padding:
                        head = piece.part(0, fullest.room)
                        piece = piece.part(fullest.room, piece.length)
                        fullest = fullest.plus(head)
                    yield fullest, False
                best_fit_idx = bisect_left(windows, piece.length, key=capacity_key)
                window = (
                    windows.pop(best_fit_idx)
                    if best_fit_idx < len(windows)
                    else Window(self.length)
                ).plus(piece)
                if window.room:
                    insort(windows, window, key=capacity_key)
                else:
                    yield window, False
        for window in windows:
            yield window, window.room > self.max_padding

    def finish(self, pieces: Iterable[Piece]) -> Iterator[tuple[Window, bool]]:
        """Run the final pass, repacking what remains open with a single window so that at most one is underfilled."""
        remaining_pieces = []
        for window, is_open in self.pack(pieces):
            if is_open:
                remaining_pieces += window.pieces
            else:
                yield window, False
        for window, _ in self._replace(open_windows=1).pack(remaining_pieces):
            yield window, False


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0 within a sequence).

    A document is split if it is longer than a sequence, or to fill a sequence that would otherwise need more than
    ``max_padding`` padding tokens. At most one sequence in the result therefore exceeds that limit. Which pieces
    share a sequence depends on the input partitioning; the result is materialized, so it is the same on every read.

    A null or empty text produces only ``end_id``, and no text is truncated. Each row is a separate document, even if
    its integer id is null or duplicated. Ties between equally full windows go to the least recently updated. Other
    columns are ignored, and an empty table produces no rows.
    """
    if min(length, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding must not be negative"
        )
    packer = Packer(length, open_windows, max_padding)
    schema = ddl_to_arrow_schema(PLACED)
    read = partial(
        _tokenize_documents,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
    )
    pending_df = docs.select(
        column(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("text")
    )
    pack, result_df = packer.pack, None
    for level in count():
        packed_df, metrics = save_iteration(
            pending_df.mapInArrow(partial(_place, read, pack, level, schema), PLACED),
            leftovers=count_if(col("open") & (col("offset") == 0)),
        )
        closed_df = packed_df.where("NOT open").drop("open")
        result_df = closed_df if result_df is None else result_df.union(closed_df)
        if not metrics["leftovers"]:
            return result_df
        num_tasks = -(-metrics["leftovers"] // (open_windows * MERGE_FAN_IN))
        open_df = packed_df.where("open").repartition(num_tasks, "sequence_id")
        pending_df = open_df.sortWithinPartitions(
            desc("length"), "sequence_id", "offset"
        ).select(*Piece._fields)
        read = _iter_pieces
        pack = packer.pack if num_tasks > 1 else packer.finish


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per sequence with its ``input_ids``, unpadded ``n_tokens``, piece offsets and document ids.

    Sequences are padded to ``length`` unless their unpadded length is a power of two.
    """

    def pad_sequences(buffers: pa.Array) -> pa.Array:
        sequences = [
            np.frombuffer(buffer, ID).astype(np.int32) for buffer in buffers.to_pylist()
        ]
        pad_widths = [
            0 if len(ids).bit_count() == 1 else length - len(ids) for ids in sequences
        ]
        padded = [
            np.pad(ids, (0, pad_width), constant_values=pad_id)
            for ids, pad_width in zip(sequences, pad_widths)
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences_df.select(
        "sequence_id",
        arrow_udf(pad_sequences, "array<int>")(token_bytes).alias("input_ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def _tokenize_documents(
    definition: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    eos_bytes = np.array([end_id], ID).tobytes()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            encoded = encoder_for(definition.value).encode(
                batch["text"][row_slice].to_pylist()
            )
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                num_tokens = len(ids) // ID.itemsize + 1
                yield Piece(doc_id, 0, num_tokens, num_tokens, ids + eos_bytes)


def _iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    return (Piece(**row) for batch in batches for row in batch.to_pylist())


def _place(
    read, pack, level: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one partition and assign its sequence ids."""

    def iter_rows() -> Iterator[tuple]:
        first_id = (level << TASK_BITS | TaskContext.get().partitionId()) << COUNT_BITS
        for sequence_id, (window, is_open) in enumerate(pack(read(batches)), first_id):
            offset = 0
            for piece in window.pieces:
                yield *piece, sequence_id, offset, is_open
                offset += piece.length

    rows = iter_rows()
    while batch_rows := list(islice(rows, OUTPUT_ROWS)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
