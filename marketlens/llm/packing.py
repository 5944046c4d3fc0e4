"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of ``capacity // k`` tokens belongs to class ``k``, and a sequence of that
class always takes exactly ``k`` pieces, so no search for a fitting bin is needed. Each task packs
the documents it reads on its own; nothing is shuffled and a lost task gives the same rows again.
Documents may be cut, so each one's rest after its full sequences is cut into the few class sizes
that waste least.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.byte_bpe import TokenIds, shared

# A further cut of a document is worth this many tokens of padding.
CUT_COST = 3.0


@lru_cache(maxsize=4)
def best_cuts(capacity: int) -> np.ndarray:
    """For every rest length, the class size to cut off first (a class size at least as long ends it)."""
    sizes = np.unique(capacity // np.arange(1, capacity + 1))
    slack = (capacity - (capacity // sizes) * sizes) / (capacity // sizes)  # padding per piece of a full sequence
    cost, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for rest in range(1, capacity + 1):
        fits = sizes <= rest
        cut = np.where(fits, slack + CUT_COST + cost[np.where(fits, rest - sizes, 0)], slack + sizes - rest)
        cut[sizes == rest] -= CUT_COST
        at = int(cut.argmin())
        cost[rest], first[rest] = cut[at], sizes[at]
    return first


class Packer:
    """Fills the sequences of one task; holds only the open sequence of each class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.cuts, self.open = best_cuts(capacity), {}

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        """Rows of the sequences that this document completes."""
        start, total = 0, len(ids)
        while start < total:
            size = self.capacity if total - start >= self.capacity else int(self.cuts[total - start])
            length = min(size, total - start)
            waiting = self.open.setdefault(size, [])
            waiting.append((doc, start, ids[start:start + length].copy(), total))
            if len(waiting) == self.capacity // size:
                yield from self.sequence(self.open.pop(size))
            start += length

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), zlib.crc32(ids), total, self.next_sequence, offset
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> Iterator[tuple]:
        """Packs what waits in sequences that never filled: end to end, cut where a sequence is full.

        The last of these sequences is short. It is cut into powers of two, which need no padding.
        """
        waiting = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        left = sum(len(piece[2]) for piece in waiting)
        room, current = 0, []
        for doc, start, ids, total in waiting:
            while len(ids):
                if not room:
                    yield from self.sequence(current) if current else ()
                    room, current = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1), []
                taken = ids[:room]
                current.append((doc, start, taken, total))
                ids, start = ids[len(taken):], start + len(taken)
                room, left = room - len(taken), left - len(taken)
        yield from self.sequence(current) if current else ()
        self.open = {}


def pack_documents(df: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: which ids of which document stand where in which sequence.

    ``start`` counts the document's ids before the piece, ``length`` its own; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit values; ``doc_tokens`` is the length of the
    whole document with the closing ``end_id``; ``offset`` is the place in the sequence. Pieces of
    a sequence follow one another without gaps.

    Null and empty texts hold only ``end_id``. Repeated rows are packed once for each row. An empty
    table gives no rows. Columns other than the two named are not read.
    """
    longs = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType),
                           *[T.StructField(c, T.LongType()) for c in longs]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(TokenIds, tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        end, id_type = np.array([end_id], np.uint32), None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type),
                                               *[pa.array(c, pa.int64()) for c in columns[1:]]], names=schema.names)

        for batch in batches:
            id_type, rows = batch.column(0).type, []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += packer.add(doc, np.concatenate([encoder.encode(text.as_py()), end]))
            if rows:
                yield out(rows)
        if rest := list(packer.finish()):
            yield out(rest)

    return df.select(id_col, text_col).mapInArrow(pack, schema)
