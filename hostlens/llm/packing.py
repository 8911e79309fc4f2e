"""Packing of token sequences: bounded-space best fit.

A fixed number of sequences stays open. Each piece goes to the open sequence that it
fills best, found in a bitset keyed by free space; when all are open and none fits,
the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved, slices
from hostlens.llm.encoding import word_encoder

SHARE_TOKENS, MOST_SHARES = 1 << 24, 1 << 14
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, then ``end_id``, cut after every ``limit`` ids only.

    A null or empty text has the end id alone. ``tokenizer`` is a file that every
    executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text", 2 << 20):
            ids, lengths = encoder.texts(batch.column("text"))
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            lengths = lengths + 1
            counts = -(-lengths // limit)
            doc = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * limit
            size = np.minimum(lengths[doc] - start, limit)
            at = ((np.cumsum(lengths) - lengths)[doc] + start) * 4
            raw = memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[a:a + 4 * n]) for a, n in zip(at.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(size), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, PIECES)


class OpenSequences:
    """At most ``most`` open sequences of ``limit`` tokens."""

    def __init__(self, limit: int, most: int):
        self.limit, self.most, self.count, self.next = limit, most, 0, 0
        self.free = 0  # bit s is set if an open sequence has s tokens of free space
        self.by_space: list[list[int]] = [[] for _ in range(limit + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of ``size`` tokens goes to, and its offset there."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, space = self.next, self.limit
            self.next += 1
        left = space - size
        if left:
            self.free |= 1 << left
            self.by_space[left].append(sequence)
            self.count += 1
        return sequence, self.limit - space


def pack_pieces(pieces: DataFrame, limit: int = 2048, open_sequences: int = 65536) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` (1 to ``limit``).

    Every task packs its share on its own, longest pieces first, so short ones fill
    the gaps that long ones leave. A share fills thousands of sequences, so that little
    is lost between shares. They and their order follow from the ids alone: a task
    that runs again gives the same sequences. Sequence ids are unique, not consecutive.
    """
    pieces = saved(pieces)
    out = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(limit, open_sequences)
        for batch in batches:
            placed = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            share = batch.column("_share").to_numpy().astype(np.int64)
            rest = batch.select([n for n in batch.schema.names if n != "_share"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array((share << 40) + placed[:, 0]), pa.array(placed[:, 1])],
                [*rest.schema.names, "sequence_id", "offset"])

    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    shares = min(-(-tokens // SHARE_TOKENS) or 1, MOST_SHARES)
    return (pieces.repartition(shares, "doc_id", "piece").withColumn("_share", F.spark_partition_id())
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(pack, out))


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 2048, open_sequences: int = 65536,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with the sequence and offset where they lie.

    Only documents of over ``limit`` ids are cut. Null and empty texts give one piece
    of one id, repeated rows are packed each, an empty table gives an empty one, and
    other columns are ignored.
    """
    return pack_pieces(token_pieces(docs, tokenizer, limit, id_col=id_col, text_col=text_col), limit, open_sequences)
