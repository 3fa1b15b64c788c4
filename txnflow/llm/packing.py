"""Packing token sequences of many lengths into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txnflow.llm.tables import texts_of
from txnflow.llm.tokens import encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenBins:
    """Bins by remaining capacity, under a segment tree that finds the tightest fit.

    A leaf stands for one remaining capacity and a node says whether any bin is open below
    it, so a search climbs and descends once: logarithmic in the capacity.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any_open = bytearray(2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, bin_id: int, remaining: int) -> None:
        self.bins[remaining].append(bin_id)
        node = remaining + self.size
        while node and not self.any_open[node]:
            self.any_open[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, remaining) of the fullest bin that has ``length`` left."""
        tree, node = self.any_open, length + self.size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        remaining = node - self.size
        bin_id = self.bins[remaining].pop()
        if not self.bins[remaining]:
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return bin_id, remaining


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; ``lengths`` are 1 to ``capacity`` and in falling order."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, n_bins = OpenBins(capacity), 0
    for i, length in enumerate(lengths.tolist()):
        bin_id, remaining = opened.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bins[i], offsets[i] = bin_id, capacity - remaining
        if remaining > length:
            opened.add(bin_id, remaining - length)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Each document's token ids and end id, cut into pieces of ``capacity`` where longer.

    Columns besides ``doc_id`` and ``text`` are ignored; a null or empty text is one piece
    with the end id alone.  ``with_ids`` adds the ids as little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ending = encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = tokens.encode(text) + ending
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece), piece)[: 5 + with_ids])
            columns = zip(*rows) if rows else [[]] * (5 + with_ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity``: adds ``sequence_id`` and ``offset``.

    Pieces are dealt by hash to groups of many thousands and packed group by group, best fit
    decreasing; a group leaves few sequences partly filled, so the total stays near the least
    possible.  Within a group pieces are ordered by length, document and place, so that a task
    that is run again packs alike.  Repeated rows are separate pieces.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        bins, offsets = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))
        yield from table.to_batches()

    dealt = pieces.select("doc_id", "piece", "start", "length", "ids_crc32").repartition("doc_id", "piece")
    ordered = dealt.sortWithinPartitions(dealt.length.desc(), "doc_id", "piece", "ids_crc32")
    return ordered.mapInArrow(place, PIECES + ", sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    return pack(token_pieces(docs, tokenizer, capacity), capacity)
