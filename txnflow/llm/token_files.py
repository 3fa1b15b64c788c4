"""Corpora as binary files of token ids that readers open at single documents.

A file holds one Zstandard frame per document (its ids as little-endian unsigned 32-bit
integers), then a frame with the documents' ids, then a skippable frame with the seek
table: compressed size, full size and checksum (low 32 bits of XXH64) of every frame.  The
layout is that of Zstandard's seekable format, so its tools read the files too.

Each task writes one file under a name of its own and reports it in a manifest table; only
files in the manifest count, so a task that is run again after a lost executor leaves an
unused file and no doubled or missing document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from txnflow.llm.tables import file_system, texts_of
from txnflow.llm.tokens import encoder
from txnflow.session import new_work_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
TABLE_ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4"), ("checksum", "<u4")])
#: A null document id, in the frame that lists the ids.
NULL_ID = -(2**63)

MANIFEST = "file string, part int, n_docs bigint, n_tokens bigint"
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to an open file and closes it with the seek table."""

    def __init__(self, out, level: int = 1):
        import zstandard

        self.out, self.frames = out, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), checksum(data)))

    def finish(self) -> None:
        table = np.array(self.frames, TABLE_ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Reads chosen frames of a seekable file, each checked against its size and checksum."""

    def __init__(self, source):
        import zstandard

        self.source, self.decompressor = source, zstandard.ZstdDecompressor()
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file doesn't end with a seek table")
        source.seek(size - 9 - count * TABLE_ENTRY.itemsize)
        self.table = np.frombuffer(source.read(count * TABLE_ENTRY.itemsize), TABLE_ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])

    def frames(self, numbers: Iterable[int], read_ahead: int = 1 << 20) -> Iterator[bytes]:
        held, at = b"", 0
        for i in numbers:
            begin, end = int(self.starts[i]), int(self.starts[i + 1])
            if not at <= begin <= end <= at + len(held):
                self.source.seek(begin)
                held, at = self.source.read(max(end - begin, min(read_ahead, int(self.starts[-1]) - begin))), begin
            data = self.decompressor.decompress(held[begin - at : end - at], max_output_size=int(self.table["full"][i]))
            if len(data) != self.table["full"][i] or checksum(data) != self.table["checksum"][i]:
                raise ValueError(f"frame {i} is damaged")
            yield data


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of every document in ascending order of ``doc_id``; returns the manifest.

    Columns besides ``doc_id`` and ``text`` are ignored.  A null or empty text has only the
    end id.  Null ids come first; rows that share an id are ordered by text.  An empty table
    gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, tokens = struct.pack("<I", end_id), encoder(tokenizer)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, inner = file_system(folder)
        files.create_dir(inner, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens.zst"
        doc_ids, n_tokens = [], 0
        with files.open_output_stream(f"{inner}/{name}", compression=None) as out:
            writer = FrameWriter(out)
            batch = first
            while batch is not None:
                for text in texts_of(batch):
                    ids = tokens.encode(text) + ending
                    writer.add(ids)
                    n_tokens += len(ids) // 4
                doc_ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(NULL_ID).to_numpy())
                batch = next(batches, None)
            doc_ids = np.concatenate(doc_ids)
            writer.add(doc_ids.astype("<i8").tobytes())
            writer.finish()
        yield pa.RecordBatch.from_pydict({
            "file": [name], "part": pa.array([part], pa.int32()), "n_docs": [len(doc_ids)], "n_tokens": [n_tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None,
                     with_ids: bool = False) -> DataFrame:
    """The documents of a folder written by :func:`write_token_files`, one row each.

    ``doc_ids`` limits the reading to those documents: only their frames are decompressed.
    ``with_ids`` adds the token ids as the binary column ``ids``.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = sorted(manifest.collect(), key=lambda f: f.part)  # one row per file
    befores = accumulate((f.n_tokens for f in files), initial=0)
    listed = spark.createDataFrame([(f.file, b) for f, b in zip(files, befores)], "file string, before bigint")
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_sys, inner = file_system(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with file_sys.open_input_file(f"{inner}/{row['file']}") as source:
                reader = FrameReader(source)
                last = len(reader.table) - 1
                ids = np.frombuffer(next(reader.frames([last])), "<i8")
                lengths = reader.table["full"][:last].astype(np.int64) // 4
                starts = row["before"] + np.cumsum(lengths) - lengths
                chosen = np.arange(last) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
                for at in range(0, len(chosen), 500):
                    some = chosen[at : at + 500]
                    data = list(reader.frames(some))
                    columns = {
                        "doc_id": pa.array(ids[some], mask=ids[some] == NULL_ID), "start": starts[some],
                        "n_tokens": lengths[some], "ids_crc32": pa.array(map(zlib.crc32, data), pa.int64())}
                    yield pa.RecordBatch.from_pydict(columns | ({"ids": data} if with_ids else {}))

    spread = listed.repartition(max(1, len(files)))
    return spread.mapInArrow(read, DOCUMENT + (", ids binary" if with_ids else ""))


def token_file_index(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    write_token_files(docs, tokenizer, folder)
    return read_token_files(spark, folder)
