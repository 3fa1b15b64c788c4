"""Web pages in Zstandard-compressed WARC files, written and read by Spark.

A file starts with a skippable frame that holds the compression dictionary, followed by one
frame per record, as WARC tools expect of ``.warc.zst`` files.  A page whose payload is that
of another one is stored as a revisit record, which names the other and has no payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.llm.tables import file_system
from txnflow.session import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored again instead of being revisited.
MIN_REVISIT_BYTES = 100
#: Pages from which the dictionary is trained, the characters taken of each, and its size.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 20_000, 65_536
BATCH_BYTES = 16 << 20

PAGE = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


class DamagedArchive(ValueError):
    """A record breaks the format, or its headers don't fit its content."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages, chosen by a hash of their id; empty if they are too few."""
    import zstandard

    chosen = pages.select("page_id").dropna().distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    rows = (pages.select("page_id", F.substring("html", 1, SAMPLE_CHARS).alias("html")).join(F.broadcast(chosen), "page_id")
            .dropna().dropDuplicates(["page_id"]).orderBy("page_id").collect())
    samples = [r.html.encode("utf-8", "replace") for r in rows if r.html]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def headers(fields: list[tuple[str, object]]) -> bytes:
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A").encode("utf-8", "replace")
    return b"".join(name.encode() + b": " + clean(value) + b"\r\n" for name, value in fields if value is not None)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: the response with its payload, or a revisit of the page ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\n" + headers([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    revisit = refers_to is not None
    block = http if revisit else http + payload
    return VERSION + b"\r\n" + headers([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ]) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page and return the list of files.

    Of pages with equal payloads of at least :data:`MIN_REVISIT_BYTES`, the one with the
    smallest id is the response; rows that repeat this page are responses, too.  Null html is
    an empty payload.  Rows without an id revisit others but are never revisited.  Columns
    besides ``page_id``, ``url`` and ``html`` are ignored.
    """
    import zstandard

    dictionary = train_dictionary(pages)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    firsts = (rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("times")).where("times > 1").drop("times"))
    rows = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.expr("case when page_id <=> first_id then null else first_id end")).drop("first_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, inner = file_system(folder)
        files.create_dir(inner, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        name, n_records = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        with files.open_output_stream(f"{inner}/{name}", compression=None) as out:
            if dictionary:
                packed = zstandard.ZstdCompressor().compress(dictionary)
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
            batch = first
            while batch is not None:
                columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))
                for page_id, url, html, digest, refers_to in zip(*columns):
                    out.write(compressor.compress(record(page_id, url, html.encode("utf-8", "replace"), digest, refers_to)))
                n_records += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n_records]})

    ordered = rows.select("page_id", "url", "html", "digest", "refers_to")
    ordered.mapInArrow(write, "file string, n_records bigint").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("file string, n_records bigint").parquet(f"{folder}/manifest")


def frames(source, read_bytes: int = 1 << 17) -> Iterator[bytes]:
    """The content of each data frame of an open file, after loading a leading dictionary."""
    import zstandard

    held = source.read(8)
    shared = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        data = source.read(struct.unpack("<I", held[4:])[0])
        if data[:4] == struct.pack("<I", ZSTD_MAGIC):
            data = zstandard.ZstdDecompressor().decompress(data)
        shared, held = zstandard.ZstdCompressionDict(data), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    while held := held or source.read(read_bytes):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not held:
                raise DamagedArchive("the file ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else source.read(read_bytes)
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Headers, HTTP head and payload of one record, with version, lengths and digest checked."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not version.startswith(b"WARC/1.") or not gap:
        raise DamagedArchive("the record doesn't begin with WARC headers")
    fields = dict(line.split(": ", 1) for line in lines.decode().split("\r\n") if ": " in line)
    if missing := {"WARC-Type", "WARC-Record-ID", "WARC-Payload-Digest", "Content-Length"} - fields.keys():
        raise DamagedArchive(f"the record lacks {', '.join(sorted(missing))}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise DamagedArchive(f"{fields['WARC-Record-ID']} has another length than its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest_of(fields):
        raise DamagedArchive(f"{fields['WARC-Record-ID']} has another digest than its header says")
    return fields, http, payload


def digest_of(fields: dict[str, str]) -> str:
    return fields["WARC-Payload-Digest"].removeprefix("sha256:")


def page_number(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in ``folder``; damaged ones raise :class:`DamagedArchive`.

    Size and digest are those of the full payload, for revisits too.  ``with_payload`` adds
    the stored ``payload``, which is null for revisits.
    """
    manifest = spark.read.schema("file string, n_records bigint").parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())][: 5 + with_payload])
        for listed in (row for b in batches for row in b.to_pylist()):
            rows, size, n_records = [], 0, 0
            with files.open_input_stream(f"{inner}/{listed['file']}", compression=None) as source:
                for data in frames(source):
                    fields, http, payload = parse(data)
                    kind, n_records = fields["WARC-Type"], n_records + 1
                    n_bytes = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    if kind == "response" and n_bytes != len(payload):
                        raise DamagedArchive(f"{fields['WARC-Record-ID']} has another payload length than its header says")
                    rows.append((page_number(fields["WARC-Record-ID"]), n_bytes, digest_of(fields), kind,
                                 page_number(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                    size += len(payload) * with_payload + 100
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
            if n_records != listed["n_records"]:
                raise DamagedArchive(f"{listed['file']} has {n_records} records instead of {listed['n_records']}")
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    listed = manifest.repartition(spark.sparkContext.defaultParallelism * 4)
    return listed.mapInArrow(read, PAGE + (", payload binary" if with_payload else ""))


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to archives and list their records as read back."""
    folder = folder or new_work_dir(pages.sparkSession, "page-archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
