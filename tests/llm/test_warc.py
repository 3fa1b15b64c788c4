import hashlib
import io
import struct

import pytest
import zstandard

from txnflow.llm import warc
from txnflow.session import new_work_dir

SCHEMA = "page_id bigint, url string, html string, payload string, digest string"


def test_pages_come_back_from_archives(spark):
    page = lambda i: f"<html><head><title>Page {i}</title></head><body>{'word ' * (i % 50)}{i}</body></html>" + " " * 60
    htmls = {i: page(i) for i in range(300)} | {400: page(7), 3_000: page(7), 401: "short", 402: "short", 403: None,
                                                404: "", 405: "é" * 50, 406: "é" * 50, 407: "x" * 300_000, -1: page(9)}
    rows = [(i, f"http://site/{i}\r\nX: y", h, "p", "d") for i, h in htmls.items()]
    rows += [rows[7], (None, None, page(7), None, None), (None, None, "alone" * 40, None, None)]
    folder = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), folder)
    got = warc.read_archives(spark, folder, with_payload=True).collect()
    firsts: dict[bytes, int] = {}
    for i, _, h, *_ in rows:
        data = (h or "").encode()
        if i is not None and len(data) >= 100:
            firsts[data] = min(i, firsts.get(data, i))
    expected = []
    for i, _, h, *_ in rows:
        data = (h or "").encode()
        first = firsts.get(data, i)
        revisit = first != i
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         first if revisit else None, None if revisit else data))
    plain = lambda r: (*r[:5], None if r[5] is None else bytes(r[5]))
    assert sorted(map(plain, got), key=repr) == sorted(expected, key=repr)
    name = spark.read.parquet(f"{folder}/manifest").first().file
    head = open(f"{folder}/{name}", "rb").read(4)
    assert struct.unpack("<I", head)[0] == warc.DICTIONARY_MAGIC


def test_damage_is_noticed():
    good = warc.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None)
    assert warc.parse(good)[2] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good + b"x",
                good.replace(b"WARC-Type", b"WARC-Kind"), b""):
        with pytest.raises(warc.DamagedArchive):
            warc.parse(bad)
    packed = zstandard.ZstdCompressor().compress(good)
    assert list(warc.frames(io.BytesIO(packed * 3), read_bytes=7)) == [good] * 3
    with pytest.raises(warc.DamagedArchive):
        list(warc.frames(io.BytesIO(packed * 2 + packed[:-5])))


def test_empty_table(spark):
    assert warc.archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0
