import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.rows import documents, prose, with_clashing_columns
from txnflow.llm import packing, token_files
from txnflow.llm.tokens import TextEncoder, tokenizer_path
from txnflow.session import new_work_dir

TEXTS = [None, "", " ", prose(1, 6000), "<|endoftext|> it's  naïve\n\n  x", prose(2, 30), prose(2, 30), "漢字 ß İ \x1c\x85."]
IDS = [5, 3, 9, 1, 2, 8, 8, None]


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    pick = random.Random(4)
    encoder = TextEncoder(tokenizer_path(name), max_words=50)
    texts = ["".join(pick.choice(" \n\t'sab1.é\x1c\x85\xa0ßİ漢  ") for _ in range(30)) for _ in range(1500)]
    for text in [*texts, *(t or "" for t in TEXTS)]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


@pytest.mark.parametrize("max_words", [1, 2, 3, 4])
def test_words_with_signs_when_the_dictionary_is_full(max_words):
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), max_words=max_words)
    text = "one, two, three; four, five, six; seven, eight, one,"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = TextEncoder(path).tokenizer
    folder = new_work_dir(spark, "token-files")
    docs = with_clashing_columns(documents(spark, TEXTS, IDS), "start", "part")
    token_files.write_token_files(docs.repartition(3), path, folder)
    rows = token_files.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    order = sorted(range(len(IDS)), key=lambda i: (IDS[i] or 0, TEXTS[i] or ""))
    expected = [ids_of(tokenizer, TEXTS[i], 2) for i in order]
    assert [r.doc_id for r in rows] == [IDS[i] for i in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == list(accumulate(map(len, expected), initial=0))[:-1]
    assert all(r.n_tokens == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
    chosen = token_files.read_token_files(spark, folder, [8, 3, 77]).collect()
    assert sorted(r.doc_id for r in chosen) == [3, 8, 8]


def test_damaged_frame_is_noticed(tmp_path):
    from pyarrow import fs

    path = str(tmp_path / "x")
    with open(path, "wb") as out:
        writer = token_files.FrameWriter(out)
        writer.add(b"first" * 9)
        writer.add(b"second" * 9)
        writer.finish()
    data = bytearray(open(path, "rb").read())
    data[9] ^= 1
    open(path, "wb").write(data)
    reader = token_files.FrameReader(fs.LocalFileSystem().open_input_file(path))
    assert list(reader.frames([1])) == [b"second" * 9]
    with pytest.raises(Exception):
        list(reader.frames([0]))


def test_best_fit_takes_the_tightest_bin():
    pick = random.Random(6)
    lengths = np.array(sorted((pick.randint(1, 64) for _ in range(800)), reverse=True))
    bins, offsets = packing.best_fit_decreasing(lengths, 64)
    left: dict[int, int] = {}
    for length, bin_id, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        fitting = [r for r in left.values() if r >= length]
        assert 64 - offset == (min(fitting) if fitting else 64)
        left[bin_id] = 64 - offset - length


def test_packed_pieces_fill_sequences(spark):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = TextEncoder(path).tokenizer
    docs = with_clashing_columns(documents(spark, TEXTS + [prose(i, i) for i in range(200)], IDS + [*range(100, 300)]),
                                 "piece", "offset", "ids")
    pieces = packing.token_pieces(docs, path, 256, with_ids=True).collect()
    rows = packing.packed_documents(docs, path, 256).collect()
    assert len(rows) == len(pieces)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.ids))
        assert zlib.crc32(p.ids) == p.ids_crc32 and p.start == 256 * p.piece
    assert np.frombuffer(b"".join(x for _, x in sorted(by_doc[1])), "<u4").tolist() == ids_of(tokenizer, TEXTS[3], 0)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for members in by_sequence.values():
        ends = list(accumulate((n for _, n in sorted(members)), initial=0))
        assert [o for o, _ in sorted(members)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) / 256 + 12


def test_empty_tables(spark):
    docs, path = documents(spark, []), tokenizer_path("byte_bpe_50k.json")
    assert token_files.token_file_index(docs, path).count() == 0
    assert packing.packed_documents(docs, path).count() == 0
