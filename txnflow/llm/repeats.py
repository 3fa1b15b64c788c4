"""Removing text that repeats an earlier passage of 100 bytes or more, anywhere in the corpus.

Every 100-byte window has an anchor: the least hash of the 32-byte strings in it.  Equal
windows have equal anchors, so only passages that share an anchor need comparing.  They are
sorted by building their collection's Burrows-Wheeler transform column by column: each round
puts one more symbol of every passage before its suffixes and updates the common prefixes of
neighbours.  Windows next to each other with 100 common bytes are equal.  Where passages hold
their anchor once, equal windows have it at the same place; such passages are laid side by
side at their anchor, and a round then sorts one suffix of each instead of all so far.

The corpus is first written in document order as block files in the shared work folder.
Later steps pass on block names and read the text in sequence, so it is shuffled only once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from txnflow.llm.tables import file_system, stored, texts_of
from txnflow.session import new_work_dir

WINDOW = 100
GRAM = 32
#: Strings of that length in a window.
WINDOW_GRAMS = WINDOW - GRAM + 1
BLOCK_BYTES = 8 << 20
#: A place is a block number and, in this many bits, a byte within the block.  Blocks with a
#: longer text take as many numbers as it needs.  A task may write a million blocks.
PLACE_BITS, TASK_BITS = 23, 20
#: Text whose anchors are compared in one task.
BIN_BYTES = 64 << 20
#: Passages sorted together; those of one anchor always are.
SORT_PASSAGES = 8_000
#: Texts hashed together, so that short ones don't cost a call each and the hashes stay in cache.
HASH_BYTES = 32 << 10
#: A byte that UTF-8 never has, between passages.
STOP = b"\xff"


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``pick``) of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of each :data:`GRAM`-byte string of a text."""
    grams, base, size = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15), 1
    while size < GRAM:
        grams = grams[:-size] * base + grams[size:]
        base, size = np.uint64(int(base) ** 2 % 2**64), 2 * size
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams ^ grams >> np.uint64(32)


def passages(data: np.ndarray, with_recurring: bool = False, with_places: bool = False,
             ends: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Anchor, first window and number of windows of each run of up to 100 windows with one anchor.

    ``with_recurring`` adds which of them hold their anchor twice; only those can repeat a
    window of their own.  ``with_places`` adds where in the passage its first anchor stands.
    ``data`` may be several texts in a row that end at ``ends``; no window crosses an end.
    """
    n_columns = 3 + with_recurring + with_places
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none[:n_columns]
    grams = gram_hashes(data)
    found = sliding(np.minimum, grams, WINDOW_GRAMS)
    whole = np.ones(len(found) + 1, bool)
    whole[-1] = False
    if ends is not None and len(ends) > 1:
        crossing = np.zeros(len(data) + 1, np.int32)
        np.add.at(crossing, np.maximum(ends[:-1] - WINDOW + 1, 0), 1)
        np.add.at(crossing, ends[:-1], -1)
        whole[:-1] = np.cumsum(crossing)[: len(found)] == 0
        found[~whole[:-1]] = 0
    heads = np.r_[True, (found[1:] != found[:-1]) | (whole[1:-1] != whole[:-2])]
    edges = np.append(np.flatnonzero(heads), len(found))
    inside = whole[edges[:-1]]
    starts, sizes = edges[:-1][inside], np.diff(edges)[inside]
    if not len(starts):
        return none[:n_columns]
    runs = np.arange(len(starts))
    if sizes.max() > WINDOW:
        parts = -(-sizes // WINDOW)
        runs = np.repeat(runs, parts)
        skipped = WINDOW * (np.arange(len(runs)) - np.repeat(np.cumsum(parts) - parts, parts))
        starts, sizes = starts[runs] + skipped, np.minimum(sizes[runs] - skipped, WINDOW)
    plain = found[starts].view(np.int64), starts, sizes
    return (*plain, *anchor_places(grams, found, starts, sizes))[:n_columns] if n_columns > 3 else plain


def anchor_places(grams: np.ndarray, found: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages hold their anchor twice, and where in each its first anchor stands.

    Between two places of a passage's anchor no other string is the least of any window, so
    the two are neighbours among the strings that are.
    """
    edge = np.zeros(WINDOW_GRAMS - 1, np.uint64)
    least = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, found, edge]), WINDOW_GRAMS) == grams)
    anchors = found[starts]
    at = np.searchsorted(least, starts)
    while len(wrong := np.flatnonzero(grams[least[at]] != anchors)):
        at[wrong] += 1
    following = np.append(least, len(grams))[at + 1]
    again = np.append(grams, np.uint64(0))[following] == anchors
    return again & (following < starts + sizes + WINDOW_GRAMS - 1), least[at] - starts


def aligned_first_windows(texts: list[bytes], starts: np.ndarray, places: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """As :func:`first_windows`, for passages in order of their anchors that hold them once, at ``places``.

    A round puts one more column before the suffixes that begin right of it.  Equal windows
    begin in one column, so each round keeps one suffix per passage: ``order`` lists them
    anchor by anchor, ``common`` has how many bytes each shares with the one above.
    """
    left, n = WINDOW_GRAMS - 1, len(texts)
    padded = b"".join([(STOP * (left - p) + t).ljust(left + WINDOW, STOP) for t, p in zip(texts, places.tolist())])
    columns = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(n, left + WINDOW).T)
    n_windows = np.array([len(t) for t in texts]) - WINDOW + 1
    anchored, begin = starts + places, np.cumsum(n_windows) - n_windows + places
    family = np.cumsum(np.r_[False, anchors[1:] != anchors[:-1]]).astype(np.int32) << 8
    out = np.empty(n_windows.sum(), np.int64)
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    common[1:n][family[1:] == family[:-1]] = WINDOW
    for column in range(left + WINDOW - 1, -1, -1):
        before = family + columns[column][order]  # families keep their rows
        rows = np.argsort(before, kind="stable")
        before, order = before[rows], order[rows]
        shared = common[rows]
        moved = np.flatnonzero(rows[1:] != rows[:-1] + 1) + 1
        moved = moved[before[moved] == before[moved - 1]]
        if len(moved):
            spans = np.column_stack([rows[moved - 1] + 1, rows[moved] + 1]).ravel()
            shared[moved] = np.minimum.reduceat(common, spans)[::2]
        shared = np.minimum(shared, WINDOW - 1) + np.uint8(1)
        shared[0] = 0
        shared[1:][before[1:] != before[:-1]] = 0
        common[:n] = shared
        if column <= left:
            heads = shared < WINDOW
            earliest = np.minimum.reduceat(anchored[order], np.flatnonzero(heads))[np.cumsum(heads) - 1]
            back = left - column
            offset = places[order] - back
            full = (offset >= 0) & (offset < n_windows[order])
            out[begin[order[full]] - back] = earliest[full] - back
    return out


def first_windows(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """Earliest start of an equal window, for every window of distinct passages that begin at ``starts``.

    The windows are listed passage by passage.  A row stands for a suffix: ``at`` is where it
    begins in the joined passages, ``common`` how many bytes it shares with the row above (up
    to 100).  Empty suffixes come first, then suffixes by their first symbol and, for each
    symbol, in the order of what follows it.
    """
    sizes, n = np.array([len(t) for t in texts]), len(texts)
    symbols = np.frombuffer(STOP + STOP.join(texts) + STOP, np.uint8)
    ends = np.cumsum(sizes + 1)
    at, new, common = ends.astype(np.int32), np.ones(n, bool), np.zeros(n, np.uint8)
    for _ in range(int(sizes.max())):
        # The transform: each row's preceding symbol, in front of which a passage stops.
        before = symbols[at - 1]
        rows = np.argsort(before, kind="stable")
        rows = rows[: len(rows) - np.count_nonzero(before == STOP[0])]
        new = new[rows]
        shared = np.zeros(n + len(rows), np.uint8)
        shared[n + np.flatnonzero(~new)] = common[n:]
        # Only new suffixes and those right below one have another neighbour than before.
        fresh = np.flatnonzero(new)
        changed = np.concatenate([fresh, fresh + 1])
        changed = changed[(changed > 0) & (changed < len(rows))]
        above, own = rows[changed - 1], rows[changed]
        alike = before[above] == before[own]
        shared[n + changed] = 0
        shared[n] = 0
        above, own, changed = above[alike], own[alike], changed[alike]
        order = np.argsort(above)
        if len(order):
            spans = np.column_stack([above[order] + 1, own[order] + 1]).ravel()
            least = np.minimum.reduceat(np.append(common, np.uint8(0)), spans)[::2]
            shared[n + changed[order]] = np.minimum(least, WINDOW - 1) + 1
        at = np.concatenate([ends.astype(np.int32), at[rows] - 1])
        new = np.concatenate([np.zeros(n, bool), new])
        common = shared
    # Suffixes that begin with equal windows are neighbours.
    owner = np.searchsorted(ends, at)
    full = ends[owner] - at >= WINDOW
    owner, group = owner[full], np.cumsum(common < WINDOW)[full]
    offset = at[full] - (ends - sizes)[owner]
    earliest = np.minimum.reduceat(starts[owner] + offset, np.flatnonzero(np.diff(group, prepend=-1)))
    n_windows = sizes - WINDOW + 1
    out = np.empty(n_windows.sum(), np.int64)
    out[(np.cumsum(n_windows) - n_windows)[owner] + offset] = earliest[np.cumsum(np.diff(group, prepend=group[0]) > 0)]
    return out


def numbers_of(n_bytes: int) -> int:
    """How many block numbers a block takes."""
    return max(1, -(-n_bytes >> PLACE_BITS))


def write_blocks(docs: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the texts in order of ``doc_id`` (then text) as block files; returns ``file, n_bytes``.

    A block's number leads its name and grows with the order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = file_system(folder)
        files.create_dir(inner, recursive=True)
        number, ids, texts, size = TaskContext.get().partitionId() << TASK_BITS, [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{number}-{uuid.uuid4().hex}.arrow"
            table = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.binary())})
            with files.open_output_stream(f"{inner}/{name}", compression=None) as out, \
                    pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table)
            return pa.RecordBatch.from_pydict({"file": [name], "n_bytes": [size]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                data = text.encode("utf-8", "replace")
                if ids and size + len(data) > block_bytes:
                    yield close()
                    number, ids, texts, size = number + numbers_of(size), [], [], 0
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "file string, n_bytes bigint"), "text-blocks")


def read_block(folder: str, name: str) -> tuple[int, list[int | None], list[bytes]]:
    """The place of a block's first byte, and its documents' ids and texts; places order all bytes of the corpus."""
    files, inner = file_system(folder)
    with files.open_input_file(f"{inner}/{name}") as source:
        table = pa.ipc.open_file(source).read_all()
    return int(name.split("-")[0]) << PLACE_BITS, table.column("doc_id").to_pylist(), table.column("text").to_pylist()


def block_passages(texts: list[bytes], **wanted: bool) -> Iterator[tuple[int, bytes, tuple[np.ndarray, ...]]]:
    """A block's texts in joined parts: where each part begins, its bytes and its :func:`passages`."""
    begin, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= HASH_BYTES or i == len(texts) - 1:
            data = b"".join(held)
            yield begin, data, passages(np.frombuffer(data, np.uint8), ends=np.cumsum([len(t) for t in held]), **wanted)
            begin, held, size = begin + size, [], 0


def repeated_anchors(blocks: DataFrame, folder: str, n_bins: int) -> DataFrame:
    """``(file, anchors)``: the anchors of each block that occur more than once in the corpus.

    Those that occur twice within one passage count too.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            found = [part for _, _, (anchors, _, _, recurs) in block_passages(read_block(folder, name)[2], with_recurring=True)
                     for part in (anchors, anchors[recurs])]
            values, times = np.unique(np.concatenate(found), return_counts=True)
            values = np.repeat(values, np.minimum(times, 2))  # twice tells that the block alone repeats it
            bins = (values.view(np.uint64) % np.uint64(n_bins)).astype(np.int32)
            order = np.argsort(bins, kind="stable")
            numbers, at = np.unique(bins[order], return_index=True)
            parts = np.split(values[order], at[1:]) if len(numbers) else []
            yield pa.RecordBatch.from_pydict({
                "bin": pa.array(numbers), "file": pa.array([name] * len(parts), pa.string()), "anchors": pa.array([p.tobytes() for p in parts], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(a, np.int64) for a in table.column("anchors").to_pylist()]
        values = np.concatenate(own)
        order = np.argsort(values)
        alike = np.diff(values[order]) == 0
        often = np.empty(len(values), bool)
        often[order] = np.r_[alike, False] | np.r_[False, alike]
        parts = np.split(often, np.cumsum([len(a) for a in own])[:-1])
        kept = [np.unique(a[repeated]).tobytes() for a, repeated in zip(own, parts)]
        return pa.table({"file": table.column("file"), "anchors": pa.array(kept, pa.binary())})

    gathered = blocks.select("file").mapInArrow(gather, "bin int, file string, anchors binary")
    return stored(gathered.groupBy("bin").applyInArrow(compare, "file string, anchors binary"), "repeated-anchors")


def joined(parts: list[bytes | None]) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(p for p in parts if p), np.int64))


def within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), bool)


def compared_passages(repeated: DataFrame, folder: str) -> DataFrame:
    """``(start, repeats)`` of each distinct passage with a repeated anchor.

    ``start`` is its first place, ``repeats`` has a byte per window: 1 where an equal window
    starts earlier, in another passage or the same one.
    """

    def cut(table: pa.Table) -> pa.Table:
        often, rows = joined(table.column("anchors").to_pylist()), ([], [], [], [])
        place, _, texts = read_block(folder, table.column("file")[0].as_py())
        for begin, data, (found, starts, sizes, recurs, at) in block_passages(texts, with_recurring=True, with_places=True):
            some = np.flatnonzero(within(found, often))
            rows[0].append(found[some])
            rows[1].extend([data[s : s + n + WINDOW - 1] for s, n in zip(starts[some].tolist(), sizes[some].tolist())])
            rows[2].append(place + begin + starts[some])
            # Where the anchor stands, unless it does so twice.
            rows[3].append(np.where(recurs, -1, at)[some].astype(np.int32))
        return pa.table({"anchor": np.concatenate(rows[0]), "passage": pa.array(rows[1], pa.binary()),
                         "start": np.concatenate(rows[2]), "anchor_at": np.concatenate(rows[3])})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            anchor, start = table.column("anchor").to_numpy(), table.column("start").to_numpy()
            texts = table.column("passage").to_pylist()
            repeats = [bytes(len(t) - WINDOW + 1) for t in texts]
            at = table.column("anchor_at").to_numpy()
            heads = np.r_[True, anchor[1:] != anchor[:-1]]
            family = np.cumsum(heads) - 1
            # An anchor's only passage can still repeat windows of its own.
            alone = np.bincount(family)[family] == 1
            recurs = np.minimum.reduceat(at, np.flatnonzero(heads))[family] < 0
            for chosen in (np.flatnonzero(recurs), np.flatnonzero(~recurs & ~alone)):
                if not len(chosen):
                    continue
                some = [texts[i] for i in chosen]
                firsts = (first_windows(some, start[chosen]) if recurs[chosen[0]]
                          else aligned_first_windows(some, start[chosen], at[chosen], anchor[chosen]))
                sizes = np.array([len(repeats[i]) for i in chosen])
                places = np.repeat(start[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(firsts))
                flags, used = (firsts < places).astype(np.uint8).tobytes(), 0
                for i, size in zip(chosen.tolist(), sizes.tolist()):
                    repeats[i] = flags[used : used + size]
                    used += size
            return pa.RecordBatch.from_pydict({"start": start, "repeats": pa.array(repeats, pa.binary())})

        held, n_held = [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                # Take passages up to the size wanted, then on to the end of the last anchor.
                keys = batch.column("anchor").to_numpy()[at:]
                if n_held >= SORT_PASSAGES:
                    last = held[-1].column("anchor")[-1].as_py()
                    same = int((keys != last).argmax()) if (keys != last).any() else len(keys)
                    if same:
                        held.append(batch.slice(at, same))
                        at, n_held = at + same, n_held + same
                    if same < len(keys):
                        yield judged(held)
                        held, n_held = [], 0
                    continue
                taken = min(len(keys), SORT_PASSAGES - n_held)
                held.append(batch.slice(at, taken))
                at, n_held = at + taken, n_held + taken
        if held:
            yield judged(held)

    found = repeated.groupBy("file").applyInArrow(cut, "anchor bigint, passage binary, start bigint, anchor_at int")
    distinct = found.groupBy("anchor", "passage").agg(F.min("start").alias("start"), F.min("anchor_at").alias("anchor_at"))
    ordered = distinct.repartition("anchor").sortWithinPartitions("anchor", "start")
    return stored(ordered.mapInArrow(compare, "start bigint, repeats binary"), "compared-passages")


def without_repeats(docs: DataFrame, with_text: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document, what is left without the bytes of windows that also start earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, with ``with_text``, the
    remaining bytes as ``kept``.  Earlier means a smaller ``doc_id`` or an earlier place in the
    same document; null ids come first and rows that share an id are ordered by text.  Null
    texts are empty.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    folder = new_work_dir(docs.sparkSession, "block-files")
    blocks = write_blocks(docs, folder, block_bytes)
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    repeated = repeated_anchors(blocks, folder, max(12, n_bytes // BIN_BYTES))
    compared = compared_passages(repeated, folder)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

    def clean(table: pa.Table) -> pa.Table:
        often = joined(table.column("anchors").to_pylist())
        known = table.filter(table.column("start").is_valid()).sort_by("start")
        first_places, repeats = known.column("start").to_numpy(), known.column("repeats").to_pylist()
        place, ids, texts = read_block(folder, table.column("file")[0].as_py())
        windows = np.zeros(sum(map(len, texts)) + 1, bool)
        for begin, _, (found, starts, sizes) in block_passages(texts):
            some = within(found, often)
            starts, sizes = starts[some] + begin, sizes[some]
            windows[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = True
        # All windows of a passage repeat earlier ones, but for the first of equal passages.
        sizes = np.array([len(r) for r in repeats], np.int64)
        windows[np.repeat(first_places - place - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.frombuffer(b"".join(repeats), bool)
        # The last 99 places of a text begin no window, so runs of windows end with their text.
        edges = np.flatnonzero(windows[1:] != windows[:-1]) + 1
        edges = np.r_[0, edges] if windows[0] else edges
        begins, stops = edges[::2], edges[1::2] + WINDOW - 1
        ends = np.cumsum([len(t) for t in texts])
        spans, rows = np.searchsorted(begins, np.r_[0, ends]).tolist(), []
        begins, stops = begins.tolist(), stops.tolist()
        for i, (doc_id, data) in enumerate(zip(ids, texts)):
            base, at, kept, n_spans = int(ends[i]) - len(data), 0, [], 0
            for j in range(spans[i], spans[i + 1]):
                a, b = begins[j] - base, stops[j] - base
                if a > at or not n_spans:  # touching spans are one
                    kept.append(data[at:a])
                    n_spans += 1
                at = b
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept)[: 5 + with_text])
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names[: 5 + with_text])

    number = F.split("file", "-")[0].cast("bigint")
    further = F.shiftright(F.greatest(F.col("n_bytes") - 1, F.lit(0)), PLACE_BITS)
    numbered = blocks.select("file", F.explode(F.sequence(number, number + further)).alias("block"))
    found = compared.join(numbered, F.shiftright("start", PLACE_BITS) == F.col("block"))
    known = (blocks.select("file").unionByName(repeated, allowMissingColumns=True)
             .unionByName(found.select("file", "start", "repeats"), allowMissingColumns=True))
    return known.groupBy("file").applyInArrow(clean, schema + (", kept binary" if with_text else ""))
