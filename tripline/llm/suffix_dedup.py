"""Removal of long repeated strings, with suffix arrays built in shards.

Every window of ``length`` bytes chooses one of its short grams, the one with
the smallest hash.  Equal windows choose the same gram, so a shard that holds
all windows of a gram finds all their repeats.  Grams that occur once are
dropped before any text moves.  Within a shard, identical pieces of text count as
one, and hashes rule out windows that occur once.  The suffixes of what is left are sorted and neighbours compared; of
equal windows the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.groups import sorted_blocks
from tripline.llm.storage import materialise
from tripline.llm.suffix_array import common_prefixes, suffix_array

GRAM = 40
#: Windows are taken in slices of this many, which keep the arrays over them within a processor's cache.
SLICE = 1 << 18
#: Different pieces of one gram that a task may hold; windows of a gram with more are dealt out one by one.
SHARD_PIECES = 10_000
#: Text that a task takes at once; grams are kept whole.
SHARD_BYTES = 1 << 21

_TABLE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


def _hashes(code: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position, put together from powers of two."""
    power, width, out, done = _TABLE[code], 1, None, 0
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = len(code) - done - width + 1
                out = _mixed(out[:n], power[done : done + n])
            done += width
        if done == length:
            return out
        power = _mixed(power[:-width], power[width:])
        width *= 2


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that choose the same gram: piece, first window in it, number of windows, the gram's hash."""
    sizes = np.array([len(p) for p in pieces])
    code = np.frombuffer(b"".join(pieces), np.uint8)
    if len(code) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = _hashes(code, GRAM)
    # 40 bits of hash and 24 of position: the leftmost wins among equals.
    least = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
    choices, width, out, done = length - GRAM + 1, 1, None, 0
    while True:  # the smallest of each ``choices`` in a row
        if choices & width:
            n = len(grams) - done - width + 1
            out = least if out is None else np.minimum(out[:n], least[done : done + n])
            done += width
        if done == choices:
            break
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (out & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    whole = np.zeros(len(chosen) + length, np.int64)  # windows that lie within one piece
    fits = sizes >= length
    whole[starts[fits]] += 1
    np.add.at(whole, (starts + sizes - length + 1)[fits], -1)
    whole = np.cumsum(whole)[: len(chosen)] > 0
    first = np.ones(len(chosen), bool)
    first[1:] = chosen[1:] != chosen[:-1]
    first[starts[starts < len(first)]] = True
    first = np.flatnonzero(first & whole)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    piece = np.searchsorted(starts + sizes, first, side="right")
    last = (starts + sizes - length + 1)[piece]
    count = np.minimum(np.append(first[1:], last[-1]), last) - first
    return piece, first - starts[piece], count, grams[chosen[first]]


def _windows(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``_runs`` over whole texts, in blocks of bounded size: text, start, number of windows, hash."""
    block, at, size = [], [], 0
    for k, text in enumerate(texts):
        for low in range(0, max(len(text) - length + 1, 0), SLICE):
            part = text[low : low + SLICE + length - 1]
            if block and size + len(part) > SLICE:
                yield _placed(block, at, length)
                block, at, size = [], [], 0
            block.append(part)
            at.append((k, low))
            size += len(part)
    if block:
        yield _placed(block, at, length)


def _placed(block: list[bytes], at: list[tuple[int, int]], length: int):
    piece, start, count, gram = _runs(block, length)
    at = np.array(at, np.int64)
    return at[piece, 0], at[piece, 1] + start, count, gram.view(np.int64)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller id, or the same document further left.  Strings are
    judged on the input, they may overlap, and they never cross documents.

    Returns the id, ``n_bytes``, ``removed`` (array of ``low`` and ``high``, maximal
    removed runs in order) and ``kept``, the remaining bytes (binary: a cut may
    fall within a character).  A null text counts as empty; a text shorter than
    ``length`` stays whole.  Ids should be unique: of equal texts with one id, both
    lose what an earlier document has, and neither loses what only they share.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text"))
    # Later copies of a whole document lose everything, so only the first of each takes part.
    prints = rows.where(F.length("text") >= length).select("doc_id", F.sha2("text", 256).alias("sha"))
    copied = materialise(prints.groupBy("sha").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "copied-texts")
    copies = materialise(prints.join(copied, "sha").where("doc_id != first").select("doc_id"), "later-copies")

    shared = _shared_grams(rows, length).join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    pieces = materialise(_pieces(rows.join(shared, "doc_id"), length), "repeated-pieces", compression="zstd")
    found = materialise(_in_sorted_shards(pieces, length), "repeats", compression="zstd")
    left = found.where("piece IS NOT NULL").drop("low", "high")
    crowded = materialise(left.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_PIECES).select("gram"), "frequent-grams")
    ranges = found.where("piece IS NULL").select("doc_id", "low", "high")
    ranges = ranges.unionByName(_in_shards(left.join(crowded, "gram", "left_anti"), length)).unionByName(_one_by_one(left.join(crowded, "gram"), length))
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    ranges = ranges.unionByName(copies.select("doc_id", F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(2**62).alias("high"))).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                removed, end, kept = [], 0, []
                for low, high in sorted((r["low"], min(r["high"], len(text))) for r in found or ()):
                    if removed and low <= removed[-1]["high"]:
                        removed[-1]["high"] = max(high, removed[-1]["high"])
                    else:
                        removed.append({"low": low, "high": high})
                for r in removed:
                    kept.append(text[end : r["low"]])
                    end = r["high"]
                out.append((doc, len(text), removed, b"".join([*kept, text[end:]])))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])), pa.binary()]
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "removed", "kept"])

    schema = f"`{id_col}` long, n_bytes long, removed array<struct<low: long, high: long>>, kept binary"
    return rows.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)


def _shared_grams(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``gram``: chosen grams that occur more than once.

    A range sort places equal grams side by side and splits frequent ones.
    Those at the edge of a batch pass unseen; the shards then find them alone.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for text, _, _, gram in _windows(batch.column(1).to_pylist(), length):
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(ids[text])], ["gram", "doc_id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gram = batch.column(0).to_numpy()
                same = np.concatenate([[True], gram[1:] == gram[:-1]])
                same[:-1] |= same[1:]
                same[-1] = True
                yield batch.filter(pa.array(same))

    schema = "gram long, doc_id long"
    # Stored, since a range sort reads its input twice.
    grams = materialise(rows.where("doc_id IS NOT NULL").mapInArrow(chosen, schema), "window-grams")
    return grams.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram", "doc_id").mapInArrow(repeated, schema)


def _pieces(rows: DataFrame, length: int) -> DataFrame:
    """The text of all windows that chose a shared gram: ``gram``, ``doc_id``, ``start``, ``windows``, ``piece``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            wanted = [np.array(g, np.int64) for g in batch.column(2).to_pylist()]
            for text, start, count, gram in _windows(texts, length):
                cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                take = np.concatenate([np.isin(gram[a:b], wanted[text[a]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] or [np.zeros(0, bool)])
                text, start, count, gram = text[take], start[take], count[take], gram[take]
                found = [texts[t][s : s + c + length - 1] for t, s, c in zip(text.tolist(), start.tolist(), count.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(ids[text]), pa.array(start), pa.array(count), pa.array(found, pa.binary())],
                    ["gram", "doc_id", "start", "windows", "piece"],
                )

    return rows.select("doc_id", "text", "grams").mapInArrow(read, "gram long, doc_id long, start long, windows long, piece binary")


def _in_sorted_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats among the pieces of each gram, from suffix arrays over many grams at a time.

    A range sort deals out the pieces, so a frequent gram is spread over several
    tasks.  Each settles the grams that it holds whole and gives their repeats
    (``doc_id``, ``low``, ``high``).  Of the grams at either end it passes on one of each
    piece (``gram``, ``doc_id``, ``start``, ``windows``, ``piece``).
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sorted_blocks(batches, "gram", SHARD_BYTES)
        block, low = next(blocks, None), None
        while block is not None:
            after, grams = next(blocks, None), block["gram"].to_numpy()
            low = int(np.searchsorted(grams, grams[0], "right")) if low is None else 0
            high = len(grams) if after is not None else max(int(np.searchsorted(grams, grams[-1])), low)
            for ranges in _shard(block.slice(low, high - low), length):
                yield _padded(ranges)
            for end in (block.slice(0, low), block.slice(high)):
                ranges, left = _one_of_each(end, length)
                yield from map(_padded, [*ranges, *left.to_batches()])
            block = after

    sorted_pieces = pieces.repartitionByRange("gram", "doc_id", "start").sortWithinPartitions("gram")
    return sorted_pieces.mapInArrow(search, ", ".join(f"{f.name} {'binary' if f.name == 'piece' else 'long'}" for f in _FOUND))


_FOUND = pa.schema([(c, pa.binary() if c == "piece" else pa.int64()) for c in ("gram", "doc_id", "start", "windows", "piece", "low", "high")])


def _padded(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with nulls for the columns of ``_FOUND`` that it lacks."""
    has = set(batch.schema.names)
    return pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) if f.name in has else pa.nulls(len(batch), f.type) for f in _FOUND], schema=_FOUND)


def _one_of_each(table: pa.Table, length: int) -> tuple[list[pa.RecordBatch], pa.Table]:
    """The first of identical pieces, in order of occurrence, and the ranges of the others: they are repeats as a whole."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    first: dict[bytes, int] = {}
    new = np.array([first.setdefault(text, k) == k for k, text in enumerate(table["piece"].to_pylist())], bool)
    later = table.filter(pa.array(~new))
    ranges = [_ranges(*(later[c].to_numpy() for c in ("doc_id", "start", "windows")), length)] if len(later) else []
    return ranges, table.filter(pa.array(new))


def _in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats among the pieces of grams that the sorted shards held in part."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_blocks(batches, "gram", SHARD_BYTES):
            yield from _shard(block, length)

    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(search, "doc_id long, low long, high long")


def _ranges(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + windows + length - 1)], ["doc_id", "low", "high"])


def _shard(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    ranges, table = _one_of_each(table, length)
    yield from ranges
    doc, start, windows = (table[c].to_numpy() for c in ("doc_id", "start", "windows"))
    data = b"".join(table["piece"].to_pylist())
    if not data:
        return
    # Windows whose hash occurs once are no repeats; the suffix array decides about all others.
    base = np.cumsum(windows + length - 1) - (windows + length - 1)
    base, windows, (piece, offset) = _again(_hashes(np.frombuffer(data, np.uint8), length), base, windows)
    if not len(base):
        return
    doc, start = doc[piece], start[piece] + offset
    text = np.frombuffer(b"".join(data[b : b + w + length - 1] for b, w in zip(base.tolist(), windows.tolist(), strict=True)), np.uint8)
    order = suffix_array(text)
    # Only suffixes that begin a window count; between two of them the shortest common prefix holds.
    base = np.cumsum(windows + length - 1) - (windows + length - 1)
    piece = np.repeat(np.arange(len(base)), windows + length - 1)
    offset = np.arange(len(text)) - base[piece]
    window = offset < windows[piece]
    common = common_prefixes(text, order, length)[order]
    group = np.cumsum(common < length)[window[order]]
    at = order[window[order]]
    first = np.full(group.max(initial=0) + 1, len(text))
    np.minimum.at(first, group, at)
    repeated = np.sort(at[at != first[group]])
    if len(repeated):
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(repeated) > 1) | (np.diff(piece[repeated]) > 0)]))
        low = repeated[runs]
        yield _ranges(doc[piece[low]], start[piece[low]] + offset[low], np.diff(np.append(runs, len(repeated))), length)


def _again(hashes: np.ndarray, base: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Runs of windows whose hash occurs more than once: place in the text, number of windows, and (piece, offset in it)."""
    piece = np.repeat(np.arange(len(base)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = hashes[base[piece] + offset] if len(piece) else hashes[:0]
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    begins = again.copy()
    begins[1:] &= ~again[:-1] | (piece[1:] != piece[:-1])
    number = np.cumsum(begins)[again] - 1
    begins = np.flatnonzero(begins)
    return (base[piece] + offset)[begins], np.bincount(number, minlength=len(begins)), (piece[begins], offset[begins])


def _one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats of windows whose gram is too frequent for a shard, grouped one by one.

    Each batch first settles the windows that repeat within it, so a passage that
    very many documents share sends its windows on once a batch.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            doc, start, windows = (batch.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
            code = np.frombuffer(b"".join(batch.column("piece").to_pylist()), np.uint8)
            if not len(code):
                continue
            base = np.cumsum(windows + length - 1) - (windows + length - 1)
            piece = np.repeat(np.arange(len(base)), windows)
            offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
            # Two hashes of 64 bits stand for the window's text.
            h1, h2 = (_hashes(x, length)[base[piece] + offset].view(np.int64) for x in (code, code ^ np.uint8(85)))
            order = np.lexsort((h2, h1))  # stable: the earliest of equal windows comes first
            later = np.zeros(len(order), bool)
            later[order[1:]] = (h1[order[1:]] == h1[order[:-1]]) & (h2[order[1:]] == h2[order[:-1]])
            begins = later.copy()
            begins[1:] &= ~later[:-1] | (piece[1:] != piece[:-1])
            many = np.bincount(np.cumsum(begins)[later] - 1, minlength=begins.sum())
            one, run = np.flatnonzero(~later), np.flatnonzero(begins)
            at, many = np.concatenate([one, run]), np.concatenate([np.ones(len(one), np.int64), many])
            low, settled = start[piece[at]] + offset[at], np.arange(len(at)) >= len(one)
            columns = [pa.array(h1[at]), pa.array(h2[at]), pa.array(doc[piece[at]]), pa.array(low), pa.array(low + many + length - 1), pa.array(settled)]
            yield pa.RecordBatch.from_arrays(columns, ["h1", "h2", "doc_id", "low", "high", "settled"])

    found = materialise(pieces.mapInArrow(read, "h1 long, h2 long, doc_id long, low long, high long, settled boolean"), "frequent-windows")
    windows = found.where("NOT settled")
    first = windows.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "low")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(materialise(first, "first-windows"), ["h1", "h2"]).where(F.struct("doc_id", "low") != F.col("first"))
    return again.unionByName(found.where("settled"), allowMissingColumns=True).select("doc_id", "low", "high")
