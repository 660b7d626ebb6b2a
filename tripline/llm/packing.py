"""Packing documents into fixed windows of tokens, online and in bounded space.

Each task keeps a fixed number of open windows.  A piece goes into the window
that it fills best; when none has room, the fullest window is emitted and a new
one is opened.  What is still open at the end of a partition is packed once
more, in chunks of bounded size that mix leftovers of many partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import materialise

#: Token ids are little-endian unsigned 32-bit numbers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


class Windows:
    """At most ``limit`` open windows of ``room`` tokens, sorted by the room they have left."""

    def __init__(self, room: int, limit: int):
        self.room, self.limit = room, limit
        self.left: list[tuple[int, int]] = []
        self.held: dict[int, list] = {}
        self.made = 0

    def place(self, length: int, piece) -> list | None:
        """Put a piece where it fits best; returns the window that is full or had to make way."""
        out = None
        at = bisect_left(self.left, (length, -1))
        if at == len(self.left):
            if len(self.left) == self.limit:
                out = self.held.pop(self.left.pop(0)[1])
            left, name = self.room, self.made
            self.made += 1
            self.held[name] = []
        else:
            left, name = self.left.pop(at)
        self.held[name].append(piece)
        if left > length:
            insort(self.left, (left - length, name))
            return out
        full = self.held.pop(name)
        return full if out is None else out + [None] + full

    def rest(self) -> list[list]:
        return [self.held[name] for _, name in self.left]


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], Callable[[list[str]], list]],
    end_id: int,
    window: int = 2048,
    open_windows: int = 64,
    chunk_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``window`` tokens.

    ``encoder`` is called once in each task and returns a function from texts to
    their token ids.  Every document ends in ``end_id``; a null or empty text
    is that id alone.  A document longer than a window fills whole windows first.

    Returns a row for each piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``, its place in that sequence.  An input row that
    is repeated is packed as often.  An empty table gives no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    packed = materialise(rows.mapInArrow(lambda b: _pack(b, encoder(), end_id, window, open_windows), PIECES), "packed")
    done, leftovers = packed.where("NOT open"), packed.where("open")
    tokens = leftovers.agg(F.sum("length")).first()[0] or 0
    chunks = -(-tokens // chunk_tokens) or 1
    merged = leftovers.groupBy(F.pmod(F.xxhash64("doc_id", "start"), F.lit(chunks)).alias("chunk")).applyInArrow(
        lambda key, table: _merge(key[0].as_py(), table, window), PIECES
    )
    return done.unionByName(merged).drop("open")


def _pack(batches: Iterator[pa.RecordBatch], encode, end_id: int, window: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 32
    windows = Windows(window, open_windows)
    out: list[tuple] = []

    def emit(pieces: list, is_open: bool) -> None:
        nonlocal sequence
        offset = 0
        for piece in pieces:
            if piece is None:  # between two windows
                sequence, offset = sequence + 1, 0
                continue
            out.append((*piece, sequence, offset, is_open))
            offset += piece[2]
        sequence += 1

    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                ids = np.append(np.asarray(ids, "<u4"), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    if ready := windows.place(len(piece), (doc, start, len(piece), piece.tobytes(), len(ids))):
                        emit(ready, False)
            if out:
                yield _batch(out)
                out.clear()
    for pieces in windows.rest():
        emit(pieces, True)
    if out:
        yield _batch(out)


def _merge(chunk: int, table: pa.Table, window: int) -> pa.Table:
    """Pack a chunk of leftovers, longest first; with every window open, best fit is at its tightest."""
    length = table["length"].to_numpy()
    order = np.lexsort((table["start"].to_numpy(), table["doc_id"].fill_null(-1).to_numpy(), -length))
    windows = Windows(window, len(length) + 1)
    ready: list[list[int]] = []
    for row in order.tolist():
        if full := windows.place(int(length[row]), row):
            ready.append(full)
    ready += windows.rest()
    took = np.array([row for pieces in ready for row in pieces], np.int64)
    number = np.repeat(np.arange(len(ready)), [len(x) for x in ready])
    ends = np.cumsum(length[took])
    first = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1])
    offset = ends - length[took] - np.repeat((ends - length[took])[first], np.diff(np.append(first, len(took))))
    out = table.select(COLUMNS[:5]).take(pa.array(took))
    # Negative numbers: partitions number theirs from 0 upwards.
    sequence = -1 - ((chunk << 32) + number)
    return pa.table([*out.columns, pa.array(sequence), pa.array(offset), pa.array(np.zeros(len(took), bool))], COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], COLUMNS)


class WordCachedTokenizer:
    """Encodes texts word by word and remembers the ids of each word.

    Right for byte-level tokenizers that lower-case a text and drop its white
    space, so that no token reaches across it, and that mark the last token of a
    word with ``word_end``.  Most words of a corpus are repeats, and a lookup costs
    far less than merging their pairs.  Words and ids are kept in two Arrow arrays,
    which take a small part of the memory of as many Python objects.  When there are
    over ``remembered`` words, those that came again stay and the rest is dropped.
    """

    def __init__(self, path: str, word_end: str = "</w>", remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.words = pa.array([], pa.large_string())
        self.ids = _id_lists([])
        self.again = np.zeros(0, bool)
        self.stops = {stop: self._encode(stop).tobytes() for stop in ".,"}
        self.bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.ends = np.zeros(len(self.bytes), bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.ends[number] = token.endswith(word_end)
            if self.ends[number] and token.removesuffix(word_end).isalpha() and token.isascii():
                self.mark = token.removesuffix(word_end)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        # Only ASCII letters and white space are touched here; any other white space stays within a word.
        lines = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        words = lines.flatten().dictionary_encode()
        found = self._lookup(words.dictionary).take(words.indices)
        cuts = found.offsets.to_numpy()[lines.offsets.to_numpy()] if len(found) else [0] * (len(texts) + 1)
        every = found.values.to_numpy()
        return [every[low:high] for low, high in zip(cuts[:-1], cuts[1:], strict=True)]

    def _lookup(self, words: pa.Array) -> pa.Array:
        """The ids of each of these distinct words."""
        at = pc.index_in(words, self.words)
        is_new = at.is_null().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy().astype(np.int64)
        self.again[at[~is_new]] = True
        if is_new.any():
            new = words.filter(pa.array(is_new))
            at[is_new] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, _id_lists(self._learn(new.to_pylist()))])
            self.again = np.append(self.again, np.zeros(len(new), bool))
        found = self.ids.take(pa.array(at))
        if len(self.words) > self.remembered:
            stays = pa.array(self.again)
            self.words, self.ids = self.words.filter(stays), self.ids.filter(stays)
            self.again = np.zeros(len(self.words), bool)
        return found

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> list[bytes]:
        known: dict[str, bytes] = {}
        stops, letters, others = [], [], []
        for word in words:
            bare = word[:-1] if word[-1:] in self.stops else word
            if not bare.lower().isalpha():
                others.append(word)
                continue
            if bare is not word:
                stops.append(word)
            if bare in known:
                continue
            if bare.isascii():
                # Small ASCII letters reach the model as they are.
                known[bare] = b"".join([self.bytes[t.id] for t in self.model.tokenize(bare)])
            else:
                letters.append(bare)
        ids = self._encode(" ".join(letters))
        if not _keep(known, letters, ids, np.flatnonzero(self.ends[ids]) + 1):
            others += letters
        # The others may be several tokens in a row, so a known word goes between them.
        mark, ids = self._encode(self.mark), self._encode("".join(f"{w} {self.mark} " for w in others))
        if len(mark) > 1 or not _keep(known, others, ids, np.flatnonzero(ids == mark[0]) + 1, 1):
            known.update((word, self._encode(word).tobytes()) for word in others)
        # Between a letter and a stop there is always a token boundary.
        known.update((word, known[word[:-1]] + self.stops[word[-1]]) for word in stops)
        return [known[word] for word in words]


def _keep(known: dict[str, bytes], words: list[str], ids: np.ndarray, ends: np.ndarray, mark: int = 0) -> bool:
    """Cut the ids of all words in a row at ``ends``, ``mark`` ids short; false if there aren't as many ends as words."""
    if len(ends) != len(words):
        return False
    data, low = ids.tobytes(), 0
    for word, high in zip(words, (4 * ends).tolist(), strict=True):
        known[word], low = data[low : high - 4 * mark], high
    return True


def _id_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), "<u4")))


@cache
def _opened(path: str) -> WordCachedTokenizer:
    return WordCachedTokenizer(path)


def word_tokenizer(path: str) -> Callable[[], WordCachedTokenizer]:
    """An encoder for ``pack_documents``: the tokenizer file at ``path``, which must lie there on every machine.

    A Python worker opens it once and keeps the words it knows for its next tasks.
    """
    return partial(_opened, path)
