"""Near copies by the Jaccard similarity of their word n-grams: a grouped prefix join.

Two sets that overlap enough must share an element among the first few of each,
in any order that all sets keep.  With the rarest elements first, most
documents have nothing to share there and drop out.  Documents with the same
prefix and size form one group; groups that meet under an element are filtered
by size, expanded to their members, and verified on their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.groups import connected_components, sorted_groups
from tripline.llm.storage import materialise

#: Members of a candidate list that are verified together; longer lists are dealt into such blocks.
BLOCK = 256

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class Shingles:
    """Distinct hashed n-grams of the words of a text, A to Z in lower case; fewer words than ``n`` form one."""

    def __init__(self, n: int):
        self.n, self.known = n, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self.known) > 300_000:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.n, len(words))
        if not size:
            return codes
        grams = np.full(len(codes) - size + 1, size, np.uint64)
        for k in range(size):
            grams = (grams ^ codes[k : len(codes) - size + 1 + k]) * _MULTIPLIERS[k % 4]
            grams ^= grams >> np.uint64(29)
        return np.unique(grams)


def link_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row for each input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.  A text with fewer
    words than ``shingle_words`` is one n-gram of all its words.  A null text and
    one without words have an empty set and no link, not even to each other.
    Rows that share an id are one node.  Sets are compared by 64-bit hashes.
    """
    sets = materialise(_prefixes(docs, shingle_words, percent, id_col, text_col), "shingle-sets")
    # Equal sets are one class from here on, however many documents hold them.
    classes = sets.where("n > 0").groupBy("f1", "f2", "n").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    copied = materialise(classes.where("copies > 1").drop("copies"), "copied-sets")
    nodes = sets.select("doc_id", "n", "f1", "f2").join(copied, ["f1", "f2", "n"], "left").select("doc_id", "n", F.coalesce("node", "doc_id").alias("node"))

    live = _sharing(sets).join(nodes, "doc_id").where(F.col("shared") >= _spare(_needed(F.col("n"), percent))).select("node").distinct()
    members = materialise(_whole_sets(docs, materialise(live, "candidates"), shingle_words, id_col, text_col), "candidate-sets")
    found = connected_components(_links_between(members, materialise(_candidates(members, percent), "candidate-members"), percent))
    component = F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return nodes.join(found, "node", "left").select(F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def _needed(n: Column, percent: int) -> Column:
    """Elements that a set of ``n`` must share with any set that it links to."""
    return F.ceil(n * percent / F.lit(100)).cast("long")


def _spare(n: Column) -> Column:
    return F.floor(n / 20) + 1


def _prefixes(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Size, fingerprint and the smallest hashes of each set.

    A link needs one common element among the first n - needed + 1.  Looking a
    twentieth further asks for as many more in common, which texts that only
    share a passage don't have.
    """
    columns = ["doc_id", "n", "f1", "f2", "prefix"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles(text) for text in batch.column(1).to_pylist()]
            n = np.array([len(s) for s in sets], np.int64)
            prints = [
                (s.sum(dtype=np.uint64), ((s ^ (s >> np.uint64(31))) * _MULTIPLIERS[1]).sum(dtype=np.uint64)) for s in sets
            ]
            prints = np.array(prints, np.uint64).reshape(len(sets), 2).view(np.int64)
            length = np.where(n > 0, n - -(-n * percent // 100) + n // 20 + 1, 0)
            prefix = [s[:k].view(np.int64) for s, k in zip(sets, length, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(prefix, pa.list_(pa.int64()))], columns
            )

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).mapInArrow(
        read, "doc_id long, n long, f1 long, f2 long, prefix array<long>"
    )


def _sharing(sets: DataFrame) -> DataFrame:
    """For each document, how many elements of its prefix also stand in the prefix of a different set.

    Equal elements lie side by side after a range sort, which splits those that
    very many documents have.  Runs at the edge of a batch count as shared: this
    only lets a document through to the exact steps.
    """
    rows = sets.select(F.explode("prefix").alias("element"), "f1", "doc_id")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            element, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(element[1:] != element[:-1]) + 1])
            ends = np.append(starts[1:], len(element))
            differs = own[starts] != own[ends - 1]
            differs[[0, -1]] = True
            doc, n = np.unique(batch.column(2).to_numpy()[np.repeat(differs, ends - starts)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(n)], ["doc_id", "shared"])

    order = ["element", "f1", "doc_id"]
    found = rows.where("doc_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shared, "doc_id long, shared long")
    return found.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _whole_sets(docs: DataFrame, live: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles(text).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "elements"])

    texts = docs.select(docs[id_col].cast("long").alias("node"), docs[text_col].cast("string").alias("text")).join(live, "node")
    return texts.select("node", "text").mapInArrow(read, "node long, elements array<long>")


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """``list``, ``node`` and ``size``: lists of documents whose prefixes share an element, rarest elements first."""
    elements = members.select("node", F.size("elements").cast("long").alias("n"), F.explode("elements").alias("element"))
    known = materialise(elements.groupBy("element").agg(F.count("*").alias("df")).where("df > 1"), "shared-elements")
    # Elements of one document alone come first and match nothing, so they only shorten the prefix.
    length = (F.col("n") - _needed(F.col("n"), percent) + 1 - (F.col("n") - F.size("found"))).cast("int")
    prefixes = (
        elements.join(known, "element").groupBy("node", "n").agg(F.collect_list(F.struct("df", "element")).alias("found"))
        .withColumn("length", length).where("length > 0")
        .select("node", "n", F.transform(F.slice(F.array_sort("found"), 1, F.col("length")), lambda x: x["element"]).alias("prefix"))
        .withColumn("group", F.xxhash64("n", "prefix"))
    )
    prefixes = materialise(prefixes, "prefixes")
    groups = prefixes.groupBy("group").agg(F.count("*").alias("members"), F.first("prefix").alias("prefix"), F.first("n").alias("n"))
    # Sizes that allow a link lie in one class or in two neighbouring ones, which meet under the upper.
    width = math.log(100 / percent) * 1.001 + 0.001
    size_class = F.floor(F.log("n") / width)
    entries = groups.withColumn("class", F.explode(F.array(size_class, size_class + 1))).select("group", "members", "class", F.explode("prefix").alias("element"))
    entries = materialise(entries.select("group", "members", F.xxhash64("element", "class").alias("list")), "group-prefixes")
    # Many elements bring the same groups together; one of them is enough.
    lists = (
        entries.groupBy("list").agg(F.sum("members").alias("size"), F.sum(F.xxhash64("group").cast("decimal(38,0)")).alias("held"))
        .where("size > 1").groupBy("size", "held").agg(F.min("list").alias("list"))
    )
    lists = materialise(lists.select("list", "size"), "candidate-lists")
    return entries.join(lists, "list").select("list", "group", "size").join(prefixes.select("group", "node"), "group").drop("group")


def _links_between(members: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect all candidates that belong together, found in two rounds.

    The first takes the longest list of each document.  Most groups are then
    connected, and the second needs only those lists that still hold several.
    """
    longest = candidates.groupBy("node").agg(F.max(F.struct("size", "list")).alias("longest")).select("longest.*").distinct()
    longest = materialise(longest, "longest-lists")
    links = materialise(_verified(members, _within_blocks(candidates.join(longest.select("list"), "list")), percent), "first-links")
    labels = materialise(connected_components(links), "first-components")
    # Lists that fit in one block have been compared in full.
    rest = candidates.join(longest.where(F.col("size") <= BLOCK).select("list"), "list", "left_anti")
    rest = rest.join(labels, "node", "left").select("list", "node", F.coalesce("component", "node").alias("label"))
    several = rest.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("list")
    rest = materialise(rest.join(materialise(several, "open-lists"), "list"), "open-candidates")
    return links.unionByName(_verified(members, _across_labels(rest), percent))


def _within_blocks(candidates: DataFrame) -> DataFrame:
    """Deal each list into blocks: ``task``, ``node`` and ``label``.

    Long lists are dealt twice, each time differently.  The blocks of the second
    time mix those of the first, so a large group of near copies comes out
    connected although each member is sent only twice.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    deals = F.explode(F.when(blocks > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = candidates.select("list", "node", blocks.alias("blocks"), deals.alias("deal"))
    task = F.xxhash64("list", "deal", F.pmod(F.xxhash64("node", "deal"), "blocks"))
    return dealt.select(task.alias("task"), "node", F.col("node").alias("label"))


def _across_labels(candidates: DataFrame) -> DataFrame:
    """Bring together all members of a list whose labels differ: ``task``, ``node`` and ``label``.

    A label with many members has blocks of its own, which never meet each other.
    """
    labels = candidates.groupBy("list", "label").agg(F.count("*").alias("members"))
    large = F.col("members") > BLOCK
    rest = labels.where(~large).groupBy("list").agg(F.sum("members").alias("others"))
    labels = labels.join(rest, "list", "left").select("list", "label", large.alias("large"), F.ceil(F.when(large, F.col("members")).otherwise(F.col("others")) / BLOCK).alias("parts"))
    block = F.when(F.col("large"), F.xxhash64("label", F.pmod(F.xxhash64("node"), "parts"))).otherwise(F.pmod(F.xxhash64("label"), "parts"))
    dealt = materialise(candidates.join(labels, ["list", "label"]).select("list", "node", "label", block.alias("block")), "dealt-candidates")

    blocks = dealt.groupBy("list", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other = blocks.select("list", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    pairs = blocks.join(other, "list").where("block <= other AND least(low, other_low) != greatest(high, other_high)")
    pairs = pairs.select("list", F.xxhash64("list", "block", "other").alias("task"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return dealt.join(pairs, ["list", "block"]).select("task", "node", "label")


def _verified(members: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Links between the nodes of each task, as many as it takes to connect the labels that belong together."""
    rows = tasks.join(members, "node").repartition("task").sortWithinPartitions("task", "node")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            a, b = _links(group, percent)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.select("task", "node", "label", "elements").mapInArrow(verify, "a long, b long")


def _links(group: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    _, label, members = np.unique(group["label"].to_numpy(), return_inverse=True, return_counts=True)
    if members.max() > 1:
        # With the largest label last, its members needn't be compared with each other.
        order = np.lexsort((label, members[label]))
        group, label = group.take(order), label[order]
    node, sets = group["node"].to_numpy(), group["elements"].combine_chunks()
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    size = np.diff(sets.offsets.to_numpy())
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    _, element = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    a, b = [], []
    marked = np.zeros(element.max(initial=0) + 1, bool)
    for i in range(len(node) - 1):
        open_ = label[i + 1 :] != label[i]
        fits = 100 * np.minimum(size[i], size[i + 1 :]) >= percent * np.maximum(size[i], size[i + 1 :])
        if not (open_ & fits).any():
            continue
        own = element[starts[i] : starts[i] + size[i]]
        marked[own] = True
        common = np.add.reduceat(marked[element[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        linked = np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1 :] - common)) + i + 1
        for j in linked:
            if label[j] != label[i]:
                a.append(node[i])
                b.append(node[j])
                label[label == label[j]] = label[i]
    return np.array(a, np.int64), np.array(b, np.int64)
