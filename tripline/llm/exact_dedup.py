"""Exact deduplication by sorting documents on their content.

Sampled splitters deal the documents to range partitions, an external sort
places equal texts next to each other, and each text is compared in full with
its neighbour.  The range key ends in the document id, so a group of copies
that fills a third of the table is spread over as many partitions as its size
needs; the parts are joined again through one text for each partition edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.llm.storage import materialise

#: Bytes of each text in the range key; the hash behind them tells longer texts apart.
HEAD_BYTES = 64


def dedup_by_content(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find groups of equal texts; one row for each input row.

    Returns the id column, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text in
    UTF-8, then the columns named in ``carry`` as ``carried`` (a struct, so
    that no name can clash).

    ``keep`` is ``smallest`` or ``largest``: which id of a group stays.  A null
    text counts as empty; a null id loses against any other.  When the same id
    and text stand in several rows, exactly one of them is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    smallest = keep == "smallest"
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    carried = F.struct(*[docs[c] for c in carry]) if carry else F.lit(None).cast("boolean")
    rows = docs.select(docs[id_col].cast("long").alias("id"), content.alias("content"), carried.alias("carried"))
    rows = rows.withColumn("sha", F.sha2("content", 256)).withColumn("head", F.substring("content", 1, HEAD_BYTES))
    order = ["head", "sha", F.asc_nulls_last("id") if smallest else F.asc_nulls_first("id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("sha", T.StringType()), T.StructField("carried", rows.schema["carried"].dataType),
        T.StructField("run", T.LongType()), T.StructField("size", T.LongType()), T.StructField("keep_id", T.LongType()),
        T.StructField("kept", T.BooleanType()), T.StructField("edge", T.BinaryType()),
    ])
    runs = materialise(
        ordered.select("id", "sha", "carried", "content").mapInArrow(lambda batches: _runs(batches, smallest), schema), "equal-texts"
    )

    # At most two runs of each partition touch its edge, so this table has a few rows for each task.
    best = F.min if smallest else F.max
    edges = runs.where("edge IS NOT NULL")
    whole = edges.groupBy("edge").agg(
        F.sum("size").alias("whole_size"), best("keep_id").alias("whole_keep"), best("run").alias("keep_run"), F.count("*").alias("parts")
    ).where("parts > 1")
    parts = edges.join(whole, "edge").select("run", "whole_size", "whole_keep", "keep_run")
    out = runs.join(F.broadcast(parts), "run", "left")
    result = [
        F.col("id").alias(id_col),
        F.coalesce("whole_keep", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("kept") & (F.coalesce("keep_run", "run") == F.col("run"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    ]
    return out.select(*result, *(["carried"] if carry else []))


def keep_one_of_each_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The input's rows, one for each different text."""
    found = dedup_by_content(docs, id_col, text_col, keep=keep, carry=docs.columns)
    return found.where("kept").select("carried.*")


def _runs(batches: Iterator[pa.RecordBatch], smallest: bool) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted partition.

    Rows of a run leave when the run ends, since they carry its size.  The text
    itself leaves only for the first and the last run, on one row each.
    """
    context = TaskContext.get()
    number = (context.partitionId() if context else 0) << 33
    held: list[pa.RecordBatch] = []
    held_text = None
    first = True

    def close(text: pa.Scalar, edge: bool) -> pa.RecordBatch:
        nonlocal number, held, first
        rows = pa.Table.from_batches(held).combine_chunks()
        n = len(rows)
        keeper = 0 if smallest else n - 1
        edges = [None] * n
        if edge or first:
            edges[0] = text.as_py()
        flags = np.zeros(n, bool)
        flags[keeper] = True
        out = _told(rows, np.full(n, number), np.full(n, n), [rows["id"][keeper].as_py()] * n, flags, edges)
        number, held, first = number + 1, [], False
        return out

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text, rows = batch.column("content"), batch.select(["id", "sha", "carried"])
        begins = np.ones(n, bool)
        begins[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        begins[0] = held_text is not None and text[0].as_py() != held_text.as_py()
        starts = np.flatnonzero(begins)
        if held_text is None:
            held_text = text[0]
        if not len(starts):  # the open run goes on through the whole batch
            held.append(rows)
            continue
        if starts[0]:
            held.append(rows.slice(0, starts[0]))
        yield close(held_text, edge=False)
        if len(starts) > 1:  # runs that begin and end in this batch
            low, high = starts[0], starts[-1]
            sizes = np.diff(starts)
            keepers = (starts[:-1] if smallest else starts[1:] - 1) - low
            inner = pa.Table.from_batches([rows.slice(low, high - low)])
            flags = np.zeros(high - low, bool)
            flags[keepers] = True
            ids = inner["id"].take(pa.array(np.repeat(keepers, sizes)))
            yield _told(inner, np.repeat(number + np.arange(len(sizes)), sizes), np.repeat(sizes, sizes), ids, flags, None)
            number += len(sizes)
        held, held_text = [rows.slice(starts[-1])], text[int(starts[-1])]
    if held:
        yield close(held_text, edge=True)


def _told(rows: pa.Table, run, size, keep_id, kept, edge) -> pa.RecordBatch:
    n = len(rows)
    columns = [pa.concat_arrays(rows[c].chunks) for c in ("id", "sha", "carried")]
    keep_id = pa.concat_arrays(keep_id.chunks) if isinstance(keep_id, pa.ChunkedArray) else pa.array(keep_id, pa.int64())
    edge = pa.array(edge, pa.binary()) if edge is not None else pa.nulls(n, pa.binary())
    columns += [pa.array(run, pa.int64()), pa.array(size, pa.int64()), keep_id, pa.array(kept), edge]
    return pa.RecordBatch.from_arrays(columns, ["id", "sha", "carried", "run", "size", "keep_id", "kept", "edge"])
