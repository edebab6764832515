"""Removal of runs of lines that occur earlier in the corpus.

Every two neighbouring lines are a pair, so a repeated run of two or more lines is
found whatever stands around it, from its first line to its last. Empty lines belong
to the pair around them. Pairs with equal hashes are found over all documents without
their texts; only these few are then compared by a cryptographic digest of their bytes.
The first occurrence of a pair stays, and lines of the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .spans import Texts, blocks


def pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, text number, first line and line behind the last, for every pair of lines that aren't empty."""
    start, end, of = texts.lines()
    filled = np.flatnonzero(end > start)
    a, b = filled[:-1], filled[1:]
    same = of[a] == of[b]
    a, b = a[same], b[same]
    begin = np.searchsorted(of, of[a])
    return start[a], end[b], of[a], a - begin, b - begin + 1


def _pair_hashes(texts: DataFrame) -> DataFrame:
    """(key, line, hash) of every pair of a (key, text) table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, block in blocks(batch.column(1)):
                start, end, of, line, _ = pairs(block)
                key = batch.column(0).take(pa.array(of + i))
                hashes = pa.array(block.hashes(start, end).view(np.int64))
                yield pa.record_batch([key, pa.array(line.astype(np.int32)), hashes], ["key", "line", "hash"])

    return texts.mapInArrow(run, "key long, line int, hash long")


_PAIR = T.StructType(
    [T.StructField("line", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("digest", T.BinaryType())]
)


@F.arrow_udf(T.ArrayType(_PAIR))
def _pick(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The pairs of each text that begin at the wanted lines."""
    out = []
    for i, j, block in blocks(texts):
        start, end, of, line, behind = pairs(block)
        first = np.searchsorted(of, np.arange(len(block) + 1))
        for text, lines in enumerate(wanted.slice(i, j - i).to_pylist()):
            own = slice(first[text], first[text + 1])
            at = first[text] + np.flatnonzero(np.isin(line[own], lines))
            out.append(
                [
                    {"line": line[k], "end": behind[k], "digest": blake2b(block.data[start[k] : end[k]], digest_size=16).digest()}
                    for k in at
                ]
            )
    return pa.array(out, pa.list_(pa.struct([("line", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())])))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())]))
def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """Each text without the lines of its copies, and their number; lines of a first occurrence stay."""
    out = []
    for i, j, block in blocks(texts):
        start, end, of = block.lines()
        first = np.searchsorted(of, np.arange(len(block) + 1))
        for text, found in enumerate(repeated.slice(i, j - i).to_pylist()):
            a, b = start[first[text] : first[text + 1]], end[first[text] : first[text + 1]]
            keep = np.ones(len(a), bool)
            for pair in sorted(found, key=lambda p: not p["copy"]):
                keep[pair["line"] : pair["end"]] = not pair["copy"]
            if not (b > a)[keep].any():
                keep[:] = False
            rest = b"\n".join(block.data[x:y].tobytes() for x, y in zip(a[keep], b[keep], strict=True))
            out.append({"text": rest.decode(), "n": int(np.count_nonzero(~keep))})
    return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Shorten ``text`` by runs of two or more lines that occur earlier, and add ``n_removed``, the number of lines.

    Documents are ordered by doc_id (null first); the first occurrence of a run
    stays, also within a text. Texts without repeated runs are returned as they
    are, null included; a text that is all repeated becomes empty. Rows equal in
    doc_id and text are one document and keep the same. All columns are returned in
    their order; a column ``n_removed`` of the input is replaced.
    """
    own = [c for c in documents.columns if c != "n_removed"]
    keyed = documents.select(*own, F.xxhash64("doc_id", "text").alias("_key"))
    texts = keyed.select(F.col("_key").alias("key"), "doc_id", "text")
    found = cut_lineage(_pair_hashes(texts.select("key", "text")))
    place = F.struct("key", "line")
    several = found.groupBy("hash").agg(F.min(place).alias("_a"), F.max(place).alias("_b")).where("_a != _b").select("hash")
    wanted = found.join(several, "hash").groupBy("key").agg(F.collect_set("line").alias("lines"))
    candidates = cut_lineage(texts.join(wanted, "key").select("key", "doc_id", F.inline(_pick("text", "lines"))))
    place = F.struct("doc_id", "key", "line")
    first = candidates.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("_last")).where("first != _last")
    repeated = candidates.join(first.drop("_last"), "digest").withColumn("copy", ~F.col("first").eqNullSafe(place))
    repeated = repeated.groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("line", "end", "copy")).alias("_repeated"), F.max("copy").alias("_any")
    )
    rows = keyed.join(repeated.where("_any"), "_key", "left")
    # Texts without a copy don't go through Python, and the others do once, however the result is filtered.
    same = rows.where("_repeated is null").select(*own, F.lit(0).alias("n_removed"))
    changed = rows.where("_repeated is not null").withColumn("_new", _without.asNondeterministic()("text", "_repeated"))
    changed = changed.withColumn("text", F.col("_new.text")).select(*own, F.col("_new.n").alias("n_removed"))
    return same.union(changed)
