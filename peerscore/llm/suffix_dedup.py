"""Passages of 50 or more words that occur more than once, by the 50-word windows around shared anchors.

Every window of 50 words has an anchor: the word among its first 25 whose next words
have the smallest hash. The choice depends on the window alone, so equal windows have
it at the same place, and 26 words from the anchor on, its head, lie in all of them.
The suffixes that begin at anchors are sorted by head and windows, so that equal ones
are neighbours, and those whose head occurs once are dropped. Of suffixes whose windows
are all equal, only the first is looked at further, and the others are copies of it.
Where such firsts share a head, the match extends to the left and right as far as their
windows agree. The first place of a repeated window is the original, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .spans import Texts, blocks, mix, shingles

MIN_WORDS = 50
WINDOW = 25
ANCHOR_WORDS = 8
HEAD = MIN_WORDS - WINDOW + 1


def _slide(values: np.ndarray, size: int, choose: np.ufunc, fill: int) -> np.ndarray:
    """Minimum or maximum of ``size`` values from each position on."""
    padded = np.concatenate([values, np.full(size, fill, np.uint64)])
    width = 1
    while width * 2 <= size:
        padded[:-width] = choose(padded[:-width], padded[width:])
        width *= 2
    return choose(padded[: len(values)], padded[size - width : size - width + len(values)])


@dataclass
class Anchors:
    """Anchors of several texts, each with the neighbouring windows that it belongs to.

    ``windows`` has the hashes of all windows in their order. Per anchor, ``first`` and
    ``n`` tell which are its own, ``start`` is the word of its text where they begin,
    and ``whole`` is a hash of all words in them.
    """

    of: np.ndarray
    head: np.ndarray
    whole: np.ndarray
    start: np.ndarray
    first: np.ndarray
    n: np.ndarray
    windows: np.ndarray


def anchors(texts: Texts) -> Anchors:
    """All anchors, in the order of the texts; none in texts with fewer than 50 words."""
    start, end, of = texts.words()
    words = texts.hashes(start, end)
    found, begins = shingles(words, of, HEAD)
    heads = np.zeros(len(words), np.uint64)
    heads[begins] = found
    # Two overlapping heads cover a window.
    at = np.flatnonzero(begins[: -(WINDOW - 1)] & begins[WINDOW - 1 :])
    windows = mix(heads[at] * np.uint64(3) + heads[at + WINDOW - 1])
    most = 2**64 - 1
    order = np.full(len(words), most, np.uint64)
    found, begins = shingles(words, of, ANCHOR_WORDS)
    order[begins] = found
    least = _slide(order, WINDOW, np.minimum, most)
    # Only words that are the least of some window can be anchors.
    above = _slide(np.concatenate([np.zeros(WINDOW - 1, np.uint64), least]), WINDOW, np.maximum, 0)[: len(words)]
    chosen = np.flatnonzero(above == order)
    place = np.searchsorted(chosen, at)
    while (other := order[chosen[place]] != least[at]).any():
        place += other
    first = np.flatnonzero(np.diff(place, prepend=-1))
    n = np.diff(first, append=len(at))
    # The first and the last window overlap, so they hold all words of those between them.
    whole = mix(mix(windows[first] * np.uint64(5) + windows[first + n - 1]) + n.astype(np.uint64))
    text = of[at[first]]
    return Anchors(text, heads[chosen[place[first]]], whole, at[first] - np.searchsorted(of, text), first, n, windows)


def _heads(texts: DataFrame) -> DataFrame:
    """(key, head, whole, start, n) of every anchor of a (key, text) table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, block in blocks(batch.column(1)):
                found = anchors(block)
                key = batch.column(0).take(pa.array(found.of + i))
                hashes = [pa.array(h.view(np.int64)) for h in (found.head, found.whole)]
                places = [pa.array(x.astype(np.int32)) for x in (found.start, found.n)]
                yield pa.record_batch([key, *hashes, *places], ["key", "head", "whole", "start", "n"])

    return texts.mapInArrow(run, "key long, head long, whole long, start int, n int")


_WINDOW = T.StructType(
    [T.StructField("hash", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("known", T.BooleanType())]
)


@F.arrow_udf(T.ArrayType(_WINDOW))
def _windows(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The windows of each text at the wanted anchors, given as structs (start, known).

    ``known`` tells that another place has all windows of the anchor.
    """
    out = []
    for i, j, block in blocks(texts):
        found = anchors(block)
        asked = wanted.slice(i, j - i)
        text = np.repeat(np.arange(len(block)), asked.value_lengths().to_numpy())
        asked = asked.flatten()
        at = np.searchsorted(found.of << 32 | found.start, text << 32 | asked.field("start").to_numpy())
        n = found.n[at]
        behind = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        fields = [
            pa.array(found.windows[np.repeat(found.first[at], n) + behind].view(np.int64)),
            pa.array((np.repeat(found.start[at], n) + behind).astype(np.int32)),
            pa.array(np.repeat(asked.field("known").to_numpy(zero_copy_only=False), n)),
        ]
        ends = np.searchsorted(np.repeat(text, n), np.arange(len(block) + 1)).astype(np.int32)
        out.append(pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, _WINDOW.names)))
    kinds = pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("known", pa.bool_())])
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(kinds))


_SPAN = T.StructType(
    [T.StructField("start_word", T.LongType()), T.StructField("end_word", T.LongType()), T.StructField("copy", T.BooleanType())]
)


@F.arrow_udf(T.ArrayType(_SPAN))
def _spans(matches: pa.Array) -> pa.Array:
    """Join the matches (start_word, end_word, copy) of each text to spans of originals and of copies.

    Words that lie in both belong to the original, so that it stays whole.
    """
    sizes, parts = [0], []
    every = matches.flatten()
    columns = [every.field(c).to_numpy(zero_copy_only=False) for c in _SPAN.names]
    ends = np.cumsum(matches.value_lengths().to_numpy())
    for a, b in zip([0, *ends[:-1]], ends, strict=True):
        start, end, copy = (c[a:b] for c in columns)
        low, size = start.min(), end.max() - start.min() + 1

        def inside(chosen: np.ndarray) -> np.ndarray:
            opened = np.bincount(start[chosen] - low, minlength=size)
            return np.cumsum(opened - np.bincount(end[chosen] - low, minlength=size)) > 0

        kind = np.where(inside(~copy), 2, inside(copy))
        change = np.flatnonzero(np.diff(kind, prepend=0))
        first = change[kind[change] > 0]
        parts.append((first + low, change[np.searchsorted(change, first) + 1] + low, kind[first] == 1))
        sizes.append(len(first))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [[]] * 3
    fields = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_()), strict=True)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(fields, _SPAN.names))


def _compared(rows: DataFrame, *by: str) -> DataFrame:
    """Sort rows (key, start) that are equal in ``by``, and add whether others are equal (``several``) and come first (``copy``)."""
    equal = Window.partitionBy(*by)
    several = [F.min(c).over(equal) != F.max(c).over(equal) for c in ("key", "start")]
    return rows.withColumn("copy", F.rank().over(equal.orderBy("key", "start")) > 1).withColumn("several", several[0] | several[1])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Word spans of passages of at least 50 words that occur elsewhere, in this or another text.

    Needs ``doc_id`` and ``text``; returns (doc_id, start_word, end_word, copy) with the
    end exclusive, and no row for texts without such passages (null and empty ones
    among them). ``copy`` is true for words to remove: another place holds them too,
    in a passage that stays whole. Words to keep and words to remove have spans of their
    own, also where they touch. Words are compared with their case. Rows equal in doc_id
    and text are one document.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    # One shuffle by head serves all comparisons of anchors.
    suffixes = _compared(_heads(texts.select("key", "text")).repartition("head"), "head", "whole")
    head = Window.partitionBy("head")
    suffixes = suffixes.withColumn("differ", F.min("whole").over(head) != F.max("whole").over(head))
    suffixes = cut_lineage(suffixes.where("several or differ").select("key", "start", "n", "copy", "several", "differ"))

    # The first of equal anchors stays, or is compared window by window where others share the head only.
    wanted = suffixes.where("differ and not copy").groupBy("key")
    wanted = wanted.agg(F.collect_set(F.struct("start", F.col("several").alias("known"))).alias("wanted"))
    windows = texts.join(wanted, "key").select("key", F.inline(_windows("text", "wanted")))
    known = F.max("known").over(Window.partitionBy("hash"))
    windows = _compared(windows, "hash").withColumn("known", known).where("several or known")

    matches = (
        suffixes.where("copy or not differ")
        .select("key", "start", "n", "copy")
        .union(windows.select("key", "start", F.lit(1), "copy"))
        .select("key", F.col("start").alias("start_word"), (F.col("start") + F.col("n") + MIN_WORDS - 1).alias("end_word"), "copy")
    )
    matches = matches.groupBy("key").agg(F.collect_list(F.struct("start_word", "end_word", "copy")).alias("matches"))
    spans = matches.select("key", F.inline(_spans("matches")))
    ids = texts.select("key", "doc_id").distinct()
    return ids.join(spans, "key").select("doc_id", "start_word", "end_word", "copy")
