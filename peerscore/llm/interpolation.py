"""Scores of texts under a word model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its share after the word before it,
its share in the training texts, and an even share. The weights depend on how often
the word before was seen, in buckets of doubling width, and expectation-maximisation
learns them from the training texts, where each word is left out of the counts that
predict it. Held-out texts are scored only.

Word and pair counts grow with the corpus, so no task ever holds all of them. Texts
are gathered into blocks of a few megabytes. A block asks for the totals of the
distinct words and pairs it contains: their hashes go out in one row per block and
range of hashes, are added up range by range, and the totals come back in the same
order. A very frequent word costs each block one number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .spans import Texts, blocks, mix

BLOCK_BYTES = 6 << 20
RANGE_BYTES = 12 << 20
STEPS = 4
ROUNDS = 100
_END = np.uint64(0x1D8E4E27C47D124F)


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def _expand(data: bytes, size: int, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def write_blocks(documents: DataFrame, path: str) -> DataFrame:
    """Gather (doc_id, held_out, text) into rows of several compressed texts, training and held-out ones apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        waiting: dict[bool, list] = {False: [], True: []}

        def row(held: bool) -> pa.RecordBatch:
            ids, parts = zip(*waiting[held], strict=True)
            lengths = np.concatenate([np.diff(p.starts) for p in parts]).astype(np.int64)
            data = np.concatenate([p.data for p in parts])
            waiting[held] = []
            return pa.record_batch(
                [
                    pa.array([task << 32 | number]),
                    pa.array([held]),
                    pa.array([pa.concat_arrays(ids)], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([_compress(data)], pa.binary()),
                ],
                ["block", "held_out", "doc_id", "lengths", "data"],
            )

        for batch in batches:
            for held in (False, True):
                part = batch.filter(pa.compute.equal(batch.column(1), held))
                for i, j, block in blocks(part.column(2), block_bytes=BLOCK_BYTES // 4):
                    waiting[held].append((part.column(0).slice(i, j - i), block))
                    if sum(len(p.data) for _, p in waiting[held]) > BLOCK_BYTES:
                        yield row(held)
                        number += 1
        for held in (False, True):
            if waiting[held]:
                yield row(held)
                number += 1

    schema = "block long, held_out boolean, doc_id array<long>, lengths array<long>, data binary"
    # A row holds megabytes, and Spark keeps a whole row group in memory while it writes.
    blocks_of_text = documents.mapInArrow(run, schema).write.option("compression", "none")
    blocks_of_text.option("parquet.block.size", str(16 << 20)).option("parquet.enable.dictionary", "false").parquet(path)
    return documents.sparkSession.read.parquet(path)


@dataclass
class Grams:
    """Tokens of a block (the words of each text and an end) as places in its sorted distinct words and pairs."""

    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    ends: np.ndarray


def _grams(data: bytes, lengths: np.ndarray) -> Grams:
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    data = _expand(data, int(starts[-1]), "u1")
    tokens, ends, size, i = [], [], 0, 0
    while i < len(lengths):
        # Hashing needs several numbers per byte, so it runs on parts of a block.
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + (2 << 20), "right")) - 1)
        texts = Texts(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], lower=True)
        start, end, of = texts.words()
        found = np.full(len(start) + len(texts), _END)
        found[np.arange(len(start)) + of] = texts.hashes(start, end)
        tokens.append(found)
        ends.append(np.cumsum(np.bincount(of, minlength=len(texts)) + 1) + size)
        size, i = size + len(found), j
    tokens, ends = np.concatenate(tokens), np.concatenate(ends)
    # A text begins after the end of another, so the end also stands for what comes before a first word.
    before = np.concatenate([[_END], tokens[:-1]])
    words, word = np.unique(tokens, return_inverse=True)
    pairs, pair = np.unique(mix(before * np.uint64(3) + tokens), return_inverse=True)
    return Grams(words, pairs, word, pair, np.concatenate([[np.searchsorted(words, _END)], word[:-1]]), ends)


def _range_starts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2^bits ranges of sorted keys begins, and the end."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))


def _requests(table: DataFrame, bits: int) -> DataFrame:
    """Distinct hashes of each block by range, six bytes each behind the range's own bits, and their training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                grams = _grams(r["data"], np.array(r["lengths"]))
                for kind, keys, place in ((1, grams.words, grams.word), (2, grams.pairs, grams.pair)):
                    n = np.zeros(len(keys), "<u4") if r["held_out"] else np.bincount(place, minlength=len(keys)).astype("<u4")
                    short = (keys << np.uint64(bits)).astype(">u8").view("u1").reshape(-1, 8)[:, :6]
                    at = _range_starts(keys, bits)
                    used = np.flatnonzero(np.diff(at))
                    yield pa.record_batch(
                        [
                            pa.array(np.full(len(used), kind, np.int32)),
                            pa.array(used.astype(np.int32)),
                            pa.array(np.full(len(used), r["block"])),
                            pa.array([short[at[k] : at[k + 1]].tobytes() for k in used], pa.binary()),
                            pa.array([_compress(n[at[k] : at[k + 1]]) for k in used], pa.binary()),
                        ],
                        ["kind", "range", "block", "keys", "n"],
                    )

    return table.select("block", "held_out", "lengths", "data").mapInArrow(
        run, "kind int, range int, block long, keys binary, n binary"
    )


def _total(asked: pa.Table) -> pa.Table:
    """Add up the counts of one range of hashes and answer every block in the order of its keys."""
    keys = [np.frombuffer(k.as_py(), "u1").reshape(-1, 6) for k in asked["keys"]]
    sizes = [len(k) for k in keys]
    wide = np.zeros((sum(sizes), 8), "u1")
    wide[:, 2:] = np.concatenate(keys)
    n = np.concatenate([_expand(c.as_py(), size, "<u4") for c, size in zip(asked["n"], sizes, strict=True)])
    found, place = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True)
    totals = np.bincount(place, n, len(found)).astype("<i8")
    answers = np.split(totals[place], np.cumsum(sizes)[:-1])
    once = np.zeros(len(sizes), np.int64)
    once[0] = 1
    return pa.table(
        {
            "kind": asked["kind"],
            "range": asked["range"],
            "block": asked["block"],
            "totals": pa.array([_compress(a) for a in answers], pa.binary()),
            "types": once * np.count_nonzero(totals),
            "tokens": once * int(totals.sum()),
        }
    )


@dataclass
class Estimates:
    """Per token: training counts of the word, of the word before it and of the pair."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def _estimates(grams: Grams, answers: pa.Table, bits: int) -> Estimates:
    totals = {}
    for kind, keys in ((1, grams.words), (2, grams.pairs)):
        totals[kind] = np.zeros(len(keys), np.int64)
        at = _range_starts(keys, bits)
        own = answers.filter(pa.compute.equal(answers["kind"], kind))
        for k, data in zip(own["range"].to_pylist(), own["totals"], strict=True):
            totals[kind][at[k] : at[k + 1]] = _expand(data.as_py(), int(at[k + 1] - at[k]), "<i8")
    return Estimates(totals[1][grams.word], totals[1][grams.before], totals[2][grams.pair])


def bucket(before: np.ndarray) -> np.ndarray:
    """Bucket of a context by how often it was seen: 0, 1, 2-3, 4-7 and so on."""
    return np.frexp(before.astype(np.float64))[1]


def fit_weights(cells: np.ndarray, counts: np.ndarray, even: float) -> np.ndarray:
    """Weights of pair, word and even share for every bucket, by expectation-maximisation.

    ``cells`` has a row (bucket, pair step, word step) for each kind of left-out token
    and ``counts`` how many there are. A step is a negative logarithm to the base 2 in
    units of 1 / STEPS, or -1 for a probability of 0. Buckets without tokens get the
    weights of all buckets together, and without any token only the even share counts.
    """

    def learn(rows: np.ndarray) -> np.ndarray:
        p = np.where(cells[rows, 1:] < 0, 0.0, 2.0 ** (-cells[rows, 1:] / STEPS))
        p = np.column_stack([p, np.full(len(p), even)])
        weights = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            share = p * weights
            weights = counts[rows] @ (share / share.sum(axis=1, keepdims=True)) / counts[rows].sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    if not len(cells):
        return np.tile([0.0, 0.0, 1.0], (65, 1))
    out = np.tile(learn(np.ones(len(cells), bool)), (65, 1))
    for b in np.unique(cells[:, 0]):
        out[b] = learn(cells[:, 0] == b)
    return out


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, under the interpolated model and under single words with add-one counts.

    Needs ``doc_id`` and ``text``; rows where ``held_out`` is true are neither
    counted nor used for the weights. Words ignore the case of A to Z, and each text ends with a token
    of its own; null and empty texts have that token only. Returns (doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score), one row per input row.
    Without training texts every token has an even share.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    table = write_blocks(rows, scratch_path(spark, "text-blocks"))
    size = table.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    bits = max(3, int(size / RANGE_BYTES).bit_length())
    path = scratch_path(spark, "gram-totals")
    _requests(table, bits).groupBy("kind", "range").applyInArrow(
        _total, "kind int, range int, block long, totals binary, types long, tokens long"
    ).write.option("compression", "none").parquet(path)
    answers = spark.read.parquet(path)
    types, tokens = answers.where("kind = 1").agg(F.sum("types"), F.sum("tokens")).first()
    types, tokens = types or 0, tokens or 0
    even = 1 / (types + 1)
    answers = answers.select("block", "kind", "range", "totals")

    def looked_up(block: pa.Table, answer: pa.Table) -> tuple[dict, Grams, Estimates]:
        row = block.to_pylist()[0]
        grams = _grams(row["data"], np.array(row["lengths"]))
        return row, grams, _estimates(grams, answer, bits)

    def shares(found: Estimates) -> tuple[np.ndarray, np.ndarray]:
        return found.pair / np.maximum(found.before, 1), found.word / max(tokens, 1)

    def left_out_cells(block: pa.Table, answer: pa.Table) -> pa.Table:
        _, _, found = looked_up(block, answer)
        found = Estimates(found.word - 1, found.before - 1, found.pair - 1)
        steps = [np.where(p > 0, np.rint(-STEPS * np.log2(np.maximum(p, 1e-300))), -1) for p in shares(found)]
        cells, n = np.unique(np.column_stack([bucket(found.before), *steps]).astype(np.int32), axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": n})

    # At most a few hundred steps in each direction and 64 buckets, however many tokens there are.
    cells = (
        table.where("not held_out")
        .groupBy("block")
        .cogroup(answers.join(table.where("not held_out").select("block"), "block", "left_semi").groupBy("block"))
        .applyInArrow(left_out_cells, "bucket int, pair int, word int, n long")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    weights = fit_weights(np.column_stack([cells[c].to_numpy() for c in ("bucket", "pair", "word")]), cells["n"].to_numpy(), even)

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row, grams, found = looked_up(block, answer)
        by_pair, by_word = shares(found)
        w = weights[bucket(found.before)]
        model = np.log10(w[:, 0] * by_pair + w[:, 1] * by_word + w[:, 2] * even)
        base = np.log10((found.word + 1) / (tokens + types + 1))
        first = np.concatenate([[0], grams.ends[:-1]])
        return pa.table(
            {
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "held_out": pa.array([row["held_out"]] * len(first)),
                "n_tokens": grams.ends - first,
                "n_known": np.add.reduceat((found.word > 0).astype(np.int64), first),
                "train_tokens": np.full(len(first), tokens),
                "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(model, first),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return table.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
