"""Quality rules: counts of words, symbols and repeats, and an n-gram perplexity band per language.

The language model is a modified Kneser-Ney model of four neighbouring bytes, which
knows the spelling of every language in the corpus and needs no word list. Letters of
all scripts stay apart; only case, the value of digits and the kind of rare marks are
left out. Spark counts the four-grams over all texts; text in natural languages has some
hundred thousand different ones, so the model fits into every task as sorted arrays. A
text is rejected when its perplexity lies outside the band of its language: above it are
garbled texts, below it texts that repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .small import broadcast_if_small
from .spans import Texts, blocks, mix, shingles

#: Different four-grams that a task holds before it hands their counts on.
HELD_FOURGRAMS = 1 << 20
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
BAND_WIDTH = 1.0
MIN_SPREAD = 0.03
SHORT_TEXT_NOISE = 1.5


def _plain_bytes() -> np.ndarray:
    """Each byte as the model sees it: A-Z as a-z, and one byte each for digits, white space and rare marks."""
    table = np.arange(256, dtype=np.uint32)
    table[:48] = table[58:65] = table[91:97] = table[123:128] = ord("#")
    table[[9, 10, 11, 12, 13, 32]] = ord(" ")
    table[48:58] = ord("0")
    table[65:91] = table[97:123]
    for mark in b".,'-!":
        table[mark] = mark
    return table


_PLAIN = _plain_bytes()
_MARK = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _fourgrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Key of the four bytes that begin at each position, and whether they lie in one text."""
    s = _PLAIN[texts.data]
    if len(s) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    keys = s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]
    whole = np.ones(len(s) + 1, bool)
    for back in (1, 2, 3):
        whole[np.maximum(texts.starts[1:] - back, 0)] = False
    return keys, whole[: len(keys)]


def count_fourgrams(texts: DataFrame) -> DataFrame:
    """Occurrences of every four-gram key in all rows of a one-column text table."""

    def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return found, np.bincount(place, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)

    def rows(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        found, n = total(parts)
        for i in range(0, len(found), 1 << 16):
            part = slice(i, i + (1 << 16))
            yield pa.record_batch([pa.array(found[part].astype(np.int64)), pa.array(n[part])], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                keys, whole = _fourgrams(block)
                parts.append(np.unique(keys[whole], return_counts=True))
                held += len(parts[-1][0])
                if held > 2 * HELD_FOURGRAMS:
                    parts = [total(parts)]
                    held = len(parts[0][0])
                    if held > HELD_FOURGRAMS:
                        yield from rows(parts)
                        parts, held = [], 0
        if parts:
            yield from rows(parts)

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Sequences of one length: the probability of each one's last byte, and the weight each context leaves to shorter ones."""

    keys: np.ndarray
    known: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


@dataclass
class KneserNey:
    """Probability of the last byte of a four-gram after the others; ``levels`` begin with single bytes."""

    levels: list[Level]

    def probability(self, keys: np.ndarray, length: int | None = None) -> np.ndarray:
        """Look up the last ``length`` bytes of each key (all levels if not given), and unseen ones by fewer bytes."""
        length = len(self.levels) if length is None else length
        if not length:
            return np.full(len(keys), 1 / 256)
        level = self.levels[length - 1]
        keys = keys & np.uint32((1 << 8 * length) - 1)
        at, seen = _find(level.keys, keys)
        out = level.known[at]
        if not seen.all():
            other = keys[~seen]
            at, met = _find(level.contexts, other >> 8)
            out[~seen] = np.where(met, level.left[at], 1) * self.probability(other, length - 1)
        return out


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in an ascending array, and whether it is there."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discount of counts 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (np.count_nonzero(n == k) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _level(keys: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> Level:
    """Interpolate the discounted counts of ascending keys with the shorter model's probabilities."""
    off = _discounts(n)[np.minimum(n, 3)]
    contexts, start, of = np.unique(keys >> 8, return_index=True, return_inverse=True)
    total = np.add.reduceat(n, start)
    left = np.add.reduceat(off, start) / total
    return Level(keys, (n - off) / total[of] + left[of] * shorter, contexts, left)


def fit(keys: np.ndarray, n: np.ndarray) -> KneserNey:
    """Fit the model to four-gram counts. Shorter models count in how many contexts a sequence occurs."""
    model = KneserNey([])
    if not len(keys):
        return model
    order = np.argsort(keys)
    counts = [(keys[order].astype(np.uint32), n[order])]
    for length in (3, 2, 1):
        counts.append(np.unique(counts[-1][0] & np.uint32((1 << 8 * length) - 1), return_counts=True))
    for found, times in reversed(counts):
        model.levels.append(_level(found, times, model.probability(found)))
    return model


def fit_corpus(documents: DataFrame) -> KneserNey:
    """The model of all texts of a corpus; one count per different four-gram comes to Spark's driver."""
    counts = count_fourgrams(documents.select("text")).toArrow()
    return fit(counts["key"].to_numpy(), counts["n"].to_numpy())


def log_perplexity(text: Column, model: KneserNey, documents: DataFrame) -> Column:
    """Mean negative log probability of the characters of a text; null below four bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, _, block in blocks(texts):
            keys, whole = _fourgrams(block)
            found, place = np.unique(keys, return_inverse=True)
            sums = np.concatenate([[0], np.cumsum(np.where(whole, np.log(shared.value.probability(found))[place], 0))])
            a, b = (np.minimum(x, len(keys)) for x in (block.starts[:-1], block.starts[1:]))
            count = np.maximum(np.diff(block.starts) - 3, 0)
            out.append(np.divide(sums[a] - sums[b], count, out=np.full(len(block), np.nan), where=count > 0))
        return pa.array(np.concatenate(out), from_pandas=True)

    return score(text)


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in _MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """Counts of a text: words, their characters, symbol characters, repeated lines and repeated words.

    A line counts as repeated when it has a word and equals an earlier line. A word
    counts as repeated when it lies in a run of eight words found twice or more.
    """
    out = []
    for _, _, block in blocks(texts):
        n = len(block)
        start, end, of = block.words()
        characters = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
        runs, begins = shingles(block.hashes(start, end), of, REPEAT_WINDOW)
        at = np.flatnonzero(begins)
        again = at[_repeated(runs ^ mix(of[at].astype(np.uint64)))]
        cover = np.bincount(again, minlength=len(start) + 1) - np.bincount(
            again + REPEAT_WINDOW, minlength=len(start) + 1
        )[: len(start) + 1]
        covered = np.cumsum(cover)[: len(start)] > 0
        a, b, line_of = block.lines()
        worded = np.searchsorted(start, a) < np.searchsorted(start, b)
        a, b, line_of = a[worded], b[worded], line_of[worded]
        lines = block.hashes(a, b) ^ mix(line_of.astype(np.uint64))
        first = np.zeros(len(lines), bool)
        first[np.unique(lines, return_index=True)[1]] = True
        out.append(
            [
                np.bincount(of, minlength=n),
                np.bincount(of, characters[end] - characters[start], n).astype(np.int64),
                block.per_text(_MARK[block.data]),
                np.bincount(line_of[~first], minlength=n),
                np.bincount(of[covered], minlength=n),
            ]
        )
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)] or [[]] * len(_MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _MEASURES)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, place, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[place] > 1


def perplexity_bands(documents: DataFrame, model: KneserNey) -> DataFrame:
    """Lowest and highest usual log perplexity of each language (null is a language too).

    The band reaches ``BAND_WIDTH`` times the distance between the quartiles beyond
    them, with ``MIN_SPREAD`` as the least distance. Copies of a text count once, so
    that a text with many copies doesn't set its language's band.
    """
    scored = documents.select("lang", log_perplexity(F.col("text"), model, documents).alias("score")).distinct()
    q = scored.groupBy("lang").agg(F.percentile_approx("score", [0.25, 0.75], 1000).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    reach = F.greatest(high - low, F.lit(MIN_SPREAD)) * BAND_WIDTH
    return q.select(F.col("lang").alias("_lang"), (low - reach).alias("lowest"), (high + reach).alias("highest"))


def assess(documents: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed``, ``log_perplexity`` and ``kept`` to documents, all their columns included.

    A text fails the base rules with fewer than 20 words or with over 30 percent of
    its words in repeats; null texts have no words and fail. Any other text is kept
    if its log perplexity is within its language's band, widened for short texts by
    ``SHORT_TEXT_NOISE`` over the square root of their bytes, as means of few
    characters vary more. Columns of ``documents`` whose names clash with the added
    ones are replaced.
    """
    model = fit_corpus(documents)
    bands = broadcast_if_small(perplexity_bands(documents, model))
    added = [*_MEASURES, "base_failed", "log_perplexity", "kept"]
    # Spark may not repeat a function marked like this where the result is filtered.
    once = measures.asNondeterministic()
    rows = documents.select(
        *[c for c in documents.columns if c not in added],
        once(F.coalesce("text", F.lit(""))).alias("_m"),
        (SHORT_TEXT_NOISE / F.sqrt(F.greatest(F.octet_length("text"), F.lit(1)))).alias("_noise"),
        log_perplexity(F.col("text"), model, documents).alias("log_perplexity"),
    )
    failed = (F.col("_m.n_words") < MIN_WORDS) | (
        F.col("_m.n_repeat_words") * 100 > F.col("_m.n_words") * MAX_REPEAT_PERCENT
    )
    noise = F.col("_noise")
    inside = F.col("log_perplexity").between(F.col("lowest") - noise, F.col("highest") + noise)
    return (
        rows.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(True)))
        .select(*rows.columns[:-3], "_m.*", "base_failed", "log_perplexity", "kept")
    )
