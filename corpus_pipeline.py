"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps,
with their columns; the last one returns the place of every piece of text in the
training sequences. ``run`` writes each stage's result and reads it for the next.
Documents may have further columns of any name; all stages but the last keep them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscore.llm import jaccard, line_dedup, mixing, packing, quality
from peerscore.llm.tokens import token_ids
from peerscore.session import scratch_path
from peerscore.sources.tables import load

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Carry columns that the stage doesn't know in a struct, so that their names can't clash with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, base_dir)
        known = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*known, F.struct(*[docs[f"`{c}`"] for c in others]).alias("_others"))
        kept = stage(spark, packed, base_dir)
        return kept.select(*[kept["_others"][c].alias(c) if c in others else kept[c] for c in docs.columns])

    return run_stage


@keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the counts or lie outside their language's perplexity band."""
    return quality.assess(docs).where("kept").select(*docs.columns)


@keeps_columns
def repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier, and documents of which nothing is left."""
    shortened = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or text != ''")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shortened.withColumn("n_chars", length.cast("long")).select(*docs.columns)


@keeps_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return jaccard.keep_one_of_each_group(docs)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target sizes."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix(sized, ["doc_id", "source", "size"])
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokens of all documents in as few sequences of 1,024 as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, token_ids(spark, F.col("text"), tokenizer), keep_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
