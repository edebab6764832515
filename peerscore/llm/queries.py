"""The corpus operators applied to whole tables of a folder, one function each.

Each takes ``(spark, base_dir)`` and returns one row per document or vector, with
digests of what its operator makes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from ..sources.tables import load
from . import embedding_dedup, interpolation, jaccard, merkle, mixing, packing, quality, sharding, suffix_dedup, token_files
from . import line_dedup as repeated_lines
from . import personal_data as pii
from . import vector_codes as codes
from .small import broadcast_if_small
from .tokens import token_ids


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1,024 tokens."""
    ids = token_ids(spark, F.col("text"), _tokenizer())
    return packing.pack_documents(load(spark, base_dir, "documents"), ids, keep_ids=False)


def write_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to files, and return start, length and checksum of each from them."""
    path = scratch_path(spark, "tokens")
    ids = token_ids(spark, F.col("text"), _tokenizer(), as_list=True)
    token_files.write_token_files(load(spark, base_dir, "documents"), ids, path)
    tokens = spark.read.parquet(path).select(
        "doc_id", "position", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )
    return token_files.token_starts(tokens).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = load(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return quality.assess(documents).drop("text", "lang")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of e-mail addresses, IP addresses, card, phone and other personal numbers."""
    found = pii.find_personal_data(load(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[pii.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in pii.BASE_KINDS],
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(F.col("spans")).alias("spans"),
    )


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    documents = load(spark, base_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(cut_lineage(sized), ["doc_id", "source", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set size and group of every document, grouped by shared five-word shingles."""
    return jaccard.jaccard_components(load(spark, base_dir, "documents"))


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that occur earlier in the corpus."""
    documents = load(spark, base_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(documents)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every vector, compared with all others of its label."""
    return embedding_dedup.near_duplicates(load(spark, base_dir, "embeddings"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document; one in seven is held out by its number's checksum."""
    documents = load(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return interpolation.score_documents(documents, held_out)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all passages of at least 50 words that occur more than once in the corpus."""
    return suffix_dedup.repeated_passages(load(spark, base_dir, "documents"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document among 40, and its slot there; shards differ by at most one document."""
    text = F.coalesce("text", F.lit(""))
    documents = load(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(cut_lineage(documents), ["doc_id"], shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashes and proofs of all documents, checked against texts of which half have lost their line breaks."""
    one_line = F.replace("text", F.lit("\n"), F.lit(""))
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, one_line).otherwise(F.col("text"))
    known = ["doc_id", "source", "lang", "n_chars"]
    leaves = load(spark, base_dir, "documents").select(
        "doc_id",
        "source",
        merkle.row_hash(map(F.col, [*known, "text"])).alias("leaf"),
        merkle.row_hash([*map(F.col, known), changed]).alias("offered"),
    )
    return merkle.manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified"
    )


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    vectors = load(spark, base_dir, "embeddings").withColumnRenamed("embedding", "vector")
    coded, codebooks = codes.compress(vectors)
    coded = cut_lineage(coded)
    errors = broadcast_if_small(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    listed = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.sha2(F.lit(listed), 256).alias("codebooks_sha256")
    )
