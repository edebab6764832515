"""Shards, dataset manifest and vector codes against plain versions; all rows are made up."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscore.llm import merkle, sharding, vector_codes


def shard_rows(spark, n):
    """Rows of which a third have no key; some are equal, and columns have names that the operator uses."""
    rows = [(None if i % 3 == 0 else i % 500, i % 7, "a") for i in range(n)]
    return spark.createDataFrame(rows, "key long, node int, shard string")


@pytest.mark.parametrize("n, slack", [(3000, 0.0), (3000, 0.2), (5, 0.0), (0, 0.0)])
def test_shards_hold_their_share_without_gaps(spark, n, slack):
    table = shard_rows(spark, n)
    dealt = sharding.assign_shards(table, ["key"], 8, slack).collect()
    assert Counter((r["key"], r["node"]) for r in dealt) == Counter((r["key"], r["node"]) for r in table.collect())
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max((len(s) for s in slots.values()), default=0) <= math.ceil(math.ceil(n * (1 + slack)) / 8)
    if not slack:
        assert min((len(slots[i]) for i in range(8)), default=0) >= n // 8


def test_ring_settles_like_a_queue_of_single_rows(spark):
    rng = random.Random(4)
    counts = [(i * 10, rng.randrange(3), rng.randrange(30)) for i in range(12)]
    total = sum(c for _, _, c in counts)
    spans = sharding.settle_ring(spark.createDataFrame(counts, "node int, shard int, rows long"), 3).collect()
    starts = defaultdict(list)
    for s in spans:
        starts[s["node"]].append((s["first"], s["shard"], s["slot"]))
    found = defaultdict(list)
    for node, home, rows in counts:
        for rank in range(rows):
            first, shard, slot = max(s for s in starts[node] if s[0] <= rank)
            found[shard].append(slot + rank - first)
            if first == 0 and shard != home:
                # A row leaves its own shard only if that is full of its own rows.
                assert sum(c for _, s, c in counts if s == home) > total // 3
    assert sorted(map(len, found.values())) == sorted(total // 3 + (i < total % 3) for i in range(3))
    assert all(sorted(s) == list(range(len(s))) for s in found.values())


def test_another_shard_moves_few_rows(spark):
    rows = spark.range(20_000)
    before = sharding.assign_shards(rows, ["id"], 20).select("id", F.col("shard").alias("old"))
    moved = before.join(sharding.assign_shards(rows, ["id"], 21), "id").where("old != shard").count()
    # Dealing by remainder would move 95% of them.
    assert moved < 0.2 * 20_000


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    sharding.write_shards(sharding.assign_shards(shard_rows(spark, 100), ["key"], 4), str(tmp_path / "s"))
    for i in range(4):
        assert [r["slot"] for r in spark.read.parquet(str(tmp_path / "s" / f"shard={i}")).orderBy("slot").collect()] == list(range(25))


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings (before, after) level by level."""
    proofs, places, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for proof, i in zip(proofs, places):
            start = i - i % 3
            proof.append(("".join(level[start:i]), "".join(level[i + 1 : start + 3])))
        places = [i // 3 for i in places]
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 4500, None: 5, "é": 1, "": 2188}, {"a": 1}, {}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    # Texts repeat, one doc_id is null, and every fifth row is offered with another text.
    rows = [(i if i else None, source, f"t{i % 50}", f"t{i % 50 + (i % 5 == 0)}") for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, other string").withColumn("at", F.lit("x"))
    hashes = [merkle.row_hash([F.col("doc_id"), F.col(c)]) for c in ("text", "other")]
    leaves = table.withColumn("leaf", hashes[0]).withColumn("offered", hashes[1])
    found = Counter(tuple(r) for r in merkle.manifest(leaves).collect())

    def leaf(i, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    sources = defaultdict(list)
    for i, source, text, other in rows:
        sources[source].append((i, leaf(i, text), leaf(i, other)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append(plain_tree([r[1] for r in sources[name]]))
    root, above = plain_tree([t[0] for t in trees]) if trees else (None, [])
    want = Counter()
    for name, (subroot, proofs), upper in zip(names, trees, above):
        for (i, own, offered), proof in zip(sources[name], proofs):
            for left, right in proof + upper:
                offered = digest(left, offered, right)
            siblings = "".join(left + right for left, right in proof + upper)
            want[i, own, subroot, root, siblings, offered, offered == root] += 1
    assert found == want


def plain_codes(vectors, entries, parts, rounds):
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            away = ((part[:, None] - book) ** 2).sum(2)
            nearest = away.argmin(1)
            for e in set(nearest.tolist()) if turn < rounds else ():
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + away.min(1)
        books.append(book)
    return np.array(codes).T.tolist(), error.tolist(), np.array(books)


@pytest.mark.parametrize("entries", [3, 16, 2000])
def test_codes_equal_plain_k_means(spark, entries):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(10, 8))
    vectors = [(middles[i % 10] + rng.normal(size=8) * 0.02).astype("f4").tolist() for i in range(900)]
    # Copies, and a coarse grid on which distances are often equal.
    vectors += [vectors[0]] * 40 + np.round(rng.normal(size=(200, 8))).tolist()
    odd = [None, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf"), *[0.0] * 7]]
    rows = [(i, i % 3 or None, v) for i, v in enumerate(vectors)] + [(-1 - i, 1, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>").withColumn("error", F.lit("x"))
    coded, books = vector_codes.compress(table.repartition(3), parts=2, entries=entries)
    codes, error, want = plain_codes(vectors, entries, 2, vector_codes.ROUNDS)
    assert books.tolist() == want.tolist()
    found = {r["vec_id"]: (r["label"], r["codes"], r["error"]) for r in coded.collect()}
    assert found == {i: (i % 3 or None, c, e) for i, (c, e) in enumerate(zip(codes, error))}
    near = vector_codes.restore(np.array(codes), books) - np.array(vectors)
    assert np.allclose((near**2).sum(1), np.array(error) / 1024**2, atol=0.02)


def test_codes_of_uneven_and_missing_vectors(spark):
    schema = "vec_id long, label int, vector array<double>"
    coded, _ = vector_codes.compress(spark.createDataFrame([(1, 1, [1.0] * 5), (2, 1, []), (3, 1, [1e300])], schema))
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(1, 0), (2, 0), (3, 0)]
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0


def test_most_points_are_settled_by_whole_balls():
    rng = np.random.default_rng(6)
    middles = rng.integers(-1000, 1000, (8, 6))
    points = np.repeat(middles, 200, axis=0) + rng.integers(-5, 5, (1600, 6))
    tree = vector_codes._load(vector_codes.store_tree(points))
    found = list(vector_codes.owners(tree, middles))
    assert sum(last - first for _, first, last, owner in found if isinstance(owner, int)) == 1600
    assert len(found) < 100
