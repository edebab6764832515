"""Best-fit packing of token sequences into training sequences of a fixed size.

Each sequence is filled by the minimum-bin-slack rule: it takes the longest piece
left, and a subset-sum search over the lengths still available finds the fullest
combination for the rest. Pieces of one length are interchangeable, so the search
runs on the number of pieces per length (at most ``capacity`` numbers, whatever
the corpus size), and one combination serves as many sequences as the numbers
allow. Spark then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

CAPACITY = 1024
RANK_GROUP = 50_000


def cut_pieces(ids: Column, capacity: int = CAPACITY) -> Column:
    """Pieces of a binary id column: structs (piece, start, length, ids).

    Texts within ``capacity`` stay whole. A longer one is cut into pieces of
    exactly ``capacity`` ids, of which only the first may be shorter.
    """
    total = F.octet_length(ids).cast("long") / F.lit(4)
    first = ((total - 1) % capacity + 1).cast("long")

    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0).cast("long")).otherwise(first + (i - 1) * capacity)
        length = F.when(i == 0, first).otherwise(F.lit(capacity).cast("long"))
        part = F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(i.cast("int").alias("piece"), start.alias("start"), length.alias("length"), part.alias("ids"))

    return F.transform(F.sequence(F.lit(0).cast("long"), F.ceil(total / capacity) - 1), piece)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum is the largest that fits into ``room``.

    ``reach`` has bit ``s`` set if some combination adds up to ``s``. Copies are
    offered in doubling lots, and the lots are retraced to find the combination.
    """
    reach, mask, lots = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left and not reach >> room:
            lot = min(lot, left)
            lots.append((length, lot, reach))
            reach |= (reach << (length * lot)) & mask
            left, lot = left - lot, lot * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, lot, before in reversed(lots):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + lot
            total -= length * lot
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences until nothing is left: (how many sequences, copies of each length in one)."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = fullest(counts, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in taken.items())
        for k, n in taken.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        plan.append((times, taken))
    return plan


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``keys`` name the columns that tell pieces apart; they decide which of several
    pieces of one length goes where, so reruns agree. Rows that are equal in all
    keys are still packed one by one, and null keys are ordinary values. All other
    columns are kept. The input is read more than once and should be materialised.
    An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, ranked, sequences = [], dict.fromkeys(counts, 0), 0
    for times, taken in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(taken.items(), reverse=True):
            end = ranked[length] + copies * times
            slots.append((length, ranked[length], end, copies, sequences, offset))
            ranked[length], offset = end, offset + copies * length
        sequences += times
    places = spark.createDataFrame(
        slots, "_length long, _from long, _to long, _copies long, _sequence long, _offset long"
    )
    groups = sum(counts.values()) // RANK_GROUP + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)) - 1
    ranks = dealt.withColumn("_own", own).join(sizes.withColumn("_before", before).drop("count"), ["length", "_group"])
    rank = F.col("_own") + F.col("_before")
    at = F.col("_rank") - F.col("_from")
    return (
        ranks.withColumn("_rank", rank)
        .join(
            # At most a few slots for each of the `capacity` lengths, however many pieces there are.
            F.broadcast(places),
            (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
        )
        .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_copies")))
        .withColumn("offset", F.col("_offset") + at % F.col("_copies") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    documents: DataFrame, ids: Column, capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """Cut the ids of documents into pieces and pack them.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and, with
    ``keep_ids``, the ids themselves (binary, little-endian unsigned 32-bit).
    Null and repeated doc_ids are kept, each row packed on its own. Other columns
    of ``documents`` are left out.
    """
    cut = documents.select("doc_id", ids.alias("_ids")).select("doc_id", F.inline(cut_pieces(F.col("_ids"), capacity)))
    pieces = cut.withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        pieces = pieces.drop("ids")
    return pack(cut_lineage(pieces), ["doc_id", "piece", "ids_crc32"], capacity)
