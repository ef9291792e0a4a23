"""Shards of near equal size for training jobs that read one shard per worker.

Documents are put in the order of a hash of their text, so equal texts stand together and
stay in one shard. The smallest shard capacity that is enough for a partition of this order
into contiguous shards is found by binary search; filling shards one after the other checks
each capacity tried."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.numbering import number_rows
from fieldkit.llm.scratch import saved
from fieldkit.sources.tables import load

SHARDS = 40
GROUPS = 1 << 16
ROW_BYTES = 16


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` contiguous parts whose largest sum is as small as possible.

    Returns the first index of every part. Within that bound the cuts lie as near to even
    shares as they can, so that the last part is not left with the rest."""
    upto = [0, *accumulate(sizes)]
    total, n = upto[-1], len(sizes)

    def following(start: int, capacity: int) -> int:
        return min(bisect_right(upto, upto[start] + capacity) - 1, n)

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = following(at, capacity)
        return at == n

    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)

    earliest = [n]  # latest shards first: the least start from which the rest still fits
    for _ in range(shards - 1):
        end = upto[earliest[-1]]
        earliest.append(bisect_right(upto, end - low - 1))
    earliest.reverse()  # earliest[j]: least end of part j
    cuts = [0]
    for part in range(shards - 1):
        share = total * (part + 1) // shards
        near = bisect_right(upto, share) - 1
        near += near < n and upto[near + 1] - share < share - upto[near]
        cuts.append(max(cuts[-1], earliest[part], min(near, following(cuts[-1], low))))
    return cuts


def shard_map(groups: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of the groups too large for an even share, which get one of their own, and the first
    group of each other shard."""
    alone: dict[int, int] = {}
    left = sum(groups.values())
    for group, size in sorted(groups.items(), key=lambda x: (-x[1], x[0])):
        free = shards - len(alone)
        if free < 2 or size * free <= left:
            break
        alone[group] = free - 1
        left -= size
    rest = sorted(g for g in groups if g not in alone)
    cuts = minimax_cuts([groups[g] for g in rest], shards - len(alone))
    return alone, [rest[c] if c < len(rest) else GROUPS for c in cuts]


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 length and 16 bytes for the row; a null text has no bytes.
    The law is ``bytes``: shards are near equal in size. The order's atomic groups are its
    65,536 hash values, each with all copies of its texts; their sizes are all that the
    driver sees. A group over an even share has a shard of its own. Slots number a shard's rows
    from 0. ``grown_shard`` is null, since another shard count moves rows between shards."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")), "sizes")
    groups = {g: n for g, n in rows.groupBy("group").agg(F.sum("size")).collect()}
    alone, first = shard_map(groups, shards)
    shard = F.lit(-1)
    for group in first:
        shard = shard + (F.col("group") >= group).cast("int")
    for group, own in alone.items():
        shard = F.when(F.col("group") == group, own).otherwise(shard)
    placed = number_rows(rows.withColumn("shard", shard), ["shard"], ["doc_id", "group", "size"], "slot", cells=256)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards."""
    return balanced_shards(load(spark, tables, "documents", ["doc_id", "text"]))
