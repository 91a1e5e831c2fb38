"""Dealing documents to shards of nearly equal size by differencing (Karmarkar-Karp).

Documents with one text form a group that stays together.  Differencing starts with one
partial partition per group - the group in one part, the other parts empty - and again and
again joins the two partitions with the largest spread, largest part to smallest part.

Groups are first differenced within buckets of bounded size, one task each.  A bucket then
is itself a partial partition with a tiny spread, so joining the buckets takes only their
part sizes: ``shards`` numbers per bucket reach the driver, and nothing about documents.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: Groups larger than a whole shard are cut into pieces of about this share of a shard.
PIECE_SHARE = 1 / 8


def difference(partitions: list[list[tuple[int, object]]]) -> list[tuple[int, object]]:
    """Join partial partitions into one.

    Each is a list of (size, content), largest first, all of one length.  The contents of
    the result are nested pairs of the given ones; ``leaves`` lists them.
    """
    heap = [(parts[-1][0] - parts[0][0], i, parts) for i, parts in enumerate(partitions)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = [(a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(first, reversed(second))]
        joined.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], made, joined))
        made += 1
    return heap[0][2] if heap else []


def leaves(content: object):
    """The items of nested pairs; an item is a list."""
    waiting = [content]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node)
        elif node is not None:
            yield node


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text",
                    row_bytes: int = 8, bucket_groups: int = 100_000, cut_heavy: bool = True) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Size is the text's UTF-8 bytes plus ``row_bytes``; a null text has no bytes and goes
    with the empty ones.  A group that alone outweighs a shard is cut by document id, as shards
    could not be even otherwise; with ``cut_heavy`` false it stays whole, and its shard is larger.
    Slots number a shard's documents from 0 without gaps.  The same table always gives
    the same shards.
    """
    spark = docs.sparkSession
    text_col = F.coalesce(F.col(text).cast("string"), F.lit(""))
    items = stored(docs.select(F.col(id_col), (F.octet_length(text_col) + row_bytes).cast("long").alias("size"),
                               F.crc32(text_col.cast("binary")).alias("text_crc32"), F.md5(text_col).alias("_text")),
                   "shard-items")
    share = (items.agg(F.sum("size")).first()[0] or 0) / shards
    # fewer than `shards` groups can outweigh a shard
    heavy = items.groupBy("_text").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > share).collect() if share and cut_heavy else []
    pieces = F.lit(1)
    for group in heavy:
        pieces = F.when(F.col("_text") == group["_text"], math.ceil(group["bytes"] / (share * PIECE_SHARE))).otherwise(pieces)
    items = items.withColumn("_piece", F.pmod(F.xxhash64(id_col), pieces).cast("int"))

    groups = items.groupBy("_text", "_piece").agg(F.sum("size").alias("bytes"))
    buckets = max(1, math.ceil(groups.count() / bucket_groups))

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bytes", "descending"), ("_text", "ascending"), ("_piece", "ascending")])
        empty = [(0, None)] * (shards - 1)
        part = [0] * len(table)
        for number, (_, content) in enumerate(difference(
                [[(size, [row]), *empty] for row, size in enumerate(table["bytes"].to_pylist())])):
            for (row,) in leaves(content):
                part[row] = number
        return table.append_column("_part", pa.array(part, pa.int32()))

    dealt = stored(groups.withColumn("_bucket", F.pmod(F.xxhash64("_text", "_piece"), F.lit(buckets)).cast("int"))
                   .groupBy("_bucket").applyInArrow(deal, "_text string, _piece int, bytes long, _bucket int, _part int"),
                   "shard-groups")
    sizes: dict[int, list] = {}
    for bucket, part, size in sorted(dealt.groupBy("_bucket", "_part").agg(F.sum("bytes")).collect()):
        sizes.setdefault(bucket, []).append((size, [bucket, part]))
    joined = difference([sorted(parts + [(0, None)] * (shards - len(parts)), key=lambda p: -p[0]) for parts in sizes.values()])
    places = spark.createDataFrame([(*leaf, shard) for shard, (_, content) in enumerate(joined) for leaf in leaves(content)],
                                   "_bucket int, _part int, shard int")
    placed = items.join(dealt.join(places, ["_bucket", "_part"]).select("_text", "_piece", "shard"), ["_text", "_piece"])
    return with_slots(placed, id_col).select(id_col, "size", "text_crc32", "shard", "slot")


def with_slots(placed: DataFrame, id_col: str, blocks: int = 256) -> DataFrame:
    """Number each shard's rows from 0, without passing a shard through one task: rows are
    numbered within blocks, and a block starts where the blocks before it end."""
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_block").orderBy(id_col, "text_crc32")
    return placed.withColumn("_row", F.row_number().over(order)).join(starts, ["shard", "_block"]).withColumn(
        "slot", F.col("_start") + F.col("_row") - 1)


def balanced_shards(spark, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes, copies of a text together."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
