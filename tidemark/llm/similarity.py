"""Documents whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest: each tree sorts documents by a label made of
several minimum hashes, and documents that share a prefix of their labels are candidates.
The prefix is as long as the target recall allows.  Candidates are only chained, never
paired; each chain is then compared exactly, all with all, by counting common shingles
with matrix products.  Long chains are cut into blocks and every two blocks are a task of
their own, so no task holds more than two blocks and no pair becomes a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.store import stored
from tidemark.llm.words import combined, rehashed, signed, window_hashes, word_hashes


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one shingle."""
    hashes = word_hashes(text.split())
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def prefix_length(trees: int, longest: int, threshold: float, recall: float) -> int:
    """Shorten the prefix until pairs at the threshold meet in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def tree_labels(items: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One hash per tree, of the first ``length`` minimum hashes of that tree's label."""
    factors = rehashed(np.arange(trees * length, dtype=np.uint64), 7) | np.uint64(1)
    low = np.full(trees * length, np.iinfo(np.uint64).max)
    for begin in range(0, len(items), 4096):  # bounds memory for long texts
        with np.errstate(over="ignore"):
            low = np.minimum(low, (items[begin:begin + 4096] * factors[:, None]).min(axis=1))
    labels = low.reshape(trees, length)
    joined = labels[:, 0]
    for step in range(1, length):
        joined = combined(joined, labels[:, step])
    return joined


def common_counts(sets: list[np.ndarray], split: int, columns: int = 4096) -> np.ndarray:
    """Number of common items of each of the first ``split`` sets with each of the others
    (with all sets if ``split`` is their number)."""
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(items, return_inverse=True, return_counts=True)
    shared = seen > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    rest = slice(0 if split == len(sets) else split, None)
    counts = np.zeros((split, len(sets) - (rest.start or 0)), np.float32)
    for begin in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(column, [begin, begin + columns]))
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[part], column[part] - begin] = 1
        counts += present[:split] @ present[rest].T
    return counts


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index each row of a symmetric link matrix is connected with."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if root[start] < 0 else np.empty(0, int)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = 0.8, width: int = 5,
                      trees: int = 16, longest: int = 10, recall: float = 0.99,
                      block_rows: int = 1000, block_bytes: int = 8_000_000) -> DataFrame:
    """One row per document: ``class_id``, ``copy_of`` and ``n_links``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``threshold``.  ``class_id`` is the smallest id among all documents that links connect,
    ``copy_of`` the smallest id with the same shingle set, and ``n_links`` the number of
    other documents linked with this one.  A null or blank text is linked with nothing.
    Words are compared as they are.  Ids should be unique; rows without one get a null class
    unless a copy has an id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    length = prefix_length(trees, longest, threshold, recall)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels = [], []
            for data in batch["text"].cast(pa.binary()).to_pylist():
                items = shingles(data or b"", width)
                keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                labels.append(signed(tree_labels(items, trees, length)) if len(items) else None)
            sizes = [len(d or "") for d in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(labels, pa.list_(pa.int64()))], ["id", "key", "size", "labels"])

    profiles = stored(docs.mapInArrow(profile, "id long, key binary, size long, labels array<long>"), "shingle-profiles")
    classes = stored(profiles.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("copy_of"), F.count("*").alias("copies"), F.max("size").alias("size"),
        F.first("labels").alias("labels")), "shingle-classes")

    nodes = classes.filter("copy_of is not null").select("copy_of", F.posexplode("labels").alias("tree", "label"))
    met = nodes.groupBy("tree", "label").agg(F.min("copy_of").alias("b"), F.count("*").alias("n")).filter("n > 1")
    chains = connected_components(nodes.join(met, ["tree", "label"]).select(F.col("copy_of").alias("a"), "b"))

    members = chains.join(classes.select(F.col("copy_of").alias("node"), "copies", "size"), "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / block_rows, F.sum("size") / block_bytes)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = members.join(blocks, "component").withColumn("block", block).join(
        docs.withColumnRenamed("id", "node"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = spread.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                          "block", "node", "copies", "text")

    def compare(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        rows = {}
        for node, copies, place, data in zip(*(table[c].to_pylist() for c in ("node", "copies", "block")),
                                             table["text"].cast(pa.binary()).to_pylist()):
            rows.setdefault((place, node), (copies, data))  # a repeated id counts once
        order = sorted(rows)
        sets = [shingles(rows[k][1], width) for k in order]
        nodes = np.array([k[1] for k in order])
        copies, size = np.array([rows[k][0] for k in order]), np.array([len(s) for s in sets])
        split = len(order) if low == high else sum(k[0] == low for k in order)
        linked = np.zeros((len(order), len(order)), bool)
        if low == high or 0 < split < len(order):
            rest = 0 if low == high else split
            common = common_counts(sets, split)
            linked[:split, rest:] = common >= threshold * (size[:split, None] + size[None, rest:] - common) - 1e-6
            linked |= linked.T
            np.fill_diagonal(linked, False)
        return pa.table({"node": nodes, "links": linked @ copies, "root": nodes[_roots(linked)]})

    compared = stored(tasks.groupBy("component", "low", "high").applyInArrow(compare, "node long, links long, root long"), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = classes.select("key", "copy_of", "copies").join(links.withColumnRenamed("node", "copy_of"), "copy_of", "left").join(
        groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    return profiles.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "copy_of", "id").alias("class_id"),
        F.coalesce("copy_of", "id").alias("copy_of"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
