"""A Merkle manifest of a dataset, and the proof that each document of a copy is still the same.

Every document is a leaf; runs of 16 neighbours are hashed together, level by level, into one
digest for each source, and those in turn into one root for the dataset.  Whoever knows the root
can check any document with the digests beside its path, without the other documents.

Proofs are made for many documents at once.  The leaves are dealt in stretches of neighbours.  Each
stretch works out the smallest set of nodes that it lacks, fetches them in one join, derives all
nodes above its leaves from them, and expands the proof of each leaf on the spot.  A source of any
size is spread over as many stretches as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

FANOUT = 16
TOP = -1  # the tree whose leaves are the roots of the sources' trees
STRETCH = 4096  # leaves whose proofs are made together


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (one row per document), the ``nodes`` of all trees, and the dataset's ``root``."""

    columns: tuple[str, ...]
    source: str
    id_col: str
    leaves: DataFrame
    nodes: DataFrame
    sources: int
    root: str | None


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _entries(docs: DataFrame, columns: Sequence[str], source: str, id_col: str) -> DataFrame:
    """``key`` (sorts like the source, null first), ``id`` and ``digest`` of every document."""
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    return docs.select(key.alias("key"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"))


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """The sorted rows with ``at``, which grows along the order; its upper bits number the sorted parts."""
    return stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("at", F.monotonically_increasing_id()), "ordered").withColumn("part", F.shiftright("at", 33))


def _runs(placed: DataFrame, key: str) -> DataFrame:
    """For every sorted part and key: ``rows``, and the ``shift`` from ``at`` to the place within the key."""
    runs = placed.groupBy("part", key).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("part", key, "rows", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))


def _levels(leaves: DataFrame) -> DataFrame:
    """All nodes (``tree``, ``level``, ``index``, ``width`` of the level, ``digest``) above and with the leaves."""
    level = leaves.select("tree", F.lit(0).alias("level"), "index", "width", "digest")
    levels, widest = [level], leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        level = stored(level.filter("width > 1").groupBy("tree", F.expr(f"index div {FANOUT}").alias("above")).agg(
            F.ceil(F.first("width") / FANOUT).alias("width"), F.sha2(F.array_join(run["digest"], ""), 256).alias("digest"))
            .select("tree", F.lit(len(levels)).alias("level"), F.col("above").alias("index"), "width", "digest"), "tree-level")
        levels.append(level)
        widest = -(-widest // FANOUT)
    return reduce(DataFrame.unionByName, levels)


def build_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   source: str = "source", id_col: str = "doc_id") -> Manifest:
    """Hash every document and build the trees.

    Leaves stand by source (null first, then by bytes) and id; rows that share both stand by
    digest, so repeated rows are leaves of their own.  Null values and empty texts have digests
    that differ.  An empty table has no root.  Columns not named do not count.
    """
    placed = _in_order(stored(_entries(docs, columns, source, id_col), "leaf-digests"), "key", "id", "digest")
    runs = stored(_runs(placed, "key"), "leaf-runs")
    trees = _in_order(runs.groupBy("key").agg(F.sum("rows").alias("width")).withColumn("all", F.lit(0)), "all", "key")
    trees = trees.join(_runs(trees, "all").select("part", "shift"), "part").select(
        "key", "width", (F.col("at") + F.col("shift")).alias("tree"))
    # a large source has a row in runs for each part, so no key is hot here
    leaves = placed.join(runs.join(trees, "key").select("part", "key", "shift", "tree", "width"), ["part", "key"]).select(
        "key", "id", "digest", "at", "tree", (F.col("at") + F.col("shift")).alias("index"), "width")
    leaves = stored(leaves, "leaves")
    nodes = _levels(leaves)
    sources = trees.count()
    upper = _levels(nodes.filter("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(sources).cast("long").alias("width"), "digest"))
    root = upper.filter("width = 1").select("digest").first()
    return Manifest(tuple(columns), source, id_col, leaves, nodes.unionByName(upper), sources, root and root[0])


def missing_nodes(known: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """By level, the fewest nodes that together with the known leaves give every node above them."""
    level = 0
    while width > 1:
        above = np.unique(known // FANOUT)
        runs = (above[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(runs[runs < width], known)
        known, width, level = above, -(-width // FANOUT), level + 1


class Branches:
    """The nodes above a stretch of leaves, derived from the leaves and the nodes fetched for them."""

    def __init__(self, digests: dict[tuple[int, int, int], bytes], widths: dict[int, int]):
        self.digests, self.widths = digests, widths
        self.run, self.proof, self.fold = cache(self.run), cache(self.proof), cache(self.fold)

    def width(self, tree: int, level: int) -> int:
        return -(-self.widths[tree] // FANOUT ** level)

    def digest(self, tree: int, level: int, index: int) -> bytes:
        node = tree, level, index
        if node not in self.digests:
            if level:
                self.digests[node] = sha256(self.run(tree, level - 1, index)).hexdigest().encode()
            else:  # a leaf of the top tree is the last node of a source's tree
                depth = 0
                while self.width(index, depth) > 1:
                    depth += 1
                self.digests[node] = self.digest(index, depth, 0)
        return self.digests[node]

    def run(self, tree: int, level: int, above: int) -> bytes:
        """The digests that are hashed into node ``above`` of the next level."""
        first = above * FANOUT
        return b"".join(self.digest(tree, level, i) for i in range(first, min(first + FANOUT, self.width(tree, level))))

    def beside(self, tree: int, level: int, index: int) -> tuple[bytes, bytes, tuple[int, int, int]] | None:
        """What stands before and after a node in its run, and the node above; None at the root."""
        if tree != TOP and self.width(tree, level) == 1:
            tree, level, index = TOP, 0, tree
        if self.width(tree, level) == 1:
            return None
        run, at = self.run(tree, level, index // FANOUT), index % FANOUT * 64
        return run[:at], run[at + 64:], (tree, level + 1, index // FANOUT)

    def proof(self, tree: int, level: int, index: int) -> bytes:
        """All siblings on the way from a node to the root."""
        step = self.beside(tree, level, index)
        return step[0] + step[1] + self.proof(*step[2]) if step else b""

    def fold(self, digest: bytes, tree: int, level: int, index: int) -> bytes:
        """The root that follows from a node's claimed digest and its siblings."""
        step = self.beside(tree, level, index)
        return self.fold(sha256(step[0] + digest + step[1]).hexdigest().encode(), *step[2]) if step else digest


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check each document of a copy against the manifest.

    Returns the id, and from the manifest ``leaf``, ``subroot`` (of the source), ``root`` and
    ``proof_sha256`` (of all siblings on the way up); ``folded_root`` is what the copy's document
    gives with these siblings, and ``verified`` says whether that is the root.  A document is found
    by source and id; rows sharing both are matched in the order of their digests.  Documents that
    are missing in the copy have no folded root, those unknown to the manifest have only an id and,
    like the former, are not verified.
    """
    nth = F.row_number().over(Window.partitionBy("key", "id").orderBy("digest"))
    held = manifest.leaves.withColumn("nth", nth).withColumnsRenamed({"digest": "leaf", "key": "k", "id": "i", "nth": "n"})
    came = _entries(docs, manifest.columns, manifest.source, manifest.id_col).withColumn("nth", nth)
    same = (F.col("key") == F.col("k")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("nth") == F.col("n"))
    claims = stored(came.join(held, same, "full").select(
        F.coalesce("id", "i").alias("id"), "digest", "leaf", "tree", "index", "width", F.expr(f"at div {STRETCH}").alias("stretch")), "claims")
    known, sources, root = claims.filter("leaf is not null"), manifest.sources, manifest.root
    id_type = claims.schema["id"].dataType.simpleString()

    def trees(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves of the stretch by tree: trees, where each one's leaves begin, and the sorted leaves."""
        pairs = np.stack([table[c].to_numpy() for c in ("tree", "index")])
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        first = np.flatnonzero(np.diff(pairs[0], prepend=-1))
        return pairs[0][first], first, pairs[1]

    def lacking(table: pa.Table) -> pa.Table:
        stretch, widths = table["stretch"][0].as_py(), dict(zip(table["tree"].to_pylist(), table["width"].to_pylist()))
        numbers, first, index = trees(table)
        parts = [(tree, level, at) for tree, own in zip(numbers.tolist(), np.split(index, first[1:]))
                 for level, at in missing_nodes(own, widths[tree])]
        parts += [(TOP, level, at) for level, at in missing_nodes(numbers, sources)]
        sizes = [len(at) for _, _, at in parts]
        column = lambda values: np.repeat(np.array(values, np.int64), sizes)
        return pa.table({"stretch": np.full(sum(sizes), stretch), "tree": column([p[0] for p in parts]), "level": column(
            [p[1] for p in parts]).astype(np.int32), "index": np.concatenate([np.empty(0, np.int64), *(p[2] for p in parts)])})

    def prove(claimed: pa.Table, fetched: pa.Table) -> pa.Table:
        digests = {(tree, level, index): digest.encode() for tree, level, index, digest in zip(
            *(fetched[c].to_pylist() for c in ("tree", "level", "index", "digest")))}
        ids, came, leaves, tree, index, width = (claimed[c].to_pylist() for c in ("id", "digest", "leaf", "tree", "index", "width"))
        digests.update({(t, 0, i): leaf.encode() for t, i, leaf in zip(tree, index, leaves)})
        branches = Branches(digests, {TOP: sources, **dict(zip(tree, width))})
        proofs = [sha256(branches.proof(t, 0, i)).hexdigest() for t, i in zip(tree, index)]
        folded = [None if c is None else branches.fold(c.encode(), t, 0, i).decode() for c, t, i in zip(came, tree, index)]
        return pa.table({"id": claimed["id"], "leaf": claimed["leaf"], "subroot": [branches.digest(TOP, 0, t).decode() for t in tree],
                         "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string())})

    wanted = known.select("stretch", "tree", "index", "width").groupBy("stretch").applyInArrow(
        lacking, "stretch long, tree long, level int, index long")
    fetched = wanted.join(manifest.nodes.select("tree", "level", "index", "digest"), ["tree", "level", "index"])
    proved = known.groupBy("stretch").cogroup(fetched.groupBy("stretch")).applyInArrow(
        prove, f"id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    unknown = claims.filter("leaf is null").select("id", *[F.lit(None).cast("string").alias(c) for c in (
        "leaf", "subroot", "proof_sha256", "folded_root")])
    return proved.unionByName(unknown).select(
        F.col("id").alias(manifest.id_col), "leaf", "subroot", F.when(F.col("leaf").isNotNull(), F.lit(root)).alias("root"),
        "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False)).alias("verified"))
