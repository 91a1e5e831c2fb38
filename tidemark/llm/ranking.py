"""The best documents for each of many queries, ranked by the words they share.

A word's part in a score depends on how often it stands in the document (tf) and on the document's
length, taken as a whole number, the normaliser.  The index therefore groups documents of equal
normaliser into strata and, within a stratum, a word's documents by tf: each score part is worked
out once per stratum, word and tf.  A stratum's largest tf of each word bounds what any of its
documents can score.  Strata are visited from the highest bound on, and a query skips those whose
bound is below its present last place, so skipping never changes a result.

Every task indexes and searches its own share of the documents; only each query's best documents meet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last among equals

_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLDED).split()


def impact(tf: np.ndarray, normaliser: int) -> np.ndarray:
    """How much ``tf`` occurrences count in a document of this normaliser: up to a million, ever less per occurrence."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * normaliser)


def term_weight(documents: int, holding: int) -> int:
    """The rarer a term, the more it counts."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For every document its number of terms, and the terms of the vocabulary with their tf."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, tfs = [], [0], [], []
            for text in batch["text"]:
                words = split_terms(text.as_py())
                known = [(vocabulary[word], tf) for word, tf in Counter(words).items() if word in vocabulary]
                terms.extend(t for t, _ in known)
                tfs.extend(tf for _, tf in known)
                sizes.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (terms, tfs)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "tfs"])

    return stored(docs.mapInArrow(count, "id long, n long, terms array<int>, tfs array<int>"), "counted-terms")


def _strata(counted: DataFrame, queries: np.ndarray, documents: int, terms: int, most: int = 1000) -> DataFrame:
    """The index: documents of one normaliser, ``most`` at a time, with their postings and each query's bound."""
    normaliser = F.expr(f"25 + cast((75BD * n * {documents}BD) div {terms}BD as bigint)")
    rows = counted.filter("size(terms) > 0").select(F.coalesce("id", F.lit(int(NO_ID))).alias("id"), normaliser.alias("m"), "terms", "tfs")

    def stratum(m: int, parts: list[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(parts)
        slot = np.repeat(np.arange(len(table)), np.concatenate([c.value_lengths().to_numpy() for c in table["terms"].chunks]))
        term, tf = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("terms", "tfs"))
        order = np.lexsort((tf, term))
        slot, term, tf = slot[order], term[order], tf[order]
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(tf, prepend=-1))  # a new term or a new tf
        last = np.flatnonzero(np.diff(term, append=-1))
        bounds = impact(tf[last].astype(np.int64), m) @ queries[term[last]].astype(np.int64)
        return {"m": m, "ids": table["id"].to_numpy(), "slot": slot, "term": term[first], "tf": tf[first],
                "documents": np.diff(first, append=len(term)), "bounds": bounds, "highest": bounds.max()}

    schema = ("m long, ids array<long>, slot array<int>, term array<int>, tf array<int>, documents array<int>, "
              "bounds array<long>, highest long")
    kinds = [pa.int64(), *map(pa.list_, (pa.int64(), *[pa.int32()] * 4, pa.int64())), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(m: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            made = stratum(m, parts)
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(made.values(), kinds)], list(made))

        m, parts = None, []
        for batch in batches:
            values = batch["m"].to_numpy()
            cuts = [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
            for begin, end in zip(cuts, cuts[1:]):
                if parts and values[begin] != m:
                    yield row(m, parts)
                    parts = []
                m = int(values[begin])
                while begin < end:
                    part = batch.slice(begin, min(end - begin, most - sum(map(len, parts))))
                    parts.append(part)
                    begin += len(part)
                    if sum(map(len, parts)) == most:
                        yield row(m, parts)
                        parts = []
        if parts:
            yield row(m, parts)

    return stored(rows.sortWithinPartitions("m").mapInArrow(pack, schema), "strata")


def _search(strata: DataFrame, queries: np.ndarray, best: int) -> DataFrame:
    """Each task's ``best`` documents for every query."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = queries.shape[1]
        scores, ids = ([np.empty(0, np.int64)] * n for _ in range(2))
        needed = np.ones(n, np.int64)  # the score from which a document can still enter
        for batch in batches:
            for row in range(len(batch)):
                m, own, slot, term, tf, documents, bounds = (
                    c[row].as_py() if i == 0 else c[row].values.to_numpy() for i, c in enumerate(batch.columns[:7]))
                asked = np.flatnonzero(bounds >= needed)
                if not len(asked):
                    continue
                present, column = np.unique(term, return_inverse=True)
                parts = np.zeros((len(own), len(present)), queries.dtype)
                parts[slot, np.repeat(column, documents)] = np.repeat(impact(tf.astype(np.int64), m), documents)
                found = (parts @ queries[np.ix_(present, asked)]).astype(np.int64)
                for at in np.flatnonzero(found.max(axis=0) >= needed[asked]):
                    query, hits = asked[at], np.flatnonzero(found[:, at] >= needed[asked[at]])
                    score, doc = np.append(scores[query], found[hits, at]), np.append(ids[query], own[hits])
                    order = np.lexsort((doc, -score))[:best]
                    scores[query], ids[query] = score[order], doc[order]
                    if len(order) == best:
                        needed[query] = score[order[-1]]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(n), [len(s) for s in scores])),
                                          pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["query", "id", "score"])

    return strata.sortWithinPartitions(F.desc("highest")).mapInArrow(visit, "query long, id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = 10, id_col: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text", block_queries: int = 500) -> DataFrame:
    """The ``best`` highest-scoring documents of each query: ``rank`` from 1 and ``score``.

    A score sums, over the query's terms with repeats, the term's weight times its impact in the
    document.  Only documents with a score above 0 are ranked; equal scores stand by ascending id,
    a null id last.  Repeated documents each have a place.  A null or empty text, on either side,
    matches nothing.  Rows of ``queries`` that share an id are queries of their own.

    Queries are handled in blocks of about ``block_queries``; each block reads the documents once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    queries = queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).cast("string").alias("text"))
    blocks, results = math.ceil(queries.count() / block_queries), []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        asked = [(row["query_id"], counts) for row in rows if (counts := Counter(split_terms(row["text"])))]
        vocabulary = {term: i for i, term in enumerate(sorted({t for _, counts in asked for t in counts}))}
        counted = _counted(docs, vocabulary)
        documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents or not asked:
            continue
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
        weights = np.zeros((len(vocabulary), len(asked)), np.int64)
        for at, (_, counts) in enumerate(asked):
            for term, times in counts.items():
                weights[vocabulary[term], at] = times * term_weight(documents, holding.get(vocabulary[term], 0))
        if weights.sum(axis=0).max() * 1_000_000 < 2 ** 53:
            weights = weights.astype(np.float64)  # sums stay exact, and products are much faster
        found = _search(_strata(counted, weights, documents, terms), weights, best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = spark.createDataFrame([(at, name) for at, (name, _) in enumerate(asked)], f"query long, {query_id} long")
        results.append(stored(ranked.join(names, "query").select(
            query_id, "rank", F.when(F.col("id") != int(NO_ID), F.col("id")).alias(id_col), "score"), "ranked"))
    empty = spark.createDataFrame([], f"{query_id} long, rank int, {id_col} long, score long")
    for result in results:
        empty = empty.unionByName(result)
    return empty


def best_documents(spark, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return ranked_documents(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
