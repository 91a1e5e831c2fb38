"""Removing passages that an earlier document already has.

A passage counts from ``width`` words on.  Comparing every window of that many words would
move more data than the texts themselves, so lengths are doubled: only windows of half the
width that occur in two documents are extended to the full width.  Of the half windows
inside a full one it is enough to look at the one with the smallest hash, because every
copy of the full window picks the same one.

Whole copies need no windows: all their words stand in the earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored
from tidemark.llm.words import rehashed, signed, window_hashes, word_hashes


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def picked_halves(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` words the smallest hash of its half windows."""
    half = width // 2
    return smallest_within(window_hashes(hashes, half), width - half + 1) if len(hashes) >= width else np.empty(0, np.uint64)


def covered_words(starts: np.ndarray, n: int, width: int) -> np.ndarray:
    """Mask of the words inside the windows whose first words are marked in ``starts``."""
    change = np.zeros(n + 1, np.int64)
    change[:len(starts)] += starts
    change[width:width + len(starts)] -= starts
    return change[:n].cumsum() > 0


def word_spans(mask: np.ndarray) -> list[dict]:
    """Runs of marked words as first word and word after the last."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(signed(flat)))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_NOTHING = hashlib.sha256(b"").hexdigest()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """Per document the words to remove: ``n_words``, ``n_removed``, ``removed`` (word spans) and
    ``kept_sha256``, the digest of the kept words joined by one space.

    A word goes when a window of ``width`` words around it also starts in a document with a
    smaller id.  Words are split at ASCII white space.  A null text has no words; rows
    without an id keep all of theirs and make no others go; equal rows are treated alike.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, halves = [], [], []
            for data in batch["text"].cast(pa.binary()).to_pylist():
                words = (data or b"").split()
                sizes.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                picked = picked_halves(word_hashes(words), width) if len(words) >= width else np.empty(0, np.uint64)
                # neighbouring windows mostly pick the same half
                halves.append(np.unique(picked[np.diff(picked, prepend=~picked[:1]) != 0]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                                              _lists(halves)], ["id", "n_words", "sha256", "halves"])

    profiles = stored(docs.mapInArrow(profile, "id long, n_words long, sha256 string, halves array<long>"), "passage-profiles")
    first = profiles.groupBy("sha256").agg(F.min("id").alias("first"))
    profiles = profiles.join(first, "sha256").withColumn("copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))

    halves = profiles.filter(~F.col("copy") & F.col("id").isNotNull()).select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    candidates = halves.join(shared.select("half"), "half").groupBy("id").agg(F.collect_set("half").alias("halves"))
    texts = stored(docs.join(candidates, "id"), "passage-texts")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = [], []
            for data, known in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["halves"]):
                hashes = word_hashes(data.split())
                chosen = np.isin(signed(picked_halves(hashes, width)), known.values.to_numpy())
                full, at = np.unique(window_hashes(hashes, width)[chosen], return_index=True)
                one.append(full)
                two.append(window_hashes(rehashed(hashes, 1), width)[chosen][at])
            yield pa.RecordBatch.from_arrays([batch["id"], _lists(one), _lists(two)], ["id", "one", "two"])

    windows = stored(texts.mapInArrow(extend, "id long, one array<long>, two array<long>"), "passage-windows").select(
        "id", F.explode(F.arrays_zip("one", "two")).alias("w")).select("id", "w.one", "w.two")
    earliest = windows.groupBy("one", "two").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    repeated = windows.join(earliest.select("one", "two", "low"), ["one", "two"]).filter("id > low").groupBy("id").agg(
        F.collect_set("one").alias("windows"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, data, known in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["windows"]):
                words = data.split()
                starts = np.isin(signed(window_hashes(word_hashes(words), width)), known.values.to_numpy())
                gone = covered_words(starts, len(words), width)
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone)])
                rows.append((number, len(words), int(gone.sum()), word_spans(gone), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), _SPANS, pa.string()))],
                ["id", "n_words", "n_removed", "removed", "kept_sha256"])

    schema = "id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_sha256 string"
    repeated = stored(repeated, "passage-repeats")
    changed = texts.select("id", "text").join(repeated, "id").mapInArrow(remove, schema)
    gone = F.col("copy") & (F.col("n_words") >= width)
    whole = profiles.join(repeated.select("id"), "id", "left_anti").select(
        "id", "n_words", F.when(gone, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(gone, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"))))
        .otherwise(F.array().cast("array<struct<start:long,end:long>>")).alias("removed"),
        F.when(gone, _NOTHING).otherwise(F.col("sha256")).alias("kept_sha256"))
    return whole.unionByName(changed).withColumnRenamed("id", id_col)


def deduplicated_passages(spark, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")
