"""Documents that contain items of a benchmark, word for word or reworded.

Passages of text are compared as TF-IDF vectors over the benchmark's words, reduced to a
few dimensions by a randomised singular value decomposition.  Passages near an item in that
space are candidates; the longest common subsequence of words and a check that the item's
closing words (its answer) are there too decide.

Word counts, the decomposition and the search cover every document in full.  Texts are split
into words once; the later steps read the numbers of the words that stand in the items.  The
items of a benchmark are the queries: they are handled in blocks of bounded size, each
scanned against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

_GAPS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words: letters, digits and all non-ASCII characters."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_GAPS).split()


def common_subsequence(words: list, places: dict, length: int) -> int:
    """Length of the longest common subsequence of ``words`` and an item of ``length`` words.

    ``places`` has a bit set for every place of each word in the item; one integer holds
    the whole row of the usual table.
    """
    whole = (1 << length) - 1
    row = whole
    for word in words:
        match = row & places.get(word, 0)
        if match:
            row = ((row + match) | (row - match)) & whole
    return length - row.bit_count()


@dataclass
class Items:
    """One block of items with what the search needs to know about them."""

    ids: list
    words: list[list[int]]  # as terms
    closing: list[set[int]]
    term: dict[bytes, int]
    weight: np.ndarray  # damped inverse document frequency by term
    space: np.ndarray | None = None  # term x dimension

    @property
    def window_sizes(self) -> list[int]:
        """Windows that double in size until one holds the longest item with room to spare."""
        sizes = [32]
        while sizes[-1] < 1.25 * max(map(len, self.words)):
            sizes.append(sizes[-1] * 2)
        return sizes


def windows(n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Half-overlapping windows over n words; the last one ends with the text."""
    starts = np.arange(0, max(1, n - size // 2), size // 2)
    return starts, np.minimum(starts + size, n)


def numbered(docs: DataFrame, term: dict[bytes, int]) -> DataFrame:
    """Each document's words as 32-bit numbers: those of ``term``, or -1."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = term.get
        for batch in batches:
            rows = [np.fromiter([get(w, -1) for w in plain_words(text)], np.int32).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "words"])

    return docs.select("id", "text").mapInArrow(number, "id long, words binary")


def known_words(batch: pa.RecordBatch, at_once: int = 500) -> Iterator[tuple[np.ndarray, ...]]:
    """For some documents at a time: their ids and lengths, and document, place and term of each known word."""
    for begin in range(0, batch.num_rows, at_once):
        ids, rows = (column.slice(begin, at_once) for column in batch.columns)
        rows = [np.frombuffer(row, np.int32) for row in rows.to_pylist()]
        lengths, terms = np.array([len(row) for row in rows]), np.concatenate(rows)
        known = np.flatnonzero(terms >= 0)
        doc = np.repeat(np.arange(len(rows)), lengths)[known]
        yield ids.fill_null(0).to_numpy(), lengths, doc, known - (lengths.cumsum() - lengths)[doc], terms[known].astype(np.int64)


def document_counts(docs: DataFrame, terms: int) -> tuple[int, np.ndarray]:
    """Number of documents, and of documents with each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms + 1, np.int64)
        for batch in batches:
            for ids, _, doc, _, term in known_words(batch):
                seen[:-1] += np.bincount(np.unique(doc * terms + term) % terms, minlength=terms)
                seen[-1] += len(ids)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["term", "n"])

    counts = np.zeros(terms + 1, np.int64)
    for number, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[number] = n
    return int(counts[-1]), counts[:-1]


def passage_sums(docs: DataFrame, weight: np.ndarray, size: int, rows: int = 128, parts: int = 16) -> DataFrame:
    """All weighted passages of all documents, added up in ``parts`` matrices of ``rows`` x terms.

    A hash gives each passage its row and its sign.  Products of different passages so cancel
    out, and the matrices have about the same leading singular vectors as the passages
    themselves, but their size does not grow with the documents.
    """
    terms, half = len(weight), size // 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows * terms, np.float32)
        for batch in batches:
            for ids, lengths, doc, place, term in known_words(batch):
                # as in windows(): a word stands in the window that begins with its half and in the one before
                count = np.maximum(1, -(-(lengths - half) // half))
                first = count.cumsum() - count
                window = np.concatenate([place // half, place // half - 1])
                doc, term = np.tile(doc, 2), np.tile(term, 2)
                real = (window >= 0) & (window < count[doc])
                cell, times = np.unique((first[doc] + window)[real] * terms + term[real], return_counts=True)
                window, term = np.divmod(cell, terms)
                value = times * weight[term]
                value /= np.sqrt(np.bincount(window, value * value, count.sum()))[window]
                number = np.arange(count.sum()) - np.repeat(first, count)
                mixed = (np.repeat(ids, count).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                         + (number + 1).astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
                mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)
                row, sign = (mixed >> np.uint64(1)).astype(np.int64) % rows, 1 - 2 * (mixed & np.uint64(1)).astype(np.int64)
                np.add.at(total, row[window] * terms + term, (value * sign[window]).astype(np.float32))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows * terms)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer(), np.float32)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return docs.mapInArrow(add, "total binary").repartition(parts).mapInArrow(combine, "total binary")


def latent_space(passages: DataFrame, items: Items, dimensions: int, passes: int = 3) -> np.ndarray:
    """Leading right singular vectors (term x dimension) of the weighted passages in ``passage_sums``.

    Each pass multiplies the matrix and its transpose into a thin random block: tasks multiply
    their own rows, and only sums of term x dimension numbers are added at the driver.
    """
    terms = len(items.term)
    thin = min(terms, dimensions + 10)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((terms, thin)))[0]

    def product(block: np.ndarray):
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for value in batch.column(0):
                    rows = np.frombuffer(value.as_buffer()).reshape(-1, terms)
                    yield pa.RecordBatch.from_arrays([pa.array([(rows.T @ (rows @ block)).tobytes()], pa.binary())], ["total"])
        return multiply

    own = np.zeros((len(items.ids), terms))
    for row, words in enumerate(items.words):
        np.add.at(own[row], words, 1)
    own *= items.weight
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)
    for _ in range(passes):
        sums = passages.mapInArrow(product(block), "total binary").toLocalIterator()
        found = sum((np.frombuffer(row[0]).reshape(block.shape) for row in sums), np.zeros_like(block))
        asked = own.T @ (own @ block)
        # both kinds of passages weigh the same, however many documents there are
        found *= np.linalg.norm(asked) / max(np.linalg.norm(found), 1e-12)
        block, strength = np.linalg.qr(found + asked)
    return (block @ np.linalg.svd(strength)[0])[:, :dimensions]


def search(docs: DataFrame, items: Items, near: float, overlap: float, answer: float) -> DataFrame:
    """Verified matches of the items in all documents."""
    asked = np.stack([(items.weight[n, None] * items.space[n]).sum(axis=0) for n in items.words])
    asked /= np.maximum(np.linalg.norm(asked, axis=1, keepdims=True), 1e-12)
    asked = asked.T.astype(np.float32)
    weighted = (items.weight[:, None] * items.space).astype(np.float32)
    sizes, step = items.window_sizes, 20_000  # long texts are searched in overlapping parts

    def candidates(words: np.ndarray, possible: np.ndarray) -> Iterator[tuple[int, int, list[int], np.ndarray]]:
        """Passages with the ``possible`` items near them, and all items' cosines."""
        places = np.flatnonzero(words >= 0)
        if not len(places):
            return
        numbers = words[places]
        # sums of short stretches, of which every window is made up
        stretch = sizes[0] // 2
        first = np.flatnonzero(np.diff(places // stretch, prepend=-1))
        parts = np.zeros((len(words) // stretch + 1, weighted.shape[1]), np.float32)
        parts[places[first] // stretch] = np.add.reduceat(weighted[numbers], first)
        sums = np.concatenate([np.zeros_like(parts[:1]), parts.cumsum(axis=0)])
        for size in sizes:
            starts, stops = windows(len(words), size)
            vectors = sums[-(-stops // stretch)] - sums[starts // stretch]
            cosine = (vectors @ asked) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
            close = (cosine >= near) & possible
            for window in np.flatnonzero(close.any(axis=1)).tolist():
                yield max(0, starts[window] - size // 2), stops[window] + size // 2, np.flatnonzero(close[window]).tolist(), cosine[window]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = []
        for words in items.words:
            bits: dict[int, int] = {}
            for at, word in enumerate(words):
                bits[word] = bits.get(word, 0) | 1 << at
            places.append(bits)
        # words that a passage may lack before the rest is too little for the item to pass
        spare = [len(words) - math.ceil(overlap * len(words) - 1e-9) for words in items.words]
        holds = np.zeros((len(items.term), len(items.ids)), np.uint8)
        for item, words in enumerate(items.words):
            holds[words, item] = 1
        least = holds.sum(axis=0, dtype=np.int32) - spare
        wanted = [(item, closing, math.ceil(answer * len(closing))) for item, closing in enumerate(items.closing)]
        for batch in batches:
            rows = []
            for number, words in zip(*(c.to_pylist() for c in batch.columns)):
                words, best = np.frombuffer(words, np.int32), {}
                for begin in range(0, max(1, len(words)), step):
                    part = words[begin:begin + step + 2 * sizes[-1]]
                    # an item that the whole part lacks too much of is in none of its passages
                    possible = holds[np.unique(part[part >= 0])].sum(axis=0, dtype=np.int32) >= least
                    if not possible.any():
                        continue
                    for start, stop, near_items, cosine in candidates(part, possible):
                        passage = part[start:stop].tolist()
                        present = set(passage)
                        for item, closing, enough in [wanted[i] for i in near_items]:
                            if len(closing & present) < enough or len(places[item].keys() - present) > spare[item]:
                                continue  # much cheaper to see than the subsequence
                            length = len(items.words[item])
                            share = common_subsequence(passage, places[item], length) / length
                            if share >= overlap:
                                best[item] = max(best.get(item, (0, 0)), (share, float(cosine[item])))
                rows.extend((number, items.ids[item], share, cosine) for item, (share, cosine) in sorted(best.items()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["id", "item", "overlap", "cosine"])

    return docs.mapInArrow(match, "id long, item long, overlap double, cosine double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", item_col: str = "item_id",
                      item_text: str = "text", dimensions: int = 128, near: float = 0.6, overlap: float = 0.65,
                      answer: float = 0.5, answer_words: int = 5, block_items: int = 2_000) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``overlap`` and ``cosine``.

    ``near`` is the cosine from which a passage is a candidate, ``overlap`` the share of the
    item's words that must stand there in order, and ``answer`` the share of its last
    ``answer_words`` words that must be among them.  Letter case and punctuation do not
    matter.  Items and documents without a word match nothing; equal items all match; equal
    documents all match.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    benchmark = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text).cast("string").alias("text"))
    blocks = math.ceil(benchmark.count() / block_items)
    found = docs.sparkSession.createDataFrame([], "id long, item long, overlap double, cosine double")
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        rows = [(item, words) for item, t in rows if (words := plain_words(t))]
        if not rows:
            continue
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        ids, words = map(list, zip(*rows))
        term = {w: i for i, w in enumerate(sorted({w for item in words for w in item}))}
        words = [[term[w] for w in item] for item in words]
        items = Items(ids, words, [set(w[-answer_words:]) for w in words], term, np.ones(len(term)))
        texts = stored(numbered(docs, term), "numbered-words")
        n, seen = document_counts(texts, len(term))
        # common words keep some weight and rare ones a bounded one: a reworded copy in many
        # documents shares only words that are common there, and lacks the rare ones
        items.weight = np.sqrt(np.clip(np.log((n + 1) / np.maximum(seen, 1)), 0.01, 5))
        passages = stored(passage_sums(texts, items.weight, items.window_sizes[-1]), "passage-sums")
        items.space = latent_space(passages, items, dimensions)
        found = found.unionByName(search(texts, items, near, overlap, answer))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "overlap", "cosine")


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
