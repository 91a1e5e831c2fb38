"""Encoding text with a trained SentencePiece model, and decoding it.

Pieces never reach across the start of a word, so a text's pieces are those of its marked
words (a word with the spaces before it).  The distinct words of a batch are sorted, which
is a depth-first walk through their trie: the forward states of a prefix are computed
once and shared by all words that begin with it.

Merge-based (BPE) models have no best sum of scores to look for: a piece may follow
another exactly when merging would not have joined letters across their border.  So the
forward state of a prefix is the one piece that can end there after an allowed
predecessor, and following these back from a word's end gives the model's own encoding.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.store import small_batches

_MARK = "▁"  # stands for a space inside pieces
_NEVER = float("inf")


class WordEncoder:
    """Encodes sorted words with one model.  Spaces stand for themselves, not as marks."""

    def __init__(self, model: bytes):
        loaded = SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        names = [loaded.id_to_piece(i) for i in range(size)]
        self.unknown = loaded.unk_id()
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if loaded.is_byte(i)}
        plain = [i for i in range(size) if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))]
        self.ids = {names[i].replace(_MARK, " "): i for i in plain}
        self.rank = {piece: -loaded.get_score(i) for piece, i in self.ids.items()}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # words encoded before, as 32-bit ids
        self.older: dict[str, bytes] = {}
        self.edges = {}
        for piece in [p for p in self.ids if len(p) == 1]:
            self.edges[piece] = ([(piece, _NEVER)], [(piece, _NEVER)])
        for piece in self.ids:
            if len(piece) > 1:
                self._merge(piece)
        sizes: dict[str, set[int]] = {}  # by their last three characters
        for piece in self.edges:
            sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.sizes = {ending: tuple(sorted(found)) for ending, found in sizes.items()}
        self.text = pa.array([b"" if loaded.is_control(i) else " ⁇ ".encode() if loaded.is_unknown(i)
                              else bytes([int(names[i][3:5], 16)]) if loaded.is_byte(i)
                              else names[i].replace(_MARK, " ").encode() for i in range(size)], pa.binary())

    def _merge(self, piece: str) -> None:
        """Merge the letters of a piece, noting what stands at its two edges until when.

        A piece that its own letters do not merge into can never be output.
        """
        parts, left, right, now = list(piece), [], [], 0.0
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == _NEVER:
                return
            now, at = max(now, best), ranks.index(best)
            if at == 0:
                left.append((parts[0], now))
            if at == len(parts) - 2:
                right.append((parts[-1], now))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        self.edges[piece] = (left + [(piece, _NEVER)], right + [(piece, _NEVER)])

    def follows(self, first: str, second: str) -> bool:
        """Whether merging ``first + second`` leaves the border between them in place."""
        known = self.allowed.get((first, second))
        if known is None:
            if len(self.allowed) > 400_000:
                self.allowed.clear()
            known = self.allowed[first, second] = self._border_holds(first, second)
        return known

    def _border_holds(self, first: str, second: str) -> bool:
        if first not in self.edges:  # a character outside the vocabulary merges with nothing
            return True
        ends, begins = self.edges[first][1], self.edges[second][0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            joined = self.rank.get(a + b, _NEVER)
            # of merges with one rank the leftmost comes first
            if joined < a_until and joined <= b_until and joined != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word; ``words`` must be sorted."""
        ids, edges, sizes, allowed, follows = self.ids, self.edges, self.sizes, self.allowed, self.follows
        result, last, previous = [], [""], ""  # last[i]: the piece that ends the first i characters
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # exactly one piece can end here; mostly the one before goes on
                for size in (len(last[-1]) + 1, *sizes.get(word[max(0, end - 3):end], (1, 2))):
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in edges and (start == 0 or allowed.get((last[start], piece))
                                           or follows(last[start], piece)):
                        break
                else:
                    piece = word[end - 1]  # outside the vocabulary
                last.append(piece)
            previous, end, found = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in ids:
                    found.append(ids[piece])
                elif self.byte_ids:
                    found.extend(self.byte_ids[b] for b in reversed(piece.encode()))
                else:
                    found.append(self.unknown)
            result.append(found[::-1])
        return result

    def encode_distinct(self, words: list[str], most: int = 250_000) -> list[bytes]:
        """Piece ids of distinct words, as bytes.

        At least the ``most`` words seen last are kept for the next texts, and at most twice as many
        besides those of ``words``.
        """
        older, known = self.older, self.known
        for word in words:
            if word not in known and word in older:
                known[word] = older[word]
        new = sorted(word for word in words if word not in known)
        known.update(zip(new, (array("i", ids).tobytes() for ids in self.encode(new))))
        found = [known[word] for word in words]
        if len(known) > most:
            self.older, self.known = known, {}
        return found


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


def _parts(texts: pa.Array, size: int) -> list[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer text is a slice of its own."""
    ends = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum()
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(size, int(ends[-1]) if len(ends) else 0, size)), len(texts)])
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])] or [texts]


def encode(text: Column, model: bytes, part_bytes: int = 6_000_000) -> Column:
    """Array of piece ids; null for a null text, empty for an empty one.

    For models that keep the text as it is and put one space before it.  ``part_bytes``
    bounds the text whose words a task holds at once.
    """
    def part(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        rows = [None if t is None else (" " + t.replace(_MARK, " ")).encode() if t else b"" for t in texts.to_pylist()]
        data = b"".join(r or b"" for r in rows)
        stops = np.cumsum([len(r or b"") for r in rows])
        space = np.frombuffer(data, np.uint8) == 32
        begins = space.copy()  # a marked word begins at a space after something else, or with its text
        begins[1:] &= ~space[:-1]
        if len(data):
            begins[np.concatenate([[0], stops[:-1]])[np.diff(stops, prepend=0) > 0]] = True
        cuts = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        encoded = encoder.encode_distinct(words.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        taken = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32))).take(words.indices)
        first_word = np.searchsorted(cuts[:-1], np.concatenate([[0], stops]))
        offsets = taken.offsets.to_numpy()[first_word] if len(taken) else np.zeros(len(rows) + 1, np.int32)
        empty = np.append([r is None for r in rows], False)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=empty), taken.flatten())

    def batch(texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([part(p) for p in _parts(texts, part_bytes)])
        pa.default_memory_pool().release_unused()
        return encoded

    return F.arrow_udf(batch, "array<int>")(text)


def decode(pieces: Column, model: bytes) -> Column:
    """Text of an array of piece ids; null for null.  Bytes that form no character become U+FFFD."""
    def batch(ids: pa.Array) -> pa.Array:
        parts = _encoder(model).text.take(ids.flatten())  # one buffer with the bytes of all pieces
        _, ends, data = parts.buffers()
        ends = np.frombuffer(ends, np.int32)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int32)
        data, at, rows = memoryview(data or b""), 0, []
        for size in ids.value_lengths().to_pylist():
            if size is None:
                rows.append(None)
                continue
            rows.append(str(data[ends[at]:ends[at + size]], "utf-8", "replace").removeprefix(" "))
            at += size
        return pa.array(rows, pa.string())

    return F.arrow_udf(batch, "string")(pieces)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return with_pieces(docs, read_model(tokenizer_dir)).select("doc_id", "pieces", "n_pieces", "round_trip")


def with_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``pieces``, ``n_pieces`` and ``round_trip`` (null for a null text) to ``docs``."""
    small_batches(docs.sparkSession)
    encoded = docs.withColumn("pieces", encode(F.col(text), model))
    return encoded.withColumns({"n_pieces": F.when(F.col("pieces").isNotNull(), F.size("pieces")),
                                "round_trip": decode(F.col("pieces"), model) == F.translate(F.col(text), _MARK, " ")})
