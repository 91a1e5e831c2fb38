"""Token counts of the parts of a document.

A tokenizer must see the whole document: encoding each part alone gives other tokens at
the seams.  Each document is therefore encoded once; the tokens' spans are then matched
with the spans of its sections, and a token that crosses a boundary is allocated by rule.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

#: How byte-level vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A token crossing a boundary counts for the section with its first byte, the section
#: with its last byte, or for every section it touches by the share of its bytes there.
RULES = ("first", "last", "share")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tuple[Encoding, np.ndarray]:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[list(tokens.values())] = [len(t) for t in tokens]
    return Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={}), lengths


def allocate(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str) -> np.ndarray:
    """Tokens that each section [start, stop) gets; token i spans [ends[i-1], ends[i])."""
    if rule == "share":
        # tokens before a byte offset, the token around it counted in part
        upto = np.concatenate([[0], ends])
        return np.interp(stops, upto, np.arange(len(upto))) - np.interp(starts, upto, np.arange(len(upto)))
    places = ends - 1 if rule == "last" else np.concatenate([[0], ends[:-1]])[:len(ends)]
    return (np.searchsorted(places, stops) - np.searchsorted(places, starts)).astype(float)


def section_tokens(text: Column, ranks: bytes, sections: Column | None = None, rule: str = "first",
                   pattern: str = SPLIT_PATTERN) -> Column:
    """Array with the number of tokens of each section of the text.

    ``sections`` is an array of structs whose first two fields are start and end in
    characters, end excluded; they may leave gaps or overlap, and ends beyond the text
    are cut.  Without it, sections are the lines, each with its line break.  ``ranks`` is
    the content of a rank file (token in base64, rank).  A null text or null sections
    give an empty array; an empty text is one empty line.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    by_line = sections is None

    def spans(data: np.ndarray, given: list | None) -> tuple[np.ndarray, np.ndarray]:
        if by_line:
            cuts = np.concatenate([[0], np.flatnonzero(data == 10) + 1, [len(data)]])
            return cuts[:-1], cuts[1:]
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte offset of each character
        ends = np.array([list(s.values())[:2] for s in given or () if s], float).reshape(-1, 2)
        return tuple(chars[np.clip(np.nan_to_num(ends), 0, len(chars) - 1).astype(int)].T)

    def count(texts: pa.Array, given: pa.Array | None = None) -> pa.Array:
        encoding, lengths = _encoding(ranks, pattern)
        values, sizes = [], [0]
        for text, part in zip(texts.to_pylist(), given.to_pylist() if given is not None else [None] * len(texts)):
            if text is not None and (by_line or part is not None):
                starts, stops = spans(np.frombuffer(text.encode(), np.uint8), part)
                ends = lengths[encoding.encode_ordinary(text)].cumsum() if text else np.zeros(0, np.int64)
                values.append(allocate(ends, starts, np.maximum(starts, stops), rule))
                sizes.append(len(starts))
            else:
                sizes.append(0)
        flat = np.concatenate(values) if values else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat))

    if sections is None:
        return F.arrow_udf(lambda texts: count(texts), "array<double>")(text)
    return F.arrow_udf(lambda texts, given: count(texts, given), "array<double>")(text, sections)


def line_token_counts(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a document's rows sum to its token count."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = docs.select("doc_id", section_tokens(F.col("text"), ranks).alias("counts"))
    return counts.select("doc_id", F.posexplode("counts").alias("line", "n_tokens")).withColumn(
        "n_tokens", F.col("n_tokens").cast("long"))
