"""The language of a text, found by compression.

For each language a short dictionary of sample passages is kept.  A text is compressed with every
dictionary in turn; the one that makes it smallest holds the most words and endings that the text
uses, so its language wins.  When the runner-up is almost as small, the answer is marked as not certain.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PIECE = 8192  # bytes that are compressed together

_BETWEEN_LETTERS = re.compile(r"[\W\d_]+")
# Stands in every dictionary and before every piece: compression only starts to pay off after
# some bytes, which would hide the differences between languages in short texts.
_OPENER = b" " + b"0123456789" * 6 + b" "

Model = tuple[tuple[str, bytes], ...]


def letters_only(text: str) -> bytes:
    """The text's words in lower case with one space between them; empty without a letter."""
    words = _BETWEEN_LETTERS.sub(" ", text.lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", passages: int = 256,
                    passage_chars: int = 400, dictionary_bytes: int = 32_768) -> Model:
    """Languages with their dictionaries, the most common language first.

    The dictionaries are a bounded sample: each language's texts are dealt into ``passages`` groups
    by a hash, and the middle ``passage_chars`` characters of one text of each group are taken, so
    copies count once and no language is gathered in one place.  Rows without a text or a language
    teach nothing.
    """
    middle = F.greatest(F.lit(1), F.expr(f"length(`{text}`) div 2") - passage_chars // 2)
    passage = F.substring(F.col(text), middle.cast("int"), F.lit(passage_chars))
    known = docs.select(F.col(lang).cast("string").alias("lang"), passage.alias("passage")).dropna()
    hashed = known.withColumn("hash", F.xxhash64("passage"))
    sample = hashed.groupBy("lang", F.pmod("hash", F.lit(passages)).alias("group")).agg(
        F.count("*").alias("n"), F.min(F.struct("hash", "passage"))["passage"].alias("passage"))
    found: dict[str, list] = {}
    for row in sample.orderBy("lang", "group").toLocalIterator():
        found.setdefault(row["lang"], []).append((row["n"], letters_only(row["passage"])))
    common = sorted(found, key=lambda name: (-sum(n for n, _ in found[name]), name))
    return tuple((name, b" ".join(p for _, p in found[name] if p)[:dictionary_bytes]) for name in common)


@lru_cache(maxsize=4)
def _compressors(model: Model) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, passages in model:
        data = zstandard.ZstdCompressionDict(passages + _OPENER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=PIECE, dict_size=len(passages) + len(_OPENER), write_content_size=0, write_checksum=0, write_dict_id=0)
        data.precompute_compress(compression_params=params)
        made.append(zstandard.ZstdCompressor(dict_data=data, compression_params=params))
    return made


def closest_language(text: str | None, model: Model) -> tuple[str, float]:
    """The language whose dictionary makes the text smallest, and by which share it beats the next one."""
    words = letters_only(text or "")
    if not words or not model:
        return UNKNOWN, 0.0
    pieces = [_OPENER + words[i:i + PIECE] + b" " for i in range(0, len(words), PIECE)]
    sizes = [sum(len(c.compress(p)) for p in pieces) - len(pieces) * len(c.compress(_OPENER)) for c in _compressors(model)]
    best = min(range(len(sizes)), key=sizes.__getitem__)  # the more common language among equals
    if len(sizes) == 1:
        return model[best][0], 1.0
    second = min(sizes[:best] + sizes[best + 1:])
    return model[best][0], min(1.0, max(0.0, 1 - sizes[best] / second)) if second > 0 else 0.0


def language(text: Column, model: Model, margin: float = 0.03) -> Column:
    """Struct of ``lang``, ``score`` (the margin, 0 to 1) and ``certain`` (a margin of at least ``margin``).

    Whole texts count, whatever their length; letter case, digits and punctuation do not.  A text
    that is null or has no letter gives 'und' with a score of 0.
    """
    def classify(texts: pa.Array) -> pa.Array:
        found = [closest_language(t.as_py(), model) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                                           pa.array([f[1] >= margin for f in found], pa.bool_())], ["lang", "score", "certain"])

    return F.arrow_udf(classify, "lang string, score double, certain boolean")(text)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are ``held_out``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.certain")
