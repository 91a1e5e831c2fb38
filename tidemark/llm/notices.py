"""Licence notices in documents: exact phrases and short notices with a few typing errors.

A notice of length m may differ from its standard wording by k = m // ``letters_per_edit``
inserted, dropped or changed characters.  Cut into k + 1 pieces, any such copy still
holds one piece unchanged, so plain searches for the pieces find every candidate place;
bounded-error matching of the whole notice then decides and gives the span.  Words in
square brackets tell a licence from its relatives and must stand there without an error.
A notice inside the span of a longer one, as "creative commons attribution" in
"creative commons attribution noncommercial", does not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of short licence notices (lower case, words joined by one space), and their labels.
NOTICES = {
    "licensed under the apache license version [2] 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the [mit] license": "mit",
    "licensed under the [mit] license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under the mozilla public license": "mpl",
    "under the terms of the gnu [lesser] general public license": "lgpl",
    "under the terms of the gnu [library] general public license": "lgpl",
    "licensed under the gnu [lesser] general public license": "lgpl",
    "under the terms of the gnu [affero] general public license": "agpl",
    "licensed under the gnu [affero] general public license": "agpl",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license": "gpl",
    "permission is granted to copy distribute and or modify this document": "gfdl",
    "under the terms of the gnu free documentation license": "gfdl",
    "made available under the terms of the eclipse public license": "epl",
    "licensed under the european union public licence": "eupl",
    "distributed under the boost software license": "boost",
    "this font software is licensed under the sil open font license": "ofl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated the work to the public domain by waiving all": "cc0",
    "licensed under cc [0]": "cc0",
    "licensed under [cc0]": "cc0",
    "licensed under cc by": "cc-by",
    "licensed under cc by [sa]": "cc-by-sa",
    "licensed under cc by [nd]": "cc-by-nd",
    "licensed under cc by [nc]": "cc-by-nc",
    "licensed under cc by [nc] [sa]": "cc-by-nc-sa",
    "licensed under cc by [nc] [nd]": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution [sharealike]": "cc-by-sa",
    "creative commons attribution [share] [alike]": "cc-by-sa",
    "creative commons attribution [noderivatives]": "cc-by-nd",
    "creative commons attribution [noderivs]": "cc-by-nd",
    "creative commons attribution [noncommercial]": "cc-by-nc",
    "creative commons attribution [non] [commercial]": "cc-by-nc",
    "creative commons attribution [noncommercial] [sharealike]": "cc-by-nc-sa",
    "creative commons attribution [noncommercial] [noderivatives]": "cc-by-nc-nd",
    "creative commons attribution [noncommercial] [noderivs]": "cc-by-nc-nd",
    "all rights reserved": "reserved",
}

#: Licence identifiers that may follow "SPDX-License-Identifier:", each its own label.
SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
        "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
        "AGPL-3.0-or-later", "EPL-2.0", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "Unlicense", "Zlib")
NOTICES |= {"spdx license identifier " + " ".join(f"[{word}]" for word in re.split("[-.]", name.lower())): name.lower() for name in SPDX}

#: Letters A-Z in lower case; every other ASCII character that is no letter or digit is a gap.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                               ("edits", pa.int64()), ("similarity", pa.float64())]))
_RESULT = ("struct<n_words:bigint, places:array<struct<label:string,word:bigint>>, matches:array<struct<"
           "label:string,first_word:bigint,last_word:bigint,edits:bigint,similarity:double>>>")


def _found(text: bytes, part: bytes):
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class _Notice(NamedTuple):
    text: bytes
    edits: int
    seeds: list[tuple[int, bytes]]  # (offset, piece)
    exact: list[bytes]
    triples: list[bytes]  # all runs of three letters
    pattern: regex.Pattern

    def possible(self, window: bytes) -> bool:
        """Whether the window holds the exact words and enough triples: an edit changes three at most."""
        return (all(word in window for word in self.exact)
                and sum(t in window for t in self.triples) >= len(self.triples) - 3 * self.edits)


@lru_cache(maxsize=1000)
def _search(marked: str, letters_per_edit: int) -> _Notice:
    notice = marked.replace("[", "").replace("]", "").encode()
    edits = len(notice) // letters_per_edit
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    seeds = [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]
    parts = regex.split(rb" ?\[(.*?)\]", marked.encode())  # every second one is exact
    pattern = b"".join(b" %b(?![^ ])" % regex.escape(part) if i % 2 else b"(?:%b){e<=%d}" % (regex.escape(part), edits)
                       for i, part in enumerate(parts) if part)
    return _Notice(notice, edits, seeds, [b" %b " % word for word in parts[1::2]],
                   [notice[i:i + 3] for i in range(len(notice) - 2)], regex.compile(b"(?b)" + pattern))


@lru_cache(maxsize=10)
def _seeds(notices: tuple[str, ...], letters_per_edit: int) -> ahocorasick.Automaton:
    """Finds the seeds of all notices in one pass; each gives its (notice, distance from the notice's start to the seed's last letter)."""
    places: dict[bytes, list[tuple[str, int]]] = {}
    for marked in notices:
        for offset, seed in _search(marked, letters_per_edit).seeds:
            places.setdefault(seed, []).append((marked, offset + len(seed) - 1))
    found = ahocorasick.Automaton()
    for seed, uses in places.items():
        found.add_word(seed.decode("latin-1"), uses)
    found.make_automaton()
    return found


def _outermost(matches: list[dict]) -> list[dict]:
    """Matches that do not lie inside another one, by place; of equal spans the one with the fewest edits."""
    kept: list[dict] = []
    for match in sorted(matches, key=lambda m: (m["first_word"], -m["last_word"], m["edits"])):
        if not kept or match["last_word"] > kept[-1]["last_word"]:
            kept.append(match)
    return kept


def find_in_text(text: bytes, phrases: dict[str, str], notices: dict[str, str],
                 letters_per_edit: int) -> tuple[int, list[dict], list[dict]]:
    """Number of words, exact phrase places, and matched notices of one text."""
    words = text.translate(_WORD_BYTES).split()
    plain = b" " + b" ".join(words) + b" "
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)  # the n-th word follows the n-th gap
    places = []
    for phrase, label in phrases.items():
        part, at = b" %b " % phrase.encode(), -1
        while (at := plain.find(part, at + 1)) >= 0:
            places.append({"label": label, "word": bisect_left(gaps, at)})

    starts: dict[str, set[int]] = {}
    for end, uses in _seeds(tuple(notices), letters_per_edit).iter(plain.decode("latin-1")):
        for marked, offset in uses:
            starts.setdefault(marked, set()).add(end - offset)
    matches = []
    for marked, candidates in starts.items():
        notice = _search(marked, letters_per_edit)
        edits, size = notice.edits, len(notice.text)
        done = 0  # notices do not overlap themselves
        for start in sorted(max(0, at - edits) for at in candidates):
            end = start + size + 3 * edits
            if start + edits < done or not notice.possible(plain[start:end + 1]):
                continue
            hit = notice.pattern.search(plain, max(start, done), end)
            if hit and sum(hit.fuzzy_counts) <= edits:
                done = hit.end()
                changed = sum(hit.fuzzy_counts)
                first = bisect_right(gaps, hit.start()) - (plain[hit.start()] != 32)
                matches.append({"label": notices[marked], "first_word": first,
                                "last_word": first + len(hit.group().split()) - 1,
                                "edits": changed, "similarity": 1 - changed / size})
    return len(words), places, _outermost(matches)


def notices_found(text: Column, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  letters_per_edit: int = 10) -> Column:
    """Struct of ``n_words``, exact ``places`` and near ``matches`` for each text.

    Words are runs of letters A-Z, digits and non-ASCII characters; positions count
    words from 0.  The whole text is searched; a null text counts as empty.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    def search(texts: pa.Array) -> pa.Array:
        rows = [find_in_text(t or b"", phrases, notices, letters_per_edit) for t in texts.cast(pa.binary()).to_pylist()]
        n, places, matches = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(places, _PLACES),
                                           pa.array(matches, _MATCHES)], ["n_words", "places", "matches"])

    return F.arrow_udf(search, _RESULT)(text)


def licence_notices(spark, tables_dir: str) -> DataFrame:
    """Where each document names a licence, which ones, and how sure that is.

    The score is 1 for an exact phrase, else the similarity of the best notice, else 0.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    places, matches = F.col("found.places"), F.col("found.matches")
    named = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return docs.select("doc_id", notices_found(F.col("text")).alias("found")).select(
        "doc_id", F.col("found.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"),
        F.array_max(places["word"]).alias("last_word"),
        named(places["label"]).alias("base_labels"),
        named(F.concat(places["label"], matches["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0))).alias("score"),
        matches.alias("matches"))
