"""Document quality by weak supervision.

Several simple rules look at each document and vote *good*, *bad* or abstain.
Expectation maximisation over the vote patterns of the whole corpus estimates how
often each rule is right when it votes, and each document gets the posterior
probability of being good.  No rule alone decides, and no labels are needed.

Only the counts per vote pattern leave the executors: with eight rules at most
3^8 = 6,561 of them, however large the corpus is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import window_hashes

GOOD, BAD, ABSTAIN = 2, 1, 0

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_upper", "n_letters", "n_clean_words", "n_end_marks")

_SYMBOLS = b"#*$%&|<>"
_SPACE = bytes(range(9, 14)) + b" "
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a code point after its first
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


def _kinds() -> bytes:
    """Each byte's kind: a letter or digit, a mark that ends a sentence, other punctuation, space, the rest."""
    kinds = bytearray(b"x" * 128 + b"a" * 128)
    for members, kind in ((_LETTERS + b"0123456789", "a"), (b".?!", "."), (b",;:", ","), (_SPACE, " ")):
        for byte in members:
            kinds[byte] = ord(kind)
    return bytes(kinds)


_KINDS = _kinds()


def text_signals(text: bytes) -> tuple[int, ...]:
    """The counts named in ``SIGNALS`` for one text.

    ``word_chars`` are code points inside words; ``n_dup_lines`` are lines with a word
    that equal an earlier line; ``n_repeat_words`` are words inside three-word windows
    that occur at least twice in the text, their first occurrence included.
    ``n_clean_words`` end in a letter or digit and at most one punctuation mark, and
    ``n_end_marks`` in one that ends a sentence.
    """
    words = text.split()
    n = len(words)
    dup_lines, seen = 0, set()
    for line in text.split(b"\n"):
        if line.strip():
            dup_lines += line in seen
            seen.add(line)
    repeated = 0
    if n >= 3:
        windows = window_hashes(np.fromiter(map(hash, words), np.int64, n).view(np.uint64), 3)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            again = np.isin(windows, twice)
            covered = np.zeros(n, bool)
            for shift in range(3):
                covered[shift:n - 2 + shift] |= again
            repeated = int(covered.sum())
    kinds = text.translate(_KINDS) + b" "
    end_marks = kinds.count(b"a. ")
    return (n, len(text.translate(None, _SPACE + _CONTINUED)), len(text) - len(text.translate(None, _SYMBOLS)),
            dup_lines, repeated,
            len(text) - len(text.translate(None, _UPPER)), len(text) - len(text.translate(None, _LETTERS)),
            kinds.count(b"a ") + kinds.count(b"a, ") + end_marks, end_marks)


def _signal_structs(texts: pa.Array) -> pa.Array:
    rows = [text_signals(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    columns = zip(*rows) if rows else [[] for _ in SIGNALS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], SIGNALS)


def signals(text: Column) -> Column:
    """A struct of ``SIGNALS`` for each text; a null text counts as empty."""
    return F.arrow_udf(_signal_structs, "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">")(text)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """Abstains between the two conditions and where the value is undefined."""
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote from a struct of ``SIGNALS``.

    Rules that look for one kind of damage only ever vote bad; the others describe
    ordinary prose and can vote both ways.
    """
    n = s["n_words"]
    never = F.lit(False)
    mean_length, clean, ends = (_share(s[c], n) for c in ("word_chars", "n_clean_words", "n_end_marks"))
    return {
        "length": _vote(n, never, n < 20),
        "word_length": _vote(mean_length, mean_length.between(3, 8), ~mean_length.between(2, 14)),
        "symbols": _vote(n, never, s["n_symbols"] >= 0.1 * n),
        "clean_words": _vote(clean, clean >= 0.9, clean < 0.7),
        "capitals": _vote(n, never, (s["n_letters"] >= 20) & (s["n_upper"] >= 0.4 * s["n_letters"])),
        "sentences": _vote(ends, ends.between(0.02, 0.4), ends < 0.01),
        "repeated_words": _vote(n, never, s["n_repeat_words"] >= 0.3 * n),
        "repeated_lines": _vote(n, never, s["n_dup_lines"] * 10 >= n),
    }


@dataclass(frozen=True)
class RuleModel:
    """What the corpus says about the rules.

    ``good_share`` is the estimated share of good documents.  ``bad[rule]`` and
    ``good[rule]`` hold the probabilities that the rule abstains, votes bad and votes
    good on documents of that class.
    """

    good_share: float
    bad: dict[str, list[float]]
    good: dict[str, list[float]]

    def accuracy(self, rule: str) -> float:
        """How often the rule is right when it votes."""
        right = self.good_share * self.good[rule][GOOD] + (1 - self.good_share) * self.bad[rule][BAD]
        wrong = self.good_share * self.good[rule][BAD] + (1 - self.good_share) * self.bad[rule][GOOD]
        return right / (right + wrong)

    def good_probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for rule, vote in votes.items():
            abstain, bad, good = (float(np.log(g / b)) for g, b in zip(self.good[rule], self.bad[rule]))
            odds = odds + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(abstain)
        return 1 / (1 + F.exp(-odds))


def fit_rules(voted: DataFrame, rules: list[str], rounds: int = 200, smoothing: float = 0.5) -> RuleModel:
    """Estimate the rules' behaviour from all rows of ``voted``, one vote column per rule.

    The start takes a document with any bad vote as probably bad, which also fixes which
    class is the good one.  Damage shows in more than one rule, so a document on which
    a single rule misfires moves to the good class as the estimates settle.  An empty
    table gives rules whose votes say nothing.
    """
    patterns = sorted(voted.groupBy(*rules).count().collect())
    votes = np.array([row[:-1] for row in patterns], int).reshape(-1, len(rules))
    count = np.array([row[-1] for row in patterns], float)
    cast = np.stack([votes == v for v in (ABSTAIN, BAD, GOOD)], axis=2).astype(float)  # pattern, rule, vote
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.99)
    for _ in range(rounds):
        seen = [np.einsum("p,prv->rv", count * w, cast) + smoothing for w in (1 - good, good)]
        bad_votes, good_votes = (x / x.sum(axis=1, keepdims=True) for x in seen)
        share = float((count @ good + smoothing) / (count.sum() + 2 * smoothing))
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", cast, np.log(good_votes / bad_votes))
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        change, good = np.abs(new - good).max(initial=0), new
        if change < 1e-9:
            break
    return RuleModel(share, dict(zip(rules, bad_votes.tolist())), dict(zip(rules, good_votes.tolist())))


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Add ``quality``: the signals, ``base_failed``, ``good_probability`` and ``kept``.

    All columns of ``docs`` stay (one called ``quality`` is replaced).  Two plain limits
    come before the votes: texts under ``min_words`` words and texts in which more than
    ``max_repeat_percent`` of the words sit in repeated three-word windows fail.  A null
    text counts as empty, so it fails.  Repeated rows are judged alike.
    """
    votes = rule_votes(F.col("s"))
    model = fit_rules(docs.select(signals(F.col(text)).alias("s")).select(*[v.alias(k) for k, v in votes.items()]), list(votes))
    judged = docs.withColumn("quality", signals(F.col(text)))
    s = F.col("quality")
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])
    good = model.good_probability(rule_votes(s))
    return judged.withColumn("quality", F.struct(
        *[s[name].alias(name) for name in SIGNALS], failed.alias("base_failed"),
        good.alias("good_probability"), (~failed & (good >= threshold)).alias("kept")))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    q = F.col("quality")
    return judge_quality(docs.select("doc_id", "text")).select(
        "doc_id", *[q[c].alias(c) for c in (*SIGNALS[:5], "base_failed", "kept", "good_probability")])
