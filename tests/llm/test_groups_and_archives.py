"""Similarity, shards, archives, pseudonyms and benchmark search on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import components, contamination, private, sharding, similarity, warc
from tidemark.session import run_dir


def near_copies() -> list[tuple]:
    """Invented texts: a hot group of near copies, exact copies, short and missing texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(200)]
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = word()
        texts.append(" ".join(words))
    texts += [" ".join(word() for _ in range(150)) for _ in range(20)]
    texts += [texts[-1]] * 5 + [texts[0] + " more", "one two", "one two", "one  two\n", "one", None, None, "", " "]
    return list(enumerate(texts, 10))


def plain_links(rows: list[tuple]) -> dict[int, set[int]]:
    sets = {}
    for number, text in rows:
        words = (text or "").split()
        sets[number] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_similar_documents_equal_all_pairs(spark, block_rows):
    rows = near_copies()
    links = plain_links(rows)
    got = {r.doc_id: r for r in similarity.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), block_rows=block_rows).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(other) for i, other in links.items()}
    for number in got:
        reached, waiting = {number}, [number]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        assert got[number].class_id == min(reached)


def test_similar_documents_of_an_empty_table(spark):
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_is_shortened_to_the_recall():
    length = similarity.prefix_length(16, 10, 0.8, 0.99)
    reached = lambda n: 1 - (1 - 0.8 ** n) ** 16
    assert reached(length) >= 0.99 > reached(length + 1)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(1)
    rows = [(i, "t" * rng.randint(0, 400) + str(i % 150)) for i in range(600)] + [(1000 + i, "copy" * 9) for i in range(5)]
    rows += [(2000 + i, "hot " * 50) for i in range(400)] + [(3000, None), (3001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))
    got = sharding.shard_documents(docs, 6, bucket_groups=50).collect()
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(6)]
    assert len(got) == len(rows) and max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_id = {r.doc_id: r.shard for r in got}
    assert len({by_id[1000 + i] for i in range(5)}) == 1
    assert by_id == {r.doc_id: r.shard for r in sharding.shard_documents(docs.repartition(5), 6, bucket_groups=50).collect()}


def test_heavy_groups_stay_whole_on_request(spark):
    docs = spark.createDataFrame([(i, "hot " * 50 if i % 3 else f"text {i}") for i in range(300)], "doc_id long, text string")
    hot = lambda **how: {r.shard for r in sharding.shard_documents(docs, 6, **how).collect() if r.doc_id % 3}
    assert len(hot()) == 6 and len(hot(cut_heavy=False)) == 1


def test_shards_of_an_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_archive_round_trip_is_deterministic(spark):
    large = "é<p>" * 400
    rows = [(i, f"http://a.example/{i}?q=ü x\n", "page %d" % i * (i * 40)) for i in range(30)]
    rows += [(100, None, large), (101, "", large), (102, "u", large), (103, "u", "short"), (104, "u", "short"), (105, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("id", F.lit("clash"))
    manifests = [warc.write_archive(p, run_dir(spark, "warc-test"), file_bytes=2_000, range_bytes=9_000)
                 for p in (pages, pages.repartition(7), pages.orderBy(F.desc("html")).coalesce(1))]
    digests = [sorted((r.path.rpartition("/")[2], r.sha256) for r in m.collect()) for m in manifests]
    assert digests[0] == digests[1] == digests[2] and len({name.split("-")[1] for name, _ in digests[0]}) > 2
    got = {int(r.record_id): r for r in warc.read_archive(manifests[0]).collect()}
    assert len(got) == len(rows)
    for number, _, html in rows:
        row = got[number]
        assert row.payload_bytes == len((html or "").encode())
        if number in (100, 101):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "102", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, (html or "").encode())


def test_pages_without_an_id_are_spread_over_ranges(spark):
    pages = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("p"), F.col("id"))).alias("page_id"), F.lit("u").alias("url"),
                                    F.repeat(F.col("id").cast("string"), 50).alias("html"))
    manifest = warc.write_archive(pages, run_dir(spark, "warc-test"), range_bytes=20_000)
    per_file = [[r.record_id for r in warc.read_archive(manifest.filter(F.col("path") == m.path)).collect()] for m in manifest.orderBy("path").collect()]
    assert sum(set(ids) == {None} for ids in per_file) > 1
    assert [i for ids in per_file for i in ids] == [None] * 100 + sorted(f"p{i}" for i in range(300) if i % 3)


def test_archive_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archive(warc.write_archive(pages, run_dir(spark, "warc-test"))).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal data
    texts = ["write to jo.doe@mail.example.com or +1 (279) 555-0216, host 10.20.30.40, born 1984-02-29",
             "card 4111 1111 1111 1111; again jo.doe@mail.example.com", "card 4111-1111-1111-1111",
             "not a card 4111111111111112, version 1.2.3.4.5, day 2023-02-30, host 300.1.1.1", None, "", "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("old", F.lit("stay"))
    plan = private.pseudonymize(docs, "k", replaced="n")
    rows = sorted(plan.collect())
    assert [r.n for r in rows] == [4, 2, 1, 0, 0, 0, 0] and [r.text for r in rows[3:]] == texts[3:]
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
    email = rows[0].text.split()[2]
    assert email in rows[1].text and "jo.doe" not in rows[0].text
    assert rows[1].text.split()[1:5] == [*rows[2].text.split()[1].split("-")[:3], rows[2].text.split("-")[3] + ";"]
    assert private.pseudonymize(docs, "other").filter("doc_id = 0").first().text != rows[0].text


def test_cards_beside_other_numbers(spark):
    # well-known test numbers of card makers; the texts around them are made up for the test
    visa, amex = "4111 1111 1111 1111", "3782 822463 10005"
    plan = lambda texts: private.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k", replaced="n").orderBy("id")
    new_visa, new_amex = (r.text for r in plan([visa, amex]).collect())
    assert new_visa != visa and new_amex != amex
    cases = ["{v} 12/27", "{v} 123", "{v}-123", "12 {v}", "2027 {v}", "5551234567 {v}", "{v} 2027 12", "no {v} 12a", "{v} {v}", "{a} {v} 7", "5 6 7 {a}",
             "{v} 10.0.0.999", "1234 5678 9012 3456 78", "7 " * 3000 + "{v}", "1" * 50_000]
    for case, row in zip(cases, plan([c.format(v=visa, a=amex) for c in cases]).collect()):
        assert (row.text, row.n) == (case.format(v=new_visa, a=new_amex), case.count("{")), case[:40]
    kept = plan([f"{visa} 2024-02-03", f"{visa} 10.0.0.1", f"{visa} 12@example.org"]).collect()
    assert all(r.n == 2 and r.text.startswith(new_visa + " ") for r in kept)


def test_pseudonyms_equal_a_plain_computation(spark):
    """Cards, bank accounts and national numbers, all made up or published as examples."""
    key = "k"

    def shift(*parts) -> int:
        return int(hashlib.sha256("|".join(map(str, (key, *parts, key))).encode()).hexdigest()[:15], 16)

    def permuted(digits: str, kind: str) -> str:
        half, rest = len(digits) // 2, len(digits) - len(digits) // 2
        a, b = int(digits[:half]), int(digits[half:])
        for turn in range(1, 6):
            a = (a + shift(kind, 10 ** half, turn, b)) % 10 ** half
            b = (b + shift(kind + "'", 10 ** rest, turn, a)) % 10 ** rest
        return f"{a:0{half}}{b:0{rest}}"

    def fill(pattern: str, digits: str) -> str:
        left = iter(digits)
        return "".join(next(left) if c.isdigit() else c for c in pattern)

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def card(text: str) -> str:
        digits = text.replace(" ", "")
        start = digits[:4] + permuted(digits[4:-1], "card")
        return fill(text, next(start + c for c in "0123456789" if luhn(start + c)))

    def account(text: str) -> str:
        plain = text.replace(" ", "")
        new = fill(plain[4:], permuted("".join(filter(str.isdigit, plain[4:])), "account"))
        check = 98 - int("".join(str(int(c, 36)) for c in new + plain[:2] + "00")) % 97
        return fill(text, "".join(filter(str.isdigit, f"{check:02}{new}")))

    plain = lambda text, kind: fill(text, permuted("".join(filter(str.isdigit, text)), kind))
    values = {"5555555555554444": card, "3782 822463 10005": card, "6011 1111 1111 1117": card,
              "GB29 NWBK 6016 1331 9268 19": account, "DE89370400440532013000": account,
              "(212) 555-0123": lambda t: plain(t, "national phone"), "212.555.0123": lambda t: plain(t, "national phone"),
              "078-05-1120": lambda t: plain(t, "social security")}
    rows = [(i, f"a {value}, b") for i, value in enumerate(values)]
    found = private.pseudonymize(spark.createDataFrame(rows, "id int, text string"), key, replaced="n").orderBy("id").collect()
    assert [r.text for r in found] == [f"a {change(value)}, b" for value, change in values.items()]
    assert [r.n for r in found] == [1] * len(values)


def test_ordinary_numbers_and_long_texts_stay(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10 ** rng.choice(digits))) for _ in range(12)) for digits in ([4], [1, 2, 3, 4, 5, 6]) for _ in range(250)]
    texts += [" ".join(f"{rng.randrange(10_000):04}" for _ in range(12)) for _ in range(250)]
    texts += [" ".join(map(str, range(1, 40))), "GB29 NWBK 6016 1331 9268 18", "4111111111111112", "7536784127813050", "x@" + "a." * 500_000 + "1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = private.pseudonymize(docs, "k", replaced="n").orderBy("id").collect()
    changed = [r.text for r in rows if r.n or r.text != texts[r.id]]
    # four groups beside shorter numbers that pass every test of a card cannot be told from one
    assert len(changed) <= 10 and not set(changed) & set(texts[500:])
    dotted = spark.createDataFrame([("x@" + "a." * 500_000 + "com",)], "text string")
    assert private.pseudonymize(dotted, "k", replaced="n").first().n == 1


def test_permutation_never_merges_values(spark):
    size = [F.lit(n).cast("long") for n in (13, 9)]
    pairs = spark.range(13 * 9).select(private.permuted(F.floor(F.col("id") / 9), F.pmod("id", F.lit(9)), *size, F.lit("k"), "t").alias("p"))
    assert pairs.select("p.a", "p.b").distinct().count() == 13 * 9


def test_benchmark_items_are_found_exact_and_reworded(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijk", k=5))
    items = [[word() for _ in range(rng.randint(15, 60))] for _ in range(12)]
    noise = lambda n: [word() for _ in range(n)]
    docs, expected = [(0, None), (1, ""), (2, " ".join(noise(300)))], set()
    for number, item in enumerate(items):
        reworded = [w for k, w in enumerate(item) if k % 8]
        for copy in (item, [w.upper() + "," for w in item], reworded):
            expected.add((len(docs), number))
            docs.append((len(docs), " ".join(noise(90) + copy + noise(70))))
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, "")]
    found = contamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(benchmark, "item_id long, text string"), block_items=5)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_reworded_item_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijk", k=5))
    item = [word() for _ in range(25)]
    copy = " ".join(w for k, w in enumerate(item) if k not in (2, 7, 11, 16))
    docs = [(i, " ".join([word() for _ in range(60)] + [copy] * (i % 3 == 0) + [word() for _ in range(40)])) for i in range(60)]
    found = contamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(0, 60, 3))


def test_every_document_shapes_the_latent_space(spark):
    """The added-up passages weigh as much as the passages of all documents, and point the same way."""
    rng, terms = np.random.default_rng(5), 40
    topics = rng.dirichlet(np.full(terms, 0.1), 4)
    texts = [rng.choice(terms, rng.integers(5, 100), p=topics[i % 4]).astype(np.int32) for i in range(6_000)]
    docs = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(texts)], "id long, words binary")
    weight, dense = rng.uniform(0.5, 2, terms), []
    for text in texts:
        for start, stop in zip(*contamination.windows(len(text), 32)):
            row = np.bincount(text[start:stop], minlength=terms) * weight
            dense.append(row / np.linalg.norm(row))
    dense = np.array(dense)
    sums = [np.frombuffer(r.total).reshape(-1, terms) for r in contamination.passage_sums(docs, weight, 32).collect()]
    found = sum(part.T @ part for part in sums)
    assert abs(np.trace(found) / len(dense) - 1) < 0.1
    lead = np.linalg.eigh(found)[1][:, -4:]
    best = np.linalg.svd(dense, full_matrices=False)[1][:4]
    assert np.linalg.norm(dense @ lead) ** 2 > 0.97 * (best ** 2).sum()


def test_common_subsequence_equals_the_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice([b"x", b"y", b"z"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = {w: sum(1 << k for k, y in enumerate(b) if y == w) for w in b}
        assert contamination.common_subsequence(a, places, len(b)) == table[-1][-1]
