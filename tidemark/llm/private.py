"""Replacing personal data in texts by pseudonyms of the same format.

A keyed permutation (a Feistel network over the valid values of each format) maps card
numbers to card numbers of the same maker with a right check digit, phone numbers to phone
numbers, IPv4 addresses to addresses and dates to dates.  One value gets the same pseudonym in every
document, and two values never share one, so records stay linked.  E-mail names and secret
tokens have no numeric format; they get keyed digests of their own kind.

Everything is a column expression: texts never leave the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Formats looked for, each tried in this order at every place of a text.
FORMATS = {
    "secret": r"(?=[A-Fa-f]*+[0-9])(?<=(?i:token|secret|password|passwd|api_key|apikey)[ ]?[=:][ ]?[\"']?)"
              r"[0-9A-Fa-f]{32,64}+(?![0-9A-Za-z])",
    "email": r"(?<![\w.%+-])\w[\w.%+-]*+@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}+",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3,4}[ -]?\d{4}(?!\d)",
    "national phone": r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-.]\d{4}(?![\w-]|\.\d)",
    "social security number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])",
    "bank account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])[2-6]\d{12,18}+(?![\w-])",
    "card groups": r"(?<![\w.-])\d{4}(?:[ -]\d{4}(?!\w|-\d\d-\d\d)){3,}+",
    "short grouped card": r"(?<![\w.-])3\d{3}(?<space>[ -])\d{6}\k<space>\d{4,5}(?!\w)",
}

#: Numbers that card makers give out, by their first digits and length.
CARD_RANGES = (r"^(4\d{12}(\d{3}){0,2}|5[1-5]\d{14}|2(22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720)\d{12}|3[47]\d{13}"
               r"|3(0[0-5]|[689]\d)\d{11}|35(2[89]|[3-8]\d)\d{12}|6(011|4[4-9]\d|5\d\d)\d{12,15}|62\d{14,17})$")

_CARD_ROW = r"^\d{4}([ -]\d{4}){3,}$"
_ANY = "|".join(FORMATS.values())
_FIRST_DAY, _DAYS = "1900-01-01", (270, 271)  # 73,170 days, up to May 2100


def _keyed(key: Column, *parts: Column) -> Column:
    """60 bits of a keyed SHA-256 as BIGINT."""
    digest = F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts], key), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str,
             rounds: int = 5) -> Column:
    """Keyed permutation of the pairs (left, right) with left < left_size and right < right_size.

    Every round shifts one half by an amount that depends only on the other, so it can be
    undone and no two pairs meet.
    """
    def step(pair: Column, number: Column) -> Column:
        a = F.pmod(pair["a"] + F.pmod(_keyed(key, F.lit(kind), left_size, number, pair["b"]), left_size), left_size)
        return F.transform(F.array(a), lambda a: F.struct(a.alias("a"), F.pmod(
            pair["b"] + F.pmod(_keyed(key, F.lit(kind + "'"), right_size, number, a), right_size), right_size).alias("b")))[0]

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Permutation of the digit strings of one length (at most 36 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10), n).cast("long")
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), power(half), power(rest), key, kind)
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, F.lit("0")), F.lpad(p["b"].cast("string"), rest, F.lit("0"))))


def _filled(pattern: Column, digits: Column) -> Column:
    """The text of ``pattern`` with its digits replaced in order."""
    places = F.sequence(F.lit(1), F.length(pattern))
    return F.array_join(F.transform(places, lambda i: F.when(
        F.substr(pattern, i, F.lit(1)).rlike("[0-9]"),
        F.substr(digits, F.length(_digits(F.substr(pattern, F.lit(1), i))), F.lit(1))).otherwise(F.substr(pattern, i, F.lit(1)))), "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _is_card(digits: Column) -> Column:
    return digits.rlike(CARD_RANGES) & _luhn(digits)


def _new_card(digits: Column, key: Column) -> Column:
    """Another number that begins with the same four digits and has a right check digit."""
    middle = _permuted_digits(F.substr(digits, F.lit(5), F.length(digits) - 5), key, "card")
    return _let(_let(middle, lambda m: F.concat(F.substr(digits, F.lit(1), F.lit(4)), m)), lambda n: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda check: F.concat(n, check.cast("string"))), _luhn)[0])


def _card(value: Column, key: Column) -> Column:
    return _let(_digits(value), lambda d: F.when(_is_card(d), _let(_new_card(d, key), lambda new: _filled(value, new))).otherwise(value))


def _card_groups(value: Column, key: Column) -> Column:
    """A row of four-digit groups that is made up of cards, but for two groups before or after them.

    Longer rows are tables of numbers, some of which look like cards by chance.
    """
    def row(digits: Column) -> Column:
        groups = F.floor(F.length(digits) / 4).cast("int")
        cards = lambda skipped: F.floor((groups - skipped) / 4).cast("int")
        parts = lambda skipped: F.transform(F.sequence(F.lit(0), F.greatest(cards(skipped), F.lit(1)) - 1),
                                            lambda i: F.substr(digits, 4 * skipped + 16 * i + 1, F.lit(16)))
        fits = F.filter(F.array(*map(F.lit, range(3))), lambda skipped: (skipped + F.pmod(groups - skipped, F.lit(4)) <= 2)
                        & F.forall(parts(skipped), _is_card))
        new = lambda skipped: F.concat(
            F.substr(digits, F.lit(1), 4 * skipped), F.array_join(F.transform(parts(skipped), lambda part: _new_card(part, key)), ""),
            F.substr(digits, 4 * skipped + 16 * cards(skipped) + 1, F.length(digits)))
        return _let(fits, lambda found: F.when(F.size(found) == 0, value).otherwise(_let(new(found[0]), lambda d: _filled(value, d))))

    return _let(_digits(value), row)


def _remainder(text: Column) -> Column:
    """Remainder by 97 of a text of digits and letters, where A counts as 10 and Z as 35."""
    def step(sum_: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        return F.pmod(F.when(letter, sum_ * 100 + F.ascii(char) - 55).otherwise(sum_ * 10 + F.ascii(char) - 48), F.lit(97))
    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _bank_account(value: Column, key: Column) -> Column:
    """International account numbers with right check digits; only the digits change."""
    def changed(plain: Column) -> Column:
        country, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5), F.length(plain))
        new = _let(_permuted_digits(_digits(account), key, "account"), lambda d: _filled(account, d))
        both = _let(new, lambda n: F.concat(F.lpad((98 - _remainder(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), n))
        right = (_remainder(F.concat(account, F.substr(plain, F.lit(1), F.lit(4)))) == 1) & (F.length(_digits(account)) > 1)
        return F.when(right, _let(both, lambda b: _filled(value, _digits(b)))).otherwise(value)

    return _let(F.replace(value, F.lit(" "), F.lit("")), changed)


def _number(value: Column, key: Column, kind: str) -> Column:
    return _let(_permuted_digits(_digits(value), key, kind), lambda d: _filled(value, d))


def _phone(value: Column, key: Column) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}?(?=[ (-]|\d{9,}$|\d{2,4}[ -])", 0)
    rest = F.substr(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _let(_permuted_digits(_digits(rest), key, "phone"), lambda d: _filled(rest, d)))


def _address(value: Column, key: Column) -> Column:
    def swapped(parts: Column) -> Column:
        size = F.lit(65536).cast("long")
        pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, "address")
        octets = _let(pair, lambda p: F.concat_ws(".", *[F.shiftright(p[h], s).bitwiseAND(F.lit(255).cast("long")).cast("string")
                                                         for h in "ab" for s in (8, 0)]))
        return F.when(F.array_max(parts) <= 255, octets).otherwise(value)

    return _let(F.split(value, r"\.").cast("array<int>"), swapped)


def _date(value: Column, key: Column) -> Column:
    def swapped(day: Column) -> Column:
        first, second = (F.lit(n).cast("long") for n in _DAYS)
        pair = permuted(F.floor(day / second), F.pmod(day.cast("long"), second), first, second, key, "date")
        moved = _let(pair, lambda p: F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["a"] * second + p["b"]).cast("int")), "yyyy-MM-dd"))
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), moved).otherwise(value)

    return _let(F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")), swapped)


def _email(value: Column, key: Column) -> Column:
    name = F.substr(F.sha2(F.concat_ws("|", key, F.lower(value), key), 256), F.lit(1), F.lit(16))
    return F.concat(F.lit("u"), name, F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: Column) -> Column:
    return F.substr(F.sha2(F.concat_ws("|", key, F.lit("secret"), value, key), 256), F.lit(1), F.length(value))


def pseudonym(value: Column, key: Column) -> Column:
    """What replaces one found value.  A value that fails its format's validation stays as it is."""
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.startswith("+"), _phone(value, key))
            .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), _secret(value, key))
            .when(value.rlike(r"^[A-Z]{2}\d\d"), _bank_account(value, key))
            .when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), _address(value, key))
            .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, key))
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _number(value, key, "social security"))
            .when(value.rlike(r"^\(?\d{3}\)?[-. ]*\d{3}[-.]\d{4}$"), _number(value, key, "national phone"))
            .when(value.rlike(_CARD_ROW), _card_groups(value, key))
            .otherwise(_card(value, key)))


def given_key(spark: SparkSession) -> str:
    """The key in ``spark.tidemark.pseudonymKey``; without it, a new one, which links values within one run only."""
    return spark.conf.get("spark.tidemark.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", replaced: str | None = None) -> DataFrame:
    """Replace personal data in ``text``; all other columns stay.

    Looked for are e-mail addresses, international phone numbers and those written like 212-555-0123,
    social security numbers, IPv4 addresses, ISO dates, international bank account numbers and
    payment cards with right check digits, and hexadecimal secrets after a name such as ``token``.
    ``replaced`` names a column that gets the number of values changed.  A null text stays null, with
    0 values changed; an empty one stays empty.  Repeated rows are changed alike.  Whoever has the key
    can undo the pseudonyms; it stands in the query's plan.
    """
    secret = F.lit(key)
    whole = F.col(text)
    found_values = F.regexp_extract_all(whole, F.lit(_ANY), F.lit(0))
    changes = F.transform(found_values, lambda value: _let(pseudonym(value, secret), lambda new: F.struct(
        new.alias("new"), F.when(new == value, 0).when(value.rlike(_CARD_ROW), F.floor(F.length(_digits(value)) / 16).cast("int"))
        .otherwise(1).alias("n"))))
    changes = F.when(whole.rlike("[0-9@]"), changes)  # every format has a digit or an @
    found = docs.withColumn("_changes", changes)
    gaps = F.split(whole, _ANY, -1)
    rebuilt = F.array_join(F.zip_with(gaps, F.col("_changes.new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    columns = {text: F.when(F.size("_changes") > 0, rebuilt).otherwise(whole)}
    if replaced:
        columns[replaced] = F.coalesce(F.aggregate("_changes.n", F.lit(0), lambda a, n: a + n), F.lit(0)).cast("long")
    return found.withColumns(columns).drop("_changes")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pseudonymize(docs.select("doc_id", "text"), key or given_key(spark), replaced="n_replaced")
