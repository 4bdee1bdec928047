"""Replace personal data by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: a card number becomes
another valid card number, a date another date, an address another address. Equal
values get equal pseudonyms in every document, so records stay linked, different
values never meet, and nobody without the key can go back. Everything is built from
SQL functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.sources.tables import read_table

ROUNDS = 6
KEY_SETTING = "spark.runwarden.pseudonymKey"
#: What counts as personal data, by kind; the first that fits at a place is taken.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "credential": r"(?i:\b(?:token|secret|password|passwd|api_?key)\s*[:=]\s*[\"']?)[A-Za-z0-9_+/-]{12,}",
    "date": r"(?<![0-9.-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])|(?<![0-9/])[0-3][0-9]/[01][0-9]/(?:19|20)[0-9]{2}(?![0-9/])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
            r"|[0-9]{4}[ -][0-9]{4}[ -][0-9]{5}|[0-9]{4}(?:[ -][0-9]{3}){3}|[0-9]{6}[ -][0-9]{13})(?![0-9])",
}
_BUT_CARDS = "|".join(f"(?:{pattern})" for kind, pattern in PATTERNS.items() if kind != "card")
#: Four groups of four digits, whatever follows: the same place may also start a longer card.
_SIXTEEN = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])"


def _keyed(key: str, round_number: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("/", F.lit(key), round_number.cast("string"), value.cast("string")), 256)


def permute_text(text: Column, key: str) -> Column:
    """A keyed permutation of strings in which every digit and ASCII letter keeps its class."""
    half = F.floor(F.length(text) / 2).cast("int")

    def moved(letters: Column, digest: Column) -> Column:
        # As a variable the digest is worked out once, not for every letter.
        return F.transform(F.array(digest), lambda known: shifted(letters, known))[0]

    def shifted(letters: Column, digest: Column) -> Column:
        def step(letter: Column, index: Column) -> Column:
            shift = F.conv(F.substring(digest, (index % 15) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(letter)
            within = lambda first, size: F.char((code - first + shift) % size + first)
            return (F.when(letter.rlike("[0-9]"), within(48, 10)).when(letter.rlike("[a-z]"), within(97, 26))
                    .when(letter.rlike("[A-Z]"), within(65, 26)).otherwise(letter))
        return F.concat_ws("", F.transform(F.split(letters, ""), step))

    start = F.struct(F.substring(text, F.lit(1), half).alias("a"),
                     F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))), start,
        lambda halves, number: F.struct(
            halves["b"].alias("a"), moved(halves["a"], _keyed(key, number, halves["b"])).alias("b")),
        lambda halves: F.concat(halves["a"], halves["b"]))


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to high * low - 1."""
    def mixed(number: Column, size: int, turn: int, other: Column) -> Column:
        digest = F.conv(F.substring(_keyed(key, F.lit(turn), other), 1, 12), 16, 10).cast("long")
        return (number + digest) % size

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))

    def both(halves: Column, turn: Column) -> Column:
        first = F.struct(mixed(halves["a"], high, 0, F.concat_ws("/", turn, halves["b"])).alias("a"), halves["b"].alias("b"))
        return F.transform(F.array(first), lambda now: F.struct(
            now["a"].alias("a"), mixed(now["b"], low, 1, F.concat_ws("/", turn, now["a"])).alias("b")))[0]

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS // 2))), start, both,
                       lambda halves: halves["a"] * low + halves["b"])


def luhn_sum(digits: Column) -> Column:
    """Luhn's weighted digit sum; a whole number is valid if it is a multiple of 10."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in turn, by those of ``digits``."""
    def fill(letter: Column, index: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(form, F.lit(1), index + 1), "[^0-9]", ""))
        return F.when(letter.rlike("[0-9]"), F.substring(digits, seen, F.lit(1))).otherwise(letter)
    return F.concat_ws("", F.transform(F.split(form, ""), fill))


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    closed = F.transform(F.array(payload), lambda own: F.concat(
        own, ((10 - luhn_sum(F.concat(own, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return _refilled(value, closed)


def _as_date(value: Column) -> Column:
    return F.when(value.contains("-"), F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))).otherwise(
        F.try_to_timestamp(value, F.lit("dd/MM/yyyy"))).cast("date")


def _date(value: Column, key: str) -> Column:
    day = F.datediff(_as_date(value), F.lit("1900-01-01").cast("date"))
    # The days of 1900 to 2099 are 250 x 292 and 7 x 7 more.
    other = F.when(day < 73_000, permute_number(day, 250, 292, key)).otherwise(
        permute_number(day - 73_000, 7, 7, key) + 73_000)
    moved = F.date_add(F.lit("1900-01-01").cast("date"), other.cast("int"))
    return F.when(value.contains("-"), F.date_format(moved, "yyyy-MM-dd")).otherwise(
        F.date_format(moved, "dd/MM/yyyy"))


def _address(value: Column, key: str) -> Column:
    number = reduce(lambda total, part: total * 256 + F.split_part(value, F.lit("."), F.lit(part)).cast("long"),
                    range(1, 5), F.lit(0).cast("long"))
    return F.transform(F.array(permute_number(number, 65_536, 65_536, key)), lambda own: F.concat_ws(
        ".", *[F.shiftright(own, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]))[0]


def _whole(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def is_valid(value: Column) -> Column:
    """Whether a date is on the calendar and a long number has a card's check digit."""
    return (F.when(_whole(value, "date"), _as_date(value).isNotNull())
            .when(_whole(value, "card"), luhn_sum(F.regexp_replace(value, "[^0-9]", "")) % 10 == 0)
            .otherwise(True))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that a pattern found and ``is_valid`` confirmed."""
    name_end = F.length(value) - F.length(F.substring_index(value, ".", -1))
    lead = F.regexp_extract(value, r"^(.*[:=]\s*[\"']?)", 1)
    return (
        F.when(value.contains("@"), F.concat(
            permute_text(F.substring(value, F.lit(1), name_end), key), F.substring_index(value, ".", -1)))
        .when(_whole(value, "credential"), F.concat(
            lead, permute_text(F.substring(value, F.length(lead) + 1, F.length(value)), key)))
        .when(_whole(value, "date"), _date(value, key)).when(_whole(value, "address"), _address(value, key))
        .when(_whole(value, "card"), _card(value, key))
        .otherwise(permute_text(value, key)))


def _patterns(text: Column) -> Column:
    """What to look for in ``text``: every kind, but of the cards only those that are valid.

    Groups of digits beside a card can look like a part of it, so a card is looked for
    from each group on, and only numbers with a valid check digit take their place.
    """
    def starting(card: str) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?<![0-9])(?=({card}))"), F.lit(1))

    numbers = F.array_distinct(F.concat(starting(_SIXTEEN), starting(PATTERNS["card"])))
    valid = F.filter(numbers, lambda number: luhn_sum(F.regexp_replace(number, "[^0-9]", "")) % 10 == 0)
    cards = F.concat(F.lit(f"{_BUT_CARDS}|(?<![0-9])(?:"), F.array_join(valid, "|"), F.lit(")(?![0-9])"))
    return F.when(text.rlike(PATTERNS["card"]) & (F.size(valid) > 0), cards).otherwise(F.lit(_BUT_CARDS))


def pseudonymise(rows: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``rows`` with the personal data in ``text`` replaced and counted in ``n_replaced``.

    Whole texts are searched. Dates that no calendar has and long numbers without a
    valid check digit are not personal data and stay. Null texts stay null, texts without personal data stay
    as they are, and an input column n_replaced is replaced.
    """
    source = F.col(text)
    found = F.when(source.rlike("[0-9@=:]"), F.regexp_extract_all(source, F.col("_patterns"), F.lit(0)))
    marked = rows.drop("n_replaced").withColumn("_patterns", _patterns(source)).withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    names = F.transform("_found", lambda value: F.when(is_valid(value), pseudonym(value, key)).otherwise(value))
    joined = F.concat_ws("", F.flatten(F.zip_with(
        F.split(source, F.col("_patterns"), -1), names, lambda kept, name: F.array(kept, F.coalesce(name, F.lit(""))))))
    columns = [F.when(F.size("_found") > 0, joined).otherwise(source).alias(text) if name == text else F.col(name)
               for name in rows.drop("n_replaced").columns]
    return marked.select(*columns, F.size(F.filter("_found", is_valid)).alias("n_replaced"))


def session_key(spark: SparkSession) -> str:
    """The secret in the session's setting KEY_SETTING, or else a new one that nobody keeps.

    Pseudonyms of several runs agree only if the setting names the same secret.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data under pseudonyms."""
    return pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), session_key(spark))
