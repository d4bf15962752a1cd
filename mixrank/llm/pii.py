"""Pseudonyms for personal numbers, dates and addresses, with Spark expressions only.

Card numbers, telephone and social security numbers, IP addresses and dates are
permuted within their format by a keyed Feistel network: the same value always
becomes the same other value of that kind, in every document, and no two values
become one. E-mail addresses have no such format and become a keyed hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Kinds of values, in the order in which they are looked for at a place in the text.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w-]|\.\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "phone": r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "international": r"(?<![\w.+-])\+\d{1,3}(?:[ -]?\d){7,12}(?![\w-])",
    "social": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
_ANY = "|".join(PATTERNS.values())
_OTHERS = "|".join(p for kind, p in PATTERNS.items() if kind != "card")
#: Stretches of a row of numbers that can be a card, by their count of digits: from one separator to another, in groups of
#: four digits and then three or more. Smaller groups are taken for a table of numbers.
_STRETCHES = [r"(?:(?<![\w.-])|(?<=(?<![\w.-])\d[\d-]{0,19}-))(?=(\d{4}(?:(?:[ -](?=\d{3}))?\d){%d})(?!\w|-(?!\d)))" % (n - 4) for n in range(19, 12, -1)]
#: Dates from the first of these days on, as many as this number squared, are permuted.
FIRST_DAY, DAYS_ROOT = "1900-01-01", 270


def permuted(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to left * right - 1.

    The two halves are changed in turn, each by a hash of the other one.
    """
    def step(halves: Column, i: Column) -> Column:
        other = F.when(i % 2 == 0, halves["b"]).otherwise(halves["a"])
        text = F.concat_ws("|", F.lit(key), F.lit(kind), left.cast("string"), right.cast("string"), i.cast("string"), other.cast("string"))
        noise = F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")
        return F.struct(F.when(i % 2 == 0, (halves["a"] + noise) % left).otherwise(halves["a"]).alias("a"),
                        F.when(i % 2 == 1, (halves["b"] + noise) % right).otherwise(halves["b"]).alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: (h["a"] * right + h["b"]).cast("long"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (18 at most)."""
    size = F.length(digits)
    ten = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")
    half = F.floor(size / 2)
    return F.lpad(permuted(digits.cast("long"), ten(half), ten(size - half), key, kind).cast("string"), size, F.lit("0"))


def _in_place(match: Column, digits: Column) -> Column:
    """The match with its digits replaced in order."""
    def put(acc: Column, c: Column) -> Column:
        digit = c.rlike(r"^\d$")
        return F.struct(F.concat(acc["text"], F.when(digit, F.substring(digits, acc["next"], F.lit(1))).otherwise(c)).alias("text"),
                        (acc["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(match, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda a: a["text"])


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number."""
    place = F.sequence(F.lit(1), F.length(digits))
    value = F.transform(place, lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    total = F.aggregate(value, F.lit(0), lambda s, v: s + F.when(v > 9, v - 9).otherwise(v))
    return ((10 - total % 10) % 10).cast("string")


def is_card(digits: Column) -> Column:
    """Whether a string of digits has the length and the check digit of a card number."""
    return F.length(digits).between(13, 19) & (check_digit(F.substring(digits, 1, F.length(digits) - 1)) == F.substring(digits, -1, 1))


def cards(text: Column) -> Column:
    """The valid card numbers in a text as they are written, also those beside other numbers; null if no row of digits is long enough."""
    whole = F.filter(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), lambda m: m.rlike(f"^(?:{PATTERNS['card']})$"))
    parts = [F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in _STRETCHES]
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.filter(F.array_distinct(F.concat(*parts, whole)), lambda m: is_card(_digits(m))))


def pseudonym(match: Column, key: str) -> Column:
    """What one matched value becomes; a value that is not valid in its format stays."""
    digits = _digits(match)
    is_a = lambda kind: match.rlike(f"^(?:{PATTERNS[kind]})$")
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(match)), 256), 1, 16), F.lit("@mail.invalid"))

    order = F.when(match.contains("/"), "dd/MM/yyyy").when(match.contains("."), "dd.MM.yyyy").otherwise("yyyy-MM-dd")
    day = F.datediff(F.try_to_timestamp(match, order).cast("date"), F.lit(FIRST_DAY).cast("date"))
    root = F.lit(DAYS_ROOT).cast("long")
    date = F.when(day.between(0, DAYS_ROOT ** 2 - 1),
                  F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, root, root, key, "date").cast("int")), order))

    octets = F.transform(F.split(match, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o)
    side = F.lit(1 << 16).cast("long")
    address = permuted(number, side, side, key, "ip")
    ip = F.when(F.forall(octets, lambda o: o < 256),
                F.concat_ws(".", *(F.shiftright(address, b).bitwiseAND(F.lit(255)).cast("string") for b in (24, 16, 8, 0))))

    body = F.substring(digits, 1, F.length(digits) - 1)
    changed = _permuted_digits(body, key, "card")
    card = F.when(is_card(digits), _in_place(match, F.concat(changed, check_digit(changed))))

    country = F.regexp_extract(match, r"^(\+\d{1,3}(?=[ .(-]))?", 1)
    rest = F.substring(match, F.length(country) + 1, F.length(match))
    phone = F.concat(country, _in_place(rest, _permuted_digits(_digits(rest), key, "phone")))
    social = _in_place(match, _permuted_digits(digits, key, "social"))
    return F.coalesce(F.when(match.contains("@"), email).when(is_a("date"), date).when(is_a("ip"), ip)
                      .when(is_a("phone") | is_a("international"), phone).when(is_a("social"), social).otherwise(card), match)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The same rows with personal values in column text replaced, and their number in n_replaced.

    All other columns stay; one called n_replaced is replaced. A null text stays
    null, with 0 replacements. Whoever holds `key` can link a pseudonym to a
    known value, so keep it secret; another key gives other pseudonyms.
    """
    names = [c for c in docs.columns if c not in ("text", "n_replaced")]
    own = docs.select(F.struct(*names).alias("others") if names else F.lit(None).alias("others"), "text", cards(F.col("text")).alias("cards"))
    # Only valid cards are looked for, so that no other number beside a value hides it.
    own = own.withColumn("wanted", F.when(F.size("cards") > 0, F.concat(F.lit(_OTHERS + r"|(?<![\w.])(?:"), F.array_join("cards", "|"), F.lit(r")(?!\w)")))
                         .when(F.col("text").rlike(_OTHERS), F.lit(_OTHERS)))
    own = own.withColumn("found", F.when(F.col("wanted").isNotNull(), F.regexp_extract_all("text", F.col("wanted"), F.lit(0))))
    own = own.withColumn("new", F.transform("found", lambda m: pseudonym(m, key)))
    between = F.split("text", F.col("wanted"), -1)
    text = F.array_join(F.flatten(F.transform(between, lambda p, i: F.array(p, F.coalesce(F.get("new", i), F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda d: d))
    new = own.select("others", F.when(F.col("found").isNull(), F.col("text")).otherwise(text).alias("text"),
                     F.when(F.col("found").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
    column = lambda c: F.col("text") if c == "text" else F.col("others").getField(c).alias(c)
    return new.select(*(column(c) for c in docs.columns if c != "n_replaced"), "n_replaced")
