"""Format-preserving pseudonyms for personal data in texts.

Numbers that identify people are found by their format, validated, and permuted within that format by a
keyed Feistel network: a card number becomes another valid card number, a date another date. The
permutation depends on nothing but the key and the value, so equal values stay linked across documents, and
different values stay different. E-mail names and secret tokens have no numeric domain; they get keyed
digests of the same kind of characters. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.llm.columns import unused_name

#: What is looked for, in order of preference where two could begin at one character.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "token": r"(?<![0-9A-Za-z])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "address": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "iso_date": r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])",
    "day_date": r"(?<![\d./])\d\d[./]\d\d[./](?:19|20)\d\d(?![\d/])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?![ -]?\d)",
}
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
FIRST_DAY = "1900-01-01"  # to 2099-12-31, 17 * 4297 days
DAYS = (17, 4297)


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` stated and computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def keyed_number(key: str, *parts: Column | str) -> Column:
    """A number under 2**60 that the key and the parts determine."""
    text = F.concat_ws(":", F.lit(key), *(p if isinstance(p, Column) else F.lit(p) for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str, use, rounds: int = ROUNDS) -> Column:
    """``use(a, b)`` of a keyed permutation of all pairs with high < high_size and low < low_size.

    This is a Feistel network: each round moves one half by a keyed function of the other, modulo its size,
    which can be undone, and then they change places.
    """

    def step(state: Column, r: Column) -> Column:
        moved = F.pmod(state["a"] + keyed_number(key, kind, r.cast("string"), state["b"].cast("string")), state["size"])
        return F.struct(state["b"].alias("a"), moved.alias("b"), state["next"].alias("size"), state["size"].alias("next"))

    start = F.struct(*(x.cast("long").alias(n) for x, n in ((high, "a"), (low, "b"), (high_size, "size"), (low_size, "next"))))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step), lambda x: use(x["a"], x["b"]))


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another text of as many digits, 2 to 18."""
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")

    def halves(d: Column) -> Column:
        half = (F.length(d) / 2).cast("int")
        rest = F.length(d) - half
        join = lambda a, b: F.concat(F.lpad(a.cast("string"), half, F.lit("0")), F.lpad(b.cast("string"), rest, F.lit("0")))
        return permute(F.substr(d, F.lit(1), half), F.substr(d, half + 1, rest), size(half), size(rest), key, kind, join)

    return let(digits, halves)


def refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in turn, and all else as it was."""
    between = F.split(found, "[0-9]", -1)
    return F.concat_ws("", F.zip_with(between, F.split(digits, ""), lambda x, d: F.concat(x, F.coalesce(d, F.lit("")))))


def luhn_sum(digits: Column) -> Column:
    """The card checksum of a number whose last digit is the check digit: valid if divisible by 10."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def card(found: Column, key: str) -> Column:
    """The digits before the check digit are permuted, and that is computed anew."""

    def replace(digits: Column) -> Column:
        body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        checked = let(body, lambda x: F.concat(x, F.pmod(-luhn_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, refill(found, checked)).otherwise(found)

    return let(digits_of(found), replace)


def date(found: Column, pattern: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def replace(day: Column) -> Column:
        write = lambda a, b: F.call_function("date_format", F.date_add(first, (a * DAYS[1] + b).cast("int")), pattern)
        high, low = (day / DAYS[1]).cast("long"), F.pmod(day, F.lit(DAYS[1]))
        # the small half mixes little in each round
        moved = permute(high, low, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date", write, 2 * ROUNDS)
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved).otherwise(found)

    return let(F.datediff(F.try_to_timestamp(found, pattern).cast("date"), first), replace)


def date_pattern(found: Column) -> Column:
    """How a date is written; with slashes the day comes first where that is possible."""
    slashed = F.when(F.try_to_timestamp(found, F.lit("dd/MM/yyyy")).isNotNull(), "dd/MM/yyyy").otherwise("MM/dd/yyyy")
    return F.when(found.contains("-"), "yyyy-MM-dd").when(found.contains("."), "dd.MM.yyyy").otherwise(slashed)


def address(found: Column, key: str) -> Column:
    write = lambda a, b: F.concat_ws(".", *(x.cast("long").cast("string") for x in (F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)))

    def replace(parts: Column) -> Column:
        moved = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address", write)
        return F.when(F.forall(parts, lambda x: x < 256), moved).otherwise(found)

    return let(F.transform(F.split(found, r"\."), lambda x: x.cast("int")), replace)


def phone(found: Column, key: str) -> Column:
    """The country code stays; the ten digits after it are permuted."""
    replace = lambda d: refill(found, F.concat(F.substr(d, F.lit(1), F.length(d) - 10), permute_digits(F.right(d, F.lit(10)), key, "phone")))
    return let(digits_of(found), replace)


def email(found: Column, key: str) -> Column:
    """The domain stays; the name becomes 16 keyed characters."""
    name = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16)
    return F.concat(name, F.lit("@"), F.substring_index(found, "@", -1))


def token(found: Column, key: str) -> Column:
    """Upper case stays upper case; a token is the same value in either."""
    digest = F.substr(F.sha2(F.concat_ws(":", F.lit(key), F.lit("token"), F.lower(found)), 256), F.lit(1), F.length(found))
    return F.when(found == F.upper(found), F.upper(digest)).otherwise(digest)


def pseudonym(found: Column, key: str) -> Column:
    """What takes the place of one match; itself, if it isn't valid for its format."""
    is_a = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(found.contains("@"), email(found, key))
        .when(is_a("address"), address(found, key))
        .when(is_a("iso_date") | is_a("day_date"), let(date_pattern(found), lambda p: date(found, p, key)))
        .when(is_a("phone"), phone(found, key))
        .when(is_a("social"), refill(found, permute_digits(digits_of(found), key, "social")))
        .when(is_a("card"), card(found, key))
        .when(is_a("token"), token(found, key))
        .otherwise(found)
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and in ``count_col`` how many values were.

    Every row and every other column stay as they are. A null text stays null, with a count of 0.
    """
    matches, changed = (unused_name(docs, c) for c in ("_matches", "_changed"))
    found = docs.withColumn(matches, F.regexp_extract_all(text_col, F.lit(ANY), 0))
    found = found.withColumn(changed, F.transform(matches, lambda m: pseudonym(m, key)))
    rest = F.zip_with(F.split(text_col, ANY, -1), changed, lambda x, y: F.concat(x, F.coalesce(y, F.lit(""))))
    text = F.when(F.size(matches) > 0, F.concat_ws("", rest)).otherwise(F.col(text_col))
    differ = F.size(F.filter(F.zip_with(matches, changed, lambda x, y: x != y), lambda x: x))
    counted = {count_col: F.greatest(differ, F.lit(0))} if count_col else {}
    return found.withColumns({text_col: text, **counted}).drop(matches, changed)
