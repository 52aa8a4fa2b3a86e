import datetime
import re

import pytest
from pyspark.sql import functions as F

from trailsight.llm.pseudonyms import pseudonymize


def valid_card(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def run(spark, texts, key="k"):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n) for r in pseudonymize(df, key, count_col="n").orderBy("doc_id").collect()]


# Invented values: no person, card or account stands behind them.
FOUND = {
    "card 4111 1111 1111 1111.": r"card \d{4} \d{4} \d{4} \d{4}\.",
    "call +1 (523) 555-1055, now": r"call \+1 \(\d{3}\) \d{3}-\d{4}, now",
    "from 217.94.102.185.": r"from \d+\.\d+\.\d+\.\d+\.",
    "born 1984-02-29!": r"born \d{4}-\d\d-\d\d!",
    "born 28.02.1984": r"born \d\d\.\d\d\.\d{4}",
    "on 12/31/1999 and": r"on \d\d/\d\d/\d{4} and",
    "mail hein.19@mail5.example.com ok": r"mail [0-9a-f]{16}@mail5\.example\.com ok",
    "number 123-45-6789": r"number \d{3}-\d\d-\d{4}",
    'token = "11acdfb36bb72224148e6160f674b4be45601bff"': r'token = "[0-9a-f]{40}"',
}


def test_formats_stay_and_values_go(spark):
    for (before, pattern), (after, n) in zip(FOUND.items(), run(spark, list(FOUND))):
        assert re.fullmatch(pattern, after) and after != before and n == 1, (before, after)


def test_pseudonyms_are_valid(spark):
    texts = ["4111111111111111", "5500000000000004", "2020-02-29", "1.2.3.4"]
    (card, _), (other, _), (day, _), (address, _) = run(spark, texts)
    assert valid_card(card) and valid_card(other) and card != other
    datetime.date.fromisoformat(day)
    assert all(0 <= int(x) < 256 for x in address.split("."))


@pytest.mark.parametrize("text", [None, "", "no data", "4111111111111112", "300.1.1.1", "2020-13-45", "version 1.2.3", "x" * 100_000, "1" * 50])
def test_what_is_not_valid_stays(spark, text):
    assert run(spark, [text]) == [(text, 0)]


def test_equal_values_stay_linked_under_one_key(spark):
    texts = ["a 217.94.102.185 b", "217.94.102.185", "x 217.94.102.185 217.94.102.185"]
    first, second, third = (re.findall(r"[\d.]{7,}", t) for t, _ in run(spark, texts))
    assert first == second and third == first * 2
    assert run(spark, texts, "other")[1][0] != second[0]


def test_tokens_are_found_in_either_case(spark):
    token = "11acdfb36bb72224148e6160f674b4be45601bff"  # made up for the test
    (lower, _), (upper, n), (mixed, _) = run(spark, [token, token.upper(), token[:20].upper() + token[20:]])
    assert n == 1 and lower != token and upper == lower.upper() and mixed == lower


def test_permutation_of_dates_has_no_collisions(spark):
    days = spark.range(3000).select("id", F.expr("cast(date_add(date'1990-01-01', cast(id as int)) as string)").alias("text"))
    assert pseudonymize(days, "k").select("text").distinct().count() == 3000


def test_every_day_of_two_centuries_is_permuted(spark):
    days = spark.range(73049).selectExpr("cast(date_add(date'1900-01-01', cast(id as int)) as string) as day", "day as text")
    moved = pseudonymize(days, "k", count_col="n").agg(
        F.countDistinct("text"), F.min("text"), F.max("text"), F.sum(F.when(~F.substring("day", 1, 4).between("1902", "2097"), F.col("n")))
    ).first()
    assert moved[:3] == (73049, "1900-01-01", "2099-12-31") and moved[3] > 1450  # of 1,460; a day may be its own pseudonym


def test_other_columns_stay(spark):
    df = spark.createDataFrame([("1.2.3.4", "a", "b")], "text string, _matches string, _changed string")
    row = pseudonymize(df, "k").first()
    assert (row._matches, row._changed) == ("a", "b") and row.text != "1.2.3.4"
