"""Formats, links and clean texts kept by pseudonyms; all private data here is made up for the test."""

import re
from datetime import date

from pyspark.sql import functions as F

from extlog.llm import pseudonyms


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


VALUES = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.255", "2024-02-29", "ann.b@mail.example.com",
          "+1 (678) 555-5272", "0123456789abcdef0123456789abcdef01234567", "123-45-6789", "555-123-4567", "3782 822463 10005"]
CLEAN = ["Version 2.0, 12 eggs, 3.14159 and 2024-02-31.", "In 1999 we had 1,234,567 of 10.5.", "wholly-harmless-words-" * 9, "", None,
         "https://example.org/how-to-build-a-2026-website-with-react-and-node",
         "1234567890123456 and 1234-5678-9012-3456", "ISO 9001:2015 a@b 1.2.3 999.1.1.1", "é漢字 \U0001f600 x"]


def test_values_change_but_keep_their_format_and_links(spark):
    texts = CLEAN + [f"see {v}, or {v}." for v in VALUES] + [f"{v}" for v in VALUES]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymized(docs, "k").collect()}
    for i, t in enumerate(CLEAN):
        assert got[i].text == t and got[i].n_replaced == 0 and got[i].found == "x"
    for i, v in enumerate(VALUES, len(CLEAN)):
        new = got[i + len(VALUES)].text
        assert new != v and got[i].text == f"see {new}, or {new}." and got[i].n_replaced == 2
        if "@" not in v and len(v) < 40:
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", v) or v.count(".") == 3
    new = {v: got[i + len(CLEAN) + len(VALUES)].text for i, v in enumerate(VALUES)}
    assert luhn(new["4111111111111111"]) == 0
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert all(0 <= int(b) < 256 for b in new["10.0.0.255"].split("."))
    date.fromisoformat(new["2024-02-29"])
    other = pseudonyms.pseudonymized(docs, "another key").collect()
    assert all(r.text != got[r.doc_id].text for r in other if r.doc_id >= len(CLEAN))


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert numbers.select(pseudonyms.permuted_digits(F.col("v"), "k").alias("p")).distinct().count() == 1000
    days = spark.range(pseudonyms.DAYS).select(F.date_add(F.lit(pseudonyms.FIRST_DAY).cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    moved = days.select(pseudonyms.permuted_date(F.col("v"), "k").alias("p")).distinct()
    assert moved.count() == pseudonyms.DAYS
    assert moved.agg(F.min("p"), F.max("p")).first() == (pseudonyms.FIRST_DAY, "2099-12-31")


def test_dates_are_found_in_every_common_form(spark):
    forms = {"12/03/1985": r"\d\d/\d\d/\d{4}", "12.03.1985": r"\d\d\.\d\d\.\d{4}", "3/4/1985": r"\d+/\d+/\d{4}", "1985/03/12": r"\d{4}/\d\d/\d\d",
             "12/25/1985": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "3 March 1985": r"\d+ [A-Z][a-z]+ \d{4}", "March 3rd, 1985": r"[A-Z][a-z]+ \d+(st|nd|rd|th), \d{4}",
             "Sept. 3, 1985": r"[A-Z][a-z]{2}\. \d+, \d{4}", "3. April 1985": r"\d+\. [A-Z][a-zä]+ \d{4}", "3 de marzo de 1985": r"\d+ de [a-z]+ de \d{4}"}
    clean = ["31/02/1985", "31 April 1985", "25.25.1985", "1/2/3", "In March 1985", "12.03.1985.7"]
    docs = spark.createDataFrame([(t, f"born {t}, they say") for t in [*forms, *clean]], "was string, text string")
    got = {r.was: r for r in pseudonyms.pseudonymized(docs, "k").collect()}
    for was, form in forms.items():
        new = got[was].text.removeprefix("born ").removesuffix(", they say")
        assert got[was].n_replaced == 1 and new != was and re.fullmatch(form, new), (was, new)
    assert all(got[t].text == f"born {t}, they say" and got[t].n_replaced == 0 for t in clean)
    days = spark.range(0, 20000, 7).select(F.date_format(F.date_add(F.lit("1960-01-01").cast("date"), F.col("id").cast("int")), "MM/dd/yyyy").alias("v"))
    assert days.select(pseudonyms.permuted_date(F.col("v"), "k").alias("p")).distinct().count() == days.count()


def test_no_text_makes_the_search_deep_or_slow(spark):
    texts = ["a@" + "b." * 100_000, "a" * 1_000_000, "a-" * 500_000, "a1-" * 300_000, "1." * 300_000, "+1 " * 200_000, "a@b.co " * 50_000, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_replaced for r in pseudonyms.pseudonymized(docs, "k").select("doc_id", "n_replaced").collect()}
    assert got[6] == 50_000 and got[0] == got[1] == got[2] == got[7] == 0
    assert pseudonyms.pseudonymized(docs.limit(0), "k").collect() == []
