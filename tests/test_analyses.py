"""Worked examples on small tables built here, and the approximate top words."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from gemlytics.plans import survey, weekly, words
from gemlytics.plans.words import approx_top_words, running_word_counts, words_of
from gemlytics.sources.tables import read_table

# Weekly rows below are made up for the tests.
WEEKLY_SCHEMA = "Country string, WeekNumber int, NumInvoices bigint, TotalQuantity bigint, InvoiceValue double"


def test_rank_ties_share_and_skip(spark):
    df = spark.createDataFrame(
        [("X", 1, 1, 1, 50.0), ("X", 2, 1, 1, 50.0), ("X", 3, 1, 1, 10.0), ("X", 4, 1, 1, None), ("X", 5, 1, 1, None),
         ("Y", 1, 1, 1, -5.0)], WEEKLY_SCHEMA)
    got = [(r["Country"], r["WeekNumber"], r["rank"]) for r in weekly.rank_weeks(df).collect()]
    assert sorted(got) == [("X", 1, 1), ("X", 2, 1), ("X", 3, 3), ("X", 4, 4), ("X", 5, 4), ("Y", 1, 1)]


def test_weekly_growth_example(spark):
    df = spark.createDataFrame(
        [("X", 1, 1, 1, 100.0), ("X", 2, 1, 1, 150.0), ("X", 5, 1, 1, 0.0), ("X", 9, 1, 1, 40.0),
         ("Z", 1, 1, 1, None), ("Z", 2, 1, 1, 3.0), ("Z", 3, 1, 1, 4.0), ("Z", 4, 1, 1, None), ("Z", 5, 1, 1, 1.0)],
        WEEKLY_SCHEMA)
    got = [(r["Country"], r["PercentGrowth"], r["AccumulateValue"]) for r in weekly.weekly_growth(df).collect()]
    assert got == [("X", 0.0, 100.0), ("X", 50.0, 250.0), ("X", -100.0, 250.0), ("X", 0.0, 290.0),
                   ("Z", 0.0, None), ("Z", 0.0, 3.0), ("Z", 33.33, 7.0), ("Z", 0.0, 7.0), ("Z", 0.0, 8.0)]


def test_growth_rounds_half_away_from_zero(spark):
    # 8 -> 8.01 is +0.125 %: exactly half a hundredth, rounded up to 0.13;
    # 8 -> 7.99 is -0.125 %, rounded away from zero to -0.13.
    df = spark.createDataFrame([("A", 1, 1, 1, 8.0), ("A", 2, 1, 1, 8.01), ("B", 1, 1, 1, 8.0), ("B", 2, 1, 1, 7.99)],
                               WEEKLY_SCHEMA)
    got = {(r["Country"], r["WeekNumber"]): r["PercentGrowth"] for r in weekly.weekly_growth(df).collect()}
    assert got[("A", 2)] == 0.13 and got[("B", 2)] == -0.13


SURVEY_SCHEMA = "response_id bigint, Age bigint, Gender string, Country string, state string, no_employees string"


def _survey(spark):
    # Made-up survey answers for the test.
    rows = [
        (1, 30, "Male", "A", None, "500-1000"), (2, 45, "male", "A", None, "1-5"), (3, 20, "F", "B", "CA", "26-100"),
        (4, -3, "m", "B", None, None), (5, None, "M", "C", None, "More than 1000"), (6, 39, "w", None, None, "6-25"),
        (7, 39, "Man", None, None, "1500-10000"), (8, 10, "m\n", "D", None, "more than 1000"),
    ]
    return spark.createDataFrame(rows, SURVEY_SCHEMA)


def test_young_men_forms_differ_on_zero_countries(spark):
    s = _survey(spark)
    sql_form = [tuple(r) for r in survey.young_men_by_country(spark, s).collect()]
    df_form = [tuple(r) for r in survey.young_men_by_country_with_zeros(s).collect()]
    assert sql_form == [(None, 1), ("A", 1), ("B", 1)]
    assert df_form == [("D", 0), (None, 1), ("A", 1), ("B", 1)]


def test_gender_counts_use_their_own_vocabulary(spark):
    got = [tuple(r) for r in survey.gender_counts_by_country(_survey(spark)).collect()]
    assert got == [(None, 1, 1), ("A", 2, 0), ("B", 1, 0), ("C", 1, 0), ("D", 0, 0)]


def test_large_employer_forms_agree(spark):
    s = _survey(spark)
    a = Counter(tuple(r) for r in survey.large_employer_respondents(s).collect())
    b = Counter(tuple(r) for r in survey.large_employer_respondents_sql(spark, s).collect())
    assert a == b
    assert a == Counter({(30, "Male", "A", None, "500-1000"): 1, (None, "Male", "C", None, "More than 1000"): 1,
                         (39, "Male", None, None, "1500-10000"): 1})


def test_approx_top_words_within_bounds(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = {r["word"]: r["count"] for r in running_word_counts(lines).collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r["word"]: r["approx_count"] for r in approx_top_words(lines).collect()}
    assert len(got) == 20
    for word, approx in got.items():
        assert abs(approx - exact[word]) <= 0.001 * n
        assert exact[word] >= c20 - 0.002 * n
    for word, count in exact.items():
        if count > c20 + 0.002 * n:
            assert word in got


def test_approx_top_words_small_summaries(spark):
    # A small sketch must evict; the error bound must still hold.
    rows = [(i, 0, " ".join(["hot"] * 50 + [f"w{i}", f"w{i % 7}", "warm", "warm"])) for i in range(400)]
    lines = spark.createDataFrame(rows, "line_id bigint, batch_no int, value string").repartition(4)
    exact = Counter(w for _, _, v in rows for w in v.split(" "))
    n = sum(exact.values())
    got = {r["word"]: r["approx_count"] for r in approx_top_words(lines, k=3, max_error=0.05).collect()}
    assert set(got) == {"hot", "warm", "w0"} or set(got) >= {"hot", "warm"}
    for word, approx in got.items():
        assert abs(approx - exact[word]) <= 0.05 * n


def test_word_split_rules(spark):
    lines = spark.createDataFrame([(1, 0, "a  b "), (2, 0, ""), (3, 0, "Spark spark")],
                                  "line_id bigint, batch_no int, value string")
    got = Counter(r["word"] for r in words_of(lines).collect())
    assert got == Counter({"": 3, "a": 1, "b": 1, "Spark": 1, "spark": 1})
    odd = {r["word"] for r in words.odd_long_words(running_word_counts(lines)).collect()}
    assert odd == {"Spark", "spark"}


def test_table_from_rows(spark, sf001):
    got = survey.table_from_rows_job(spark, sf001)
    assert got.columns == ["no_employees", "min_employees", "max_employees", "respondents"]
    total = got.agg(F.sum("respondents")).first()[0]
    assert total == read_table(spark, sf001, "survey_responses").count()


def test_weekly_growth_uses_the_whole_value(spark):
    from gemlytics.plans.weekly import weekly_growth

    rows = [("a", 1, 1.004), ("a", 2, 1.006), ("b", 1, 0.004), ("b", 2, 0.008), ("c", 1, 1.0), ("c", 2, 2e13), ("d", 1, 0.0), ("d", 2, None), ("d", 3, -3.0)]
    got = weekly_growth(spark.createDataFrame(rows, "Country string, WeekNumber int, InvoiceValue double")).collect()
    assert [r.PercentGrowth for r in got] == [0.0, 0.2, 0.0, 100.0, 0.0, 1999999999999900.0, 0.0, 0.0, 0.0]
    assert [r.AccumulateValue for r in got] == [1.0, 2.01, 0.0, 0.01, 1.0, 20000000000001.0, 0.0, 0.0, -3.0]


def test_tiny_prices_add_up(spark):
    from gemlytics.plans.sales import top_customers

    lines = spark.createDataFrame([(1, 100_000, 0.0000004, "01-02-2010 9.00")], "CustomerID long, Quantity long, UnitPrice double, InvoiceDate string")
    assert [r.invoice_value for r in top_customers(lines).collect()] == [0.04]


def test_sketch_error_is_kept_or_refused():
    import pytest

    from gemlytics.operators.heavy_hitters import tracked_items_for

    assert tracked_items_for(20, 0.001) == 8000
    with pytest.raises(ValueError):
        tracked_items_for(20, 0.000001)


def test_approx_top_words_of_no_lines(spark):
    assert approx_top_words(spark.createDataFrame([], "value string")).count() == 0


def test_weekly_growth_is_rounded_once(spark):
    rnd = random.Random(3)
    values = [800000.03, 801000.03, -3.0, 0.0, None, 7.0, 7.0000007]
    for _ in range(3000):
        base = rnd.choice([-1, 1]) * rnd.choice([rnd.randint(1, 9999) / 100, rnd.randint(1, 10**9) / 100, 0.01])
        # Close to half a hundredth of a per cent.
        values += [base, float(Decimal(str(base)) * (1 + Decimal(rnd.randint(-3000, 3000) * 10 + 5) / 100000)), base]
    rows = [("A", i, v) for i, v in enumerate(values)]
    got = [r.PercentGrowth for r in weekly.weekly_growth(spark.createDataFrame(rows, "Country string, WeekNumber int, InvoiceValue double")).collect()]
    want = [0.0]
    for prev, value in zip(values, values[1:]):
        growth = Fraction(0)
        if prev and value is not None:
            p, v = (Fraction(Decimal(repr(x)).quantize(Decimal("1e-14"), ROUND_HALF_UP)) for x in (prev, value))
            growth = (v - p) / p * 10000
        whole = abs(growth) // 1 + (abs(growth) % 1 >= Fraction(1, 2))
        want.append(float(whole if growth > 0 else -whole) / 100)
    assert got[1] == 0.12 and got == want
