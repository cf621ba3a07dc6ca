"""Queries compared with the same result written in SQL and run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from gemlytics.plans import archive_audit, customer_value, flights, punctuality, replacements, retention, sales, survey, weekly, words

TABLES = ["survey_responses", "invoice_lines", "weekly_sales", "flight_times", "flight_routes", "flight_status",
          "text_lines", "view_records"]

CASES = {
    "young_men_by_country": (survey.young_men_by_country_job, survey.YOUNG_MEN_BY_COUNTRY_SQL),
    "young_men_by_country_with_zeros": (survey.young_men_by_country_with_zeros_job,
                                        survey.YOUNG_MEN_BY_COUNTRY_WITH_ZEROS_SQL),
    "gender_counts_by_country": (survey.gender_counts_by_country_job, survey.GENDER_COUNTS_BY_COUNTRY_SQL),
    "normalize_gender": (survey.normalize_gender_job, survey.NORMALIZE_GENDER_SQL),
    "flag_large_employer": (survey.flag_large_employer_job, survey.FLAG_LARGE_EMPLOYER_SQL),
    "large_employer_respondents": (survey.large_employer_respondents_job, survey.LARGE_EMPLOYER_RESPONDENTS_SQL),
    "sales_by_country_year": (sales.sales_by_country_year_job, sales.SALES_BY_COUNTRY_YEAR_SQL),
    "top_customers_2010": (sales.top_customers_2010_job, sales.TOP_CUSTOMERS_2010_SQL),
    "top_customers_by_year": (sales.top_customers_by_year_job, sales.TOP_CUSTOMERS_BY_YEAR_SQL),
    "rank_weeks": (weekly.rank_weeks_job, weekly.RANK_WEEKS_SQL),
    "weekly_growth": (weekly.weekly_growth_job, weekly.WEEKLY_GROWTH_SQL),
    "flight_left_join": (flights.flight_left_join_job, flights.FLIGHT_LEFT_JOIN_SQL),
    "cancelled_flights_joined": (flights.cancelled_flights_joined_job, flights.CANCELLED_FLIGHTS_JOINED_SQL),
    "cancellations_by_dest_year": (flights.cancellations_by_dest_year_job, flights.CANCELLATIONS_BY_DEST_YEAR_SQL),
    "cancellations_by_carrier_origin": (flights.cancellations_by_carrier_origin_job,
                                        flights.CANCELLATIONS_BY_CARRIER_ORIGIN_SQL),
    "cancellations_to_city_year": (flights.cancellations_to_city_year_job, flights.CANCELLATIONS_TO_CITY_YEAR_SQL),
    "rebalance_rows": (flights.rebalance_rows_job, flights.REBALANCE_ROWS_SQL),
    "archived_offset_runs": (archive_audit.archived_offset_runs_job, archive_audit.OFFSET_RUNS_SQL),
    "carrier_punctuality": (punctuality.carrier_punctuality_job, punctuality.CARRIER_PUNCTUALITY_SQL),
    "customer_retention": (retention.customer_retention_job, retention.CUSTOMER_RETENTION_SQL),
    "customer_value_scores": (customer_value.customer_value_scores_job, customer_value.CUSTOMER_VALUE_SQL),
    "replacement_flights": (replacements.replacement_flights_job, replacements.REPLACEMENT_FLIGHTS_SQL),
    "batch_word_counts": (words.batch_word_counts_job, words.BATCH_WORD_COUNTS_SQL),
    "batch_even_words": (words.batch_even_words_job, words.BATCH_EVEN_WORDS_SQL),
    "batch_odd_long_words": (words.batch_odd_long_words_job, words.BATCH_ODD_LONG_WORDS_SQL),
}


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _value(v.item())
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _rows(records):
    return Counter(tuple(_value(x) for x in r) for r in records)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    path, con = duck
    job, sql = CASES[name]
    df = job(spark, path)
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    want = _rows(result.fetchall())
    assert df.columns == cols
    got = _rows(tuple(r) for r in df.collect())
    assert got == want
