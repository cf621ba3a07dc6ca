"""Workplace mental-health survey analyses.

Head counts by country compare the lower-cased, untrimmed ``Gender`` answer
with fixed vocabularies; the label rule (Male / Female / Unknown) and the
large-employer flag come from ``gemlytics.functions.survey_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.functions.registry import register_survey_functions
from gemlytics.functions.survey_rules import (
    COUNT_MALE_ANSWERS,
    gender_label,
    is_female_answer,
    is_large_employer,
    is_male_answer,
)
from gemlytics.sources.tables import read_table, sql_over

RESPONDENT_COLUMNS = ["Age", "Gender", "Country", "state", "no_employees"]


def _sql_words(words: list[str]) -> str:
    return ", ".join("'" + w + "'" for w in words)


def young_men_by_country(spark: SparkSession, survey: DataFrame, under: int = 40) -> DataFrame:
    """Men under ``under`` per country, in SQL; countries with none are left out."""
    return sql_over(
        spark,
        f"""SELECT Country AS country, count(*) AS num_male
            FROM {{survey}}
            WHERE lower(Gender) IN ({_sql_words(COUNT_MALE_ANSWERS)}) AND Age < {int(under)}
            GROUP BY Country
            ORDER BY num_male, country""",
        survey=survey,
    )


def young_men_by_country_with_zeros(survey: DataFrame, under: int = 40) -> DataFrame:
    """Men under ``under`` per country among respondents under ``under``; 0 when none."""
    return (
        survey.where(F.col("Age") < under)
        .groupBy(F.col("Country").alias("country"))
        .agg(F.count_if(F.coalesce(is_male_answer(F.col("Gender")), F.lit(False))).alias("num_male"))
        .orderBy("num_male", "country")
    )


def gender_counts_by_country(survey: DataFrame) -> DataFrame:
    """Men and women of all ages per country."""
    return (
        survey.groupBy(F.col("Country").alias("country"))
        .agg(
            F.count_if(F.coalesce(is_male_answer(F.col("Gender")), F.lit(False))).alias("num_male"),
            F.count_if(F.coalesce(is_female_answer(F.col("Gender")), F.lit(False))).alias("num_female"),
        )
        .orderBy("country")
    )


def normalize_gender(survey: DataFrame) -> DataFrame:
    return survey.select("response_id", gender_label(F.col("Gender")).alias("Gender"))


def flag_large_employer(survey: DataFrame) -> DataFrame:
    return survey.select("response_id", is_large_employer(F.col("no_employees")).alias("large_employer"))


def large_employer_respondents(survey: DataFrame) -> DataFrame:
    """Respondents at large employers with the gender label (DataFrame form)."""
    return survey.where(is_large_employer(F.col("no_employees"))).select(
        "Age", gender_label(F.col("Gender")).alias("Gender"), "Country", "state", "no_employees"
    )


def large_employer_respondents_sql(spark: SparkSession, survey: DataFrame) -> DataFrame:
    """The same rows through SQL text calling the registered rule functions."""
    gender_fn, large_fn = register_survey_functions(spark)
    return sql_over(
        spark,
        f"""SELECT Age, {gender_fn}(Gender) AS Gender, Country, state, no_employees
            FROM {{survey}}
            WHERE {large_fn}(no_employees)""",
        survey=survey,
    )


# ---------------------------------------------------------------- jobs


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def young_men_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return young_men_by_country(spark, _survey(spark, data_dir))


def young_men_by_country_with_zeros_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return young_men_by_country_with_zeros(_survey(spark, data_dir))


def gender_counts_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_counts_by_country(_survey(spark, data_dir))


def normalize_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_gender(_survey(spark, data_dir))


def flag_large_employer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_large_employer(_survey(spark, data_dir))


def large_employer_respondents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the rule functions and answers through SQL text."""
    return large_employer_respondents_sql(spark, _survey(spark, data_dir))


# The same result in SQL (DuckDB dialect), used by the tests, over the survey_responses table.
YOUNG_MEN_BY_COUNTRY_SQL = """
SELECT Country AS country, count(*) AS num_male
FROM survey_responses
WHERE lower(Gender) IN ('male', 'man', 'm') AND Age < 40
GROUP BY Country
ORDER BY num_male, country NULLS FIRST
"""

YOUNG_MEN_BY_COUNTRY_WITH_ZEROS_SQL = """
SELECT Country AS country,
       count(*) FILTER (WHERE lower(Gender) IN ('male', 'man', 'm')) AS num_male
FROM survey_responses
WHERE Age < 40
GROUP BY Country
ORDER BY num_male, country NULLS FIRST
"""

GENDER_COUNTS_BY_COUNTRY_SQL = """
SELECT Country AS country,
       count(*) FILTER (WHERE lower(Gender) IN ('male', 'man', 'm')) AS num_male,
       count(*) FILTER (WHERE lower(Gender) IN ('female', 'woman', 'w')) AS num_female
FROM survey_responses
GROUP BY Country
ORDER BY country NULLS FIRST
"""

NORMALIZE_GENDER_SQL = """
SELECT response_id,
       CASE WHEN lower(Gender) IN ('m', 'male', 'man', 'm' || chr(10), 'male' || chr(10), 'man' || chr(10)) THEN 'Male'
            WHEN lower(Gender) IN ('f', 'female', 'woman', 'f' || chr(10), 'female' || chr(10), 'woman' || chr(10)) THEN 'Female'
            ELSE 'Unknown' END AS Gender
FROM survey_responses
"""

FLAG_LARGE_EMPLOYER_SQL = """
SELECT response_id,
       coalesce(contains(no_employees, '500-1000') OR contains(no_employees, 'More than 1000'), false) AS large_employer
FROM survey_responses
"""

LARGE_EMPLOYER_RESPONDENTS_SQL = """
SELECT Age,
       CASE WHEN lower(Gender) IN ('m', 'male', 'man', 'm' || chr(10), 'male' || chr(10), 'man' || chr(10)) THEN 'Male'
            WHEN lower(Gender) IN ('f', 'female', 'woman', 'f' || chr(10), 'female' || chr(10), 'woman' || chr(10)) THEN 'Female'
            ELSE 'Unknown' END AS Gender,
       Country, state, no_employees
FROM survey_responses
WHERE coalesce(contains(no_employees, '500-1000') OR contains(no_employees, 'More than 1000'), false)
"""


# Employer-size answer buckets of the survey with their head-count bounds
# (label, smallest, largest; NULL largest means open-ended).
EMPLOYER_SIZE_BUCKETS = [
    ("1-5", 1, 5),
    ("6-25", 6, 25),
    ("26-100", 26, 100),
    ("100-500", 100, 500),
    ("500-1000", 500, 1000),
    ("More than 1000", 1001, None),
]


def employer_size_table(spark: SparkSession) -> DataFrame:
    """The bucket list as a small named-column table built from literal tuples."""
    from gemlytics.sources.tables import from_rows

    return from_rows(
        spark,
        EMPLOYER_SIZE_BUCKETS,
        ["no_employees", "min_employees", "max_employees"],
        schema="no_employees string, min_employees int, max_employees int",
    )


def respondents_by_employer_size(spark: SparkSession, survey: DataFrame) -> DataFrame:
    """Respondents per employer-size bucket, with the bucket bounds.

    The literal bucket table has a fixed, tiny size, so it is broadcast to the
    per-answer counts; answers outside the list keep NULL bounds.
    """
    counts = survey.groupBy("no_employees").agg(F.count(F.lit(1)).alias("respondents"))
    buckets = F.broadcast(employer_size_table(spark))
    return counts.join(buckets, on="no_employees", how="left").select(
        "no_employees", "min_employees", "max_employees", "respondents"
    ).orderBy(F.asc_nulls_last("min_employees"), "no_employees")


def table_from_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondents_by_employer_size(spark, _survey(spark, data_dir))
