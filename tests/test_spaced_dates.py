"""Check that the date parsing fast paths agree with the general parser. All dates are synthetic."""

from itertools import product

from pyspark.sql.functions import col

from matchspark.functions.dates import parse_mixed_date, parse_date_ignoring_whitespace
from matchspark.functions.text import remove_whitespace


def test_fast_paths_match_general_parser_with_whitespace_removed(spark):
    years = ["0000", "0001", "1582", "1900", "2024", "24", "12024"]
    month_day_values = [
        "",
        "0",
        "00",
        "1",
        "01",
        "2",
        "10",
        "12",
        "13",
        "29",
        "31",
        "32",
        "001",
    ]
    templates = [
        "{0}-{1}-{2}",
        "{1}/{2}/{0}",
        " {1}/ {2}/{0}",
        "{0}-{1}-{2}\n",
        "{1}/{2}/\xa0{0}",
        "{0}-{1}-{2} x",
    ]
    texts = [
        template.format(*parts)
        for template in templates
        for parts in product(years, month_day_values, month_day_values)
    ]
    df = spark.createDataFrame([(text,) for text in [*texts, "", None]], "text string")
    parsed_df = df.select(
        parse_date_ignoring_whitespace(col("text")),
        parse_mixed_date(remove_whitespace("text")),
    )
    actual, expected = zip(*parsed_df.collect())
    assert actual == expected and any(actual)
