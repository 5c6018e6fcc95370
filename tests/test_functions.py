"""Test field parsers, rounding and date helpers. Malformed field values are synthetic."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duewatch import ExportLayout, Settings
from duewatch.functions import fields
from duewatch.functions.dates import timestamp_ntz_literal, month_ends
from duewatch.functions.debtors import comparable_name
from duewatch.functions.money import round2


def apply_to_texts(spark, function, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def assert_parses(spark, parser, accepted: dict, rejected: list) -> None:
    assert apply_to_texts(
        spark, parser, [*accepted, *rejected]
    ) == accepted | dict.fromkeys(rejected)


def test_parses_amounts(spark):
    accepted = {
        "2'480.35": "2480.35",
        "  -1'173.9 ": "-1173.9",
        "' +5.": "5",
        ".5": "0.5",
        "3.036E+02": "303.6",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "4.9e-5": "0",
        "0e99": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1": "1",
        "99999999999999.99994": "99999999999999.9999",
    }
    rejected = [
        "",
        ".",
        "1e",
        "nan",
        "inf",
        "1_000",
        "12,50",
        "1 000",
        "5-",
        "5\t",
        "5\n",
        "5d",
    ]
    too_large = ["99999999999999.99995", "1e14", "1e99999999999"]
    amounts = {text: Decimal(value) for text, value in accepted.items()}
    assert_parses(
        spark, fields.parse_amount, amounts, [*rejected, *too_large, "٥", "3’150"]
    )


def test_parses_dates(strained):
    accepted = {
        "07.05.2021": date(2021, 5, 7),
        "7.5.2021": date(2021, 5, 7),
        "29.2.2020": date(2020, 2, 29),
        "1.1.0001": date(1, 1, 1),
        "10.10.1582": date(1582, 10, 10),
        "30.12.2011": date(2011, 12, 30),
    }
    out_of_range = [
        "29.2.2021",
        "29.2.1900",
        "31.4.2021",
        "0.1.2021",
        "1.13.2021",
        "1.1.0000",
    ]
    malformed = [
        "",
        "1.2.21",
        "001.2.2021",
        "2021-02-01",
        " 1.2.2021",
        "1.2.2021 ",
        "1.2.2021\n",
    ]
    assert_parses(strained, fields.parse_date, accepted, out_of_range + malformed)


def test_parses_customer_ids_from_both_source_systems(spark):
    accepted = {"200'417": 200417, " 007 ": 7, "-3": -3, str(2**63 - 1): 2**63 - 1}
    rejected = ["", "C1", "1.0", "1 2", str(2**63)]
    assert_parses(spark, fields.parse_invoice_customer, accepted, rejected)
    accepted = {"C200417": 200417, "CC 12C": 12, "1C2": 12, "C+5": 5, "9": 9}
    assert_parses(
        spark, fields.parse_limit_customer, accepted, ["C", "c1", '"C1"', "C1'000"]
    )


def test_parses_limits(spark):
    accepted = {
        "12 500,00": 12500,
        " 500,00 ": 500,
        "- 10 ,00": -10,
        "4500": 4500,
        "0,00": 0,
    }
    rejected = [
        "",
        ",00",
        "3,000",
        "2 500,50",
        "1,00,00",
        "1, 00",
        "12.000,00",
        "7\xa0500,00",
    ]
    assert_parses(spark, fields.parse_limit, accepted, rejected)


@pytest.mark.parametrize("position", [0, 1, 2, 3])
def test_splits_fields_on_every_semicolon(spark, position):
    lines = ["", ";", "a", "a;", ";;;", 'ä;"\U0001f3ed;c";d;e', "a\\;b;;"]
    expected = {line: dict(enumerate(line.split(";"))).get(position) for line in lines}
    assert (
        apply_to_texts(spark, lambda line: fields.field_at(line, position), lines)
        == expected
    )


def test_rounding_uses_exact_binary_value(spark):
    thousandths = spark.range(-20_000, 20_001).select(F.col("id") / 1000)
    large_values = spark.range(2000).select(F.col("id") / 1000 + 123_456_789_012.0)
    for value, rounded in (
        thousandths.union(large_values).toDF("x").select("x", round2("x")).collect()
    ):
        assert rounded == round(value, 2)
        assert rounded != 0 or math.copysign(1, rounded) == 1


def test_lowercases_names_using_unicode_rules(spark):
    names = ["İLK Ticaret", "ΟΔΟΣ ΑΕ", "Straße\tAG", "É b"]
    assert apply_to_texts(spark, comparable_name, names) == {
        n: n.lower().replace(" ", "") for n in names
    }


def test_timestamp_ntz_literal_ignores_session_time_zone(strained):
    timestamp = datetime(2011, 12, 30, 2, 30, 0, 123456)
    assert (
        strained.range(1).select(timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )


def test_month_ends_are_on_or_before_reference_date():
    assert month_ends(date(2020, 3, 31), 2) == [date(2020, 2, 29), date(2020, 3, 31)]
    assert month_ends(date(2021, 1, 30), 2) == [date(2020, 11, 30), date(2020, 12, 31)]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="count from 0"):
        ExportLayout(amount=-1)
    with pytest.raises(ValueError, match="local time"):
        Settings(datetime(2021, 6, 30, tzinfo=timezone.utc))
