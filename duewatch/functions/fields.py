"""Split export lines into fields and parse them into typed values. Invalid fields become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.money import AMOUNT_TYPE

SEPARATOR = ";"

# Accepted formats. Spark's casts alone would also allow non-ASCII digits, tabs and trailing text.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def field_span(line: Column, first: int, last: int) -> Column:
    """Return an array with fields `first` through `last`, starting at index 1.

    Fields before `first` are skipped as bytes rather than materialized as strings, which halves
    the cost of parsing a wide line. Index with `F.get`, since a short line yields a short array.
    """
    if first == 0:
        remainder = F.concat(F.lit(SEPARATOR), line)
    else:
        prefix_bytes = F.octet_length(F.substring_index(line, SEPARATOR, first))
        remainder = F.substr(line.cast("binary"), prefix_bytes + 1).cast("string")
    return F.split(remainder, SEPARATOR, last - first + 3)


def field_at(line: Column, position: int) -> Column:
    """Return the field at `position`, or null if the line is too short."""
    return F.get(field_span(line, position, position), 1)


def field_count(line: Column) -> Column:
    """Count the fields in a line. Quoting does not escape separators."""
    return F.length(line) - F.length(F.replace(line, F.lit(SEPARATOR))) + 1


def parse_date(text: Column) -> Column:
    """Parse a day-first date such as `07.05.2021` or `7.5.2021`."""
    year_first = F.concat_ws("-", F.reverse(F.split(text, r"\.")))
    return F.when(text.rlike(_DATE_PATTERN), year_first.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse `2'480.35` or `2.48035E+03` as a scale-4 decimal, rounding half away from zero."""
    number = _remove_and_trim(text, "'")
    # The decimal cast rejects `0e99` and is slow on `1e-999999999`, although both round to 0.
    has_exponent = number.contains("e") | number.contains("E")
    is_near_zero = has_exponent & (F.abs(number.try_cast("double")) < 1e-5)
    value = F.when(is_near_zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(
        number.try_cast(AMOUNT_TYPE)
    )
    return F.when(number.rlike(_NUMBER_PATTERN), value)


def parse_invoice_customer(text: Column) -> Column:
    """Parse a customer ID in the invoicing system's format, such as `200'417`."""
    return _parse_integer(_remove_and_trim(text, "'"))


def parse_limit_customer(text: Column) -> Column:
    """Parse a customer ID in the credit limit system's format, such as `C200417`."""
    return _parse_integer(_remove_and_trim(text, "C"))


def format_limit_customer(customer_id: Column) -> Column:
    """Format a customer ID for the credit limit system."""
    return F.concat(F.lit("C"), customer_id.cast("string"))


def parse_limit(text: Column) -> Column:
    """Parse `12 500,00` as 12500. Other fractions yield null, so `3,000` is not misread as 30."""
    return _parse_integer(F.regexp_replace(F.trim(text), r",00\z| ", ""))


def _remove_and_trim(text: Column, substring: str) -> Column:
    return F.trim(F.replace(text, F.lit(substring)))


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
