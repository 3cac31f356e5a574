"""Strict parsers for string columns. Malformed input returns null and never fails a job.

Spark's casts alone are too lenient: they accept ``2023`` as a date and ``1e3`` as an amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean strings, in lowercase.
_TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def try_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _cast_if_matching(text, r"[+-]?[0-9]+", "bigint")


def try_rounded_number(text: Column) -> Column:
    """Parse a number with up to 18 integer digits and round to an integer, half away from zero."""
    # Only the first decimal place affects rounding, so drop the rest to support any scale.
    truncated = F.regexp_replace(text, r"(?<=\.[0-9])[0-9]+\z", "")
    number = _cast_if_matching(
        truncated, r"[+-]?[0-9]{1,18}(\.[0-9])?", "decimal(20,1)"
    )
    return F.round(number).cast("bigint")


def try_amount(text: Column) -> Column:
    """Parse a plain decimal: digits with an optional minus sign and an optional fractional part."""
    return _cast_if_matching(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def try_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matching(text, _DATE_PATTERN, "date")


def try_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return _cast_if_matching(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def try_flag(text: Column) -> Column:
    """Parse a boolean from its common string representations, ignoring case."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*_TRUE_VALUES), True).when(
        lowercased.isin(*_FALSE_VALUES), False
    )


def split_csv_line(line: Column, field_count: int) -> Column:
    """Split a CSV line, keeping quotes. Return null for malformed quoting or a wrong field count.

    ``from_csv`` is unsuitable because it silently repairs stray and unclosed quotes.
    """
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(is_well_formed, fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_line`. An empty field becomes null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
