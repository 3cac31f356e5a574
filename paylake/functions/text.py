"""Normalization of codes, names and free text. Trimming removes spaces only, not tabs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.domain import COUNTRY_NAMES, CURRENCIES, NONE, PAYMENT_METHODS
from paylake.functions import ColumnOrName, as_column


def normalize_code(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def normalize_name(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space, then apply :func:`normalize_code`."""
    return normalize_code(F.regexp_replace(text, r"\s+", " "))


def normalize_currency(text: ColumnOrName) -> Column:
    """Remove characters outside A-Z, so ``U.S.D`` becomes ``USD`` and ``usd`` becomes empty."""
    return _replace_unless_known(text, CURRENCIES, "[^A-Z]", "")


def normalize_token(text: ColumnOrName) -> Column:
    """Replace each run outside A-Z and 0-9 with ``_``, so ``APPLE - PAY`` becomes ``APPLE_PAY``."""
    return _replace_unless_known(text, PAYMENT_METHODS, "[^A-Z0-9]+", "_")


def conform_code(code: Column, allowed: Sequence[str], fallback: str) -> Column:
    """Replace nulls and codes that are not in ``allowed`` with ``fallback``."""
    return F.when(code.isin(*allowed), code).otherwise(fallback)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def fill_blank(text: ColumnOrName, filler: str = NONE) -> Column:
    """Replace nulls and empty strings with ``filler``."""
    return F.coalesce(blank_to_null(text), F.lit(filler))


def map_code(code: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up a code in ``mapping``, returning null for an unknown code."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(code))


def country_name(code: ColumnOrName) -> Column:
    """Return the display name for a country code, falling back to the code if it is unknown."""
    return F.coalesce(map_code(code, COUNTRY_NAMES), code)


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format an id such as ``PREFIX-000042``. Numbers longer than ``width`` are not truncated."""
    return F.format_string(f"{prefix}-%0{width}d", number)


def _replace_unless_known(
    text: ColumnOrName, known_codes: Sequence[str], pattern: str, replacement: str
) -> Column:
    # Nearly every value is already a known code, and isin is much cheaper than the regex.
    text = as_column(text)
    return F.when(text.isin(*known_codes), text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )
