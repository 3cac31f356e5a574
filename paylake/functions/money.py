"""Money arithmetic that is exact to the cent.

Tables store amounts as doubles. Summing them directly would make totals depend on how rows are
partitioned, so amounts are summed as whole cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions import ColumnOrName, as_column
from paylake.functions.ratios import divide_half_up

_RATE_TYPE = "decimal(12,6)"
_RATE_UNITS = 10**6
# Below this limit, doubles have enough precision for integers and their quotients by _RATE_UNITS.
_EXACT_PRODUCT_LIMIT = 1e15

# Amount precision is capped at 25 digits so that the decimal product with a rate stays exact. Each
# scale preserves all 17 significant digits of a double over one range of magnitudes.
_AMOUNT_DIGITS = 25
_AMOUNT_SCALES = (20, 12, 4)

# Totals that support subtraction are split into magnitude bands. Band 0 holds all typical amounts,
# each subsequent band spans six orders of magnitude, and the last holds double overflows.
_ORDINARY_DIGITS = 16
_DIGITS_PER_BAND = 6
_INFINITE_BAND = 60


def convert_currency(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the decimal product of an amount and a rate, rounded half-up to cents, as a double.

    Typical amounts in whole cents use an integer-arithmetic fast path; the rest fall back to slower
    decimal arithmetic. A product that overflows a double becomes infinity.
    """
    amount = as_column(amount)
    rate = as_column(rate).cast(_RATE_TYPE)
    cents = to_cents(amount)
    product = cents * F.rint(rate.cast("double") * _RATE_UNITS)
    converted = F.when(
        (cents / 100 == amount) & product.between(0, _EXACT_PRODUCT_LIMIT),
        F.floor((product + _RATE_UNITS / 2) / _RATE_UNITS) / 100,
    )
    for scale in _AMOUNT_SCALES:
        converted = converted.when(
            F.abs(amount) < 10.0 ** (_AMOUNT_DIGITS - scale),
            F.round(amount.cast(f"decimal({_AMOUNT_DIGITS},{scale})") * rate, 2).cast(
                "double"
            ),
        )
    return converted.otherwise(
        F.coalesce(_multiply_large_amount(amount, rate), amount * rate)
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, stored as a double.

    Sums are exact as long as a double can represent individual cents, and never raise on overflow.
    """
    return F.rint(as_column(amount) * 100)


def magnitude_band(amount: ColumnOrName) -> Column:
    """Return the magnitude band of a positive amount, for totals that support subtraction.

    Adding and then subtracting a huge amount would lose the small amounts in a double total, and
    would overflow a decimal. Each band therefore has its own decimal total, in the units of
    :func:`to_band_units`.
    """
    amount = as_column(amount)
    band = F.floor((F.log10(amount) - _ORDINARY_DIGITS) / _DIGITS_PER_BAND) + 1
    return (
        F.when(amount < 10.0**_ORDINARY_DIGITS, 0)
        .when(amount < float("inf"), band.cast("int"))
        .otherwise(_INFINITE_BAND)
    )


def to_band_units(amount: ColumnOrName, band: ColumnOrName) -> Column:
    """Convert an amount to an integer number of its band's units (cents for band 0)."""
    band = as_column(band)
    units = F.when(band == _INFINITE_BAND, 1).otherwise(
        to_cents(as_column(amount) / _cents_per_unit(band))
    )
    return units.cast("decimal(38,0)")


def from_band_units(units: ColumnOrName, band: ColumnOrName) -> Column:
    """Convert a total in band units to cents, stored as a double."""
    units = as_column(units).cast("double")
    return F.when(units == 0, 0.0).otherwise(units * _cents_per_unit(as_column(band)))


def from_cents(cents: ColumnOrName) -> Column:
    """Convert whole cents to an amount."""
    return as_column(cents).cast("double") / 100


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean of ``count`` amounts summing to ``total_cents``, rounded half-up to cents."""
    total_cents = as_column(total_cents).cast("double")
    return F.nanvl(divide_half_up(total_cents, count), total_cents) / 100


def _cents_per_unit(band: Column) -> Column:
    """Return a band's unit size in cents, which is small enough to preserve double precision."""
    return F.pow(10.0, F.greatest(band - 1, F.lit(0)) * _DIGITS_PER_BAND)


def _multiply_large_amount(amount: Column, rate: Column) -> Column:
    """Multiply an amount too large for a decimal by splitting it into mantissa and exponent."""
    # Casting a double to a string can produce excess digits, so try 15 significant digits first.
    rounded_text = F.format_string("%.14E", amount)
    amount_text = F.when(
        rounded_text.try_cast("double") == amount, rounded_text
    ).otherwise(amount.cast("string"))
    mantissa, exponent = (F.substring_index(amount_text, "E", side) for side in (1, -1))
    product = mantissa.try_cast("decimal(20,19)") * rate
    return F.concat(product.cast("string"), F.lit("E"), exponent).try_cast("double")
