"""Customer deduplication, validation and standardization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.parsing import try_date, try_flag, try_rounded_number
from paylake.functions.text import conform_code, normalize_code
from paylake.operators.cleaning import Cleaner
from paylake.operators.versions import VersionOrder
from paylake.sources import schemas

_COLUMNS = (
    "customer_id",
    "customer_age",
    "customer_country",
    "account_status",
    "primary_payment_method",
    "risk_score",
    "uses_twofactor_auth",
    "account_created_date",
    "customer_bank_name",
    "load_timestamp",
)


def _reject_rules() -> dict[str, Column]:
    age = F.col("customer_age")
    risk_score = F.col("risk_score")
    return {
        "ID_NULL": F.isnull("customer_id"),
        "COUNTRY_NULL": F.isnull("customer_country"),
        "AGE_NOT_NUMERIC": age.isNull(),
        "AGE_OUT_OF_RANGE": ~age.between(domain.MIN_AGE, domain.MAX_AGE),
        "RISK_NOT_NUMERIC": risk_score.isNull(),
        "RISK_OUT_OF_RANGE": ~risk_score.between(
            domain.MIN_RISK_SCORE, domain.MAX_RISK_SCORE
        ),
    }


def _steps() -> list[dict[str, Column]]:
    status = normalize_code("account_status")
    method = normalize_code("primary_payment_method")
    standardized_columns = {
        "customer_age": F.col("customer_age").try_cast("int"),
        "customer_country": normalize_code("customer_country"),
        "account_status": conform_code(status, domain.CUSTOMER_STATUSES, "UNKNOWN"),
        "primary_payment_method": F.when(
            method != "", conform_code(method, domain.PAYMENT_METHODS, domain.OTHER)
        ),
        "risk_score": F.col("risk_score").try_cast("int"),
        "customer_bank_name": normalize_code("customer_bank_name"),
    }
    return [standardized_columns]


CUSTOMERS = Cleaner(
    versions=VersionOrder(schemas.CUSTOMER, "customer_id", undated_is_newest=False),
    rules=_reject_rules,
    steps=_steps,
    clean_columns=_COLUMNS,
    reject_columns=_COLUMNS,
)


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return the standardized latest version of each customer, if that version is valid.

    There is no fallback to an older valid version, so stale data is never reported as current.
    """
    return CUSTOMERS.accepted(CUSTOMERS.versions.newest(raw_df))


def customer_rejects(raw_df: DataFrame) -> DataFrame:
    """Return customers whose latest version is invalid, with raw values and first failed rule."""
    return CUSTOMERS.rejected(CUSTOMERS.versions.newest(raw_df))


def parse_intake(intake_df: DataFrame) -> DataFrame:
    """Parse intake form rows into the raw customer schema. Unparseable values become null."""
    parsers = {
        "customer_age": try_rounded_number,
        "risk_score": try_rounded_number,
        "uses_twofactor_auth": try_flag,
        "account_created_date": try_date,
    }
    parsed_df = intake_df.withColumns(
        {name: parse(F.trim(name)) for name, parse in parsers.items()}
    )
    return parsed_df.select(*schemas.CUSTOMER.names)


def validate_intake(intake_df: DataFrame) -> DataFrame:
    """Return each intake row's parsed values and the reject reason that cleaning would assign."""
    return parse_intake(intake_df).select(
        "customer_id",
        "customer_age",
        "risk_score",
        "uses_twofactor_auth",
        "account_created_date",
        "load_timestamp",
        CUSTOMERS.reject_reason.alias("reject_reason"),
    )


def is_high_risk() -> Column:
    """Flag clean customers with a high risk score or two-factor auth known to be disabled."""
    high_risk = (F.col("risk_score") > domain.HIGH_RISK_SCORE) | ~F.col(
        "uses_twofactor_auth"
    )
    return high_risk.eqNullSafe(True)
