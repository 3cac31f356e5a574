"""Merchant deduplication, validation and standardization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.text import conform_code, normalize_code, normalize_name
from paylake.operators.cleaning import Cleaner
from paylake.operators.versions import VersionOrder
from paylake.sources import schemas


def _reject_rules() -> dict[str, Column]:
    category = F.col("merchant_category_code")
    is_valid_category = category.between(
        domain.MIN_CATEGORY_CODE, domain.MAX_CATEGORY_CODE
    )
    status = normalize_code("merchant_account_status")
    risk_level = normalize_code("merchant_risk_level")
    return {
        "ID_NULL": F.isnull("merchant_id"),
        "COUNTRY_NULL": F.isnull("merchant_country"),
        "MCC_INVALID": category.isNull() | ~is_valid_category,
        "STATUS_INVALID": status.isNull() | ~status.isin(*domain.MERCHANT_STATUSES),
        "RISK_INVALID": risk_level.isNull()
        | ~risk_level.isin(*domain.MERCHANT_RISK_LEVELS),
    }


def _steps() -> list[dict[str, Column]]:
    tier = normalize_code("processing_tier")
    standardized_columns = {
        "merchant_name": normalize_name("merchant_name"),
        "merchant_country": normalize_code("merchant_country"),
        "merchant_category_code": F.col("merchant_category_code").try_cast("int"),
        "processing_tier": conform_code(tier, domain.PROCESSING_TIERS, "STANDARD"),
        "merchant_account_status": normalize_code("merchant_account_status"),
        "merchant_risk_level": normalize_code("merchant_risk_level"),
        "merchant_bank_name": normalize_code("merchant_bank_name"),
    }
    return [standardized_columns]


MERCHANTS = Cleaner(
    versions=VersionOrder(schemas.MERCHANT, "merchant_id", undated_is_newest=False),
    rules=_reject_rules,
    steps=_steps,
    clean_columns=schemas.MERCHANT.names,
    reject_columns=schemas.MERCHANT.names,
)


def clean_merchants(raw_df: DataFrame) -> DataFrame:
    """Return the standardized latest version of each merchant, if valid. IDs are not trimmed."""
    return MERCHANTS.accepted(MERCHANTS.versions.newest(raw_df))


def merchant_rejects(raw_df: DataFrame) -> DataFrame:
    """Return merchants whose latest version is invalid, with raw values and first failed rule."""
    return MERCHANTS.rejected(MERCHANTS.versions.newest(raw_df))
