"""Payments domain constants: codes, limits, rates and the reporting calendar."""

from datetime import date, datetime
from decimal import Decimal

APPROVED = "APPROVED"
DECLINED = "DECLINED"
TIMED_OUT = "TIMED_OUT"
FRAUD_DETECTED = "FRAUD_DETECTED"
ERROR = "ERROR"

# Sentinel for an absent failure category, error code or error message.
NONE = "NONE"
# Fallback for a code that is not in its allowed list.
OTHER = "OTHER"

# Maps each terminal payment status to its failure category.
FAILURE_CATEGORIES = {
    APPROVED: NONE,
    DECLINED: "DECLINED",
    TIMED_OUT: "TIMEOUT",
    FRAUD_DETECTED: "FRAUD",
    ERROR: "SYSTEM_ERROR",
}
STATUSES = tuple(FAILURE_CATEGORIES)

# Maps each accepted currency to the fixed AUD exchange rate used to book payments.
BOOKING_RATES = {
    "USD": Decimal("1.53"),
    "EUR": Decimal("1.65"),
    "GBP": Decimal("1.90"),
    "JPY": Decimal("0.013"),
    "CAD": Decimal("1.12"),
    "AUD": Decimal("1.00"),
}
CURRENCIES = tuple(BOOKING_RATES)

# Accepted codes.
PAYMENT_METHODS = (
    "CREDIT_CARD",
    "DEBIT_CARD",
    "PAYPAL",
    "APPLE_PAY",
    "GOOGLE_PAY",
    "BANK_TRANSFER",
)
CUSTOMER_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")
MERCHANT_STATUSES = ("ACTIVE", "SUSPENDED", "PENDING")
MERCHANT_RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
PROCESSING_TIERS = ("PREMIUM", "STANDARD", "BASIC")
SYSTEM_COMPONENTS = ("GATEWAY", "PROCESSOR", "BANK_API", "FRAUD_ENGINE", "ROUTING")
EVENT_TYPES = (
    "TRANSACTION_START",
    "VALIDATION",
    "PROCESSING",
    "COMPLETION",
    "ERROR",
    "FRAUD_DETECTION",
)

# Maps each payment status to the type of its final log event.
CLOSING_EVENT_TYPES = {
    APPROVED: "COMPLETION",
    DECLINED: "ERROR",
    TIMED_OUT: "ERROR",
    FRAUD_DETECTED: "FRAUD_DETECTION",
    ERROR: "ERROR",
}

# Placeholder that some components log instead of an empty message.
NO_ERROR_MESSAGE = "No error message"

# Valid ranges (inclusive).
MIN_AGE, MAX_AGE = 18, 100
MIN_RISK_SCORE, MAX_RISK_SCORE = 100, 850
MIN_CATEGORY_CODE, MAX_CATEGORY_CODE = 5000, 5999

# Customers with a score above this threshold are high risk.
HIGH_RISK_SCORE = 700

# Fraud risk bands, most severe first: (band, minimum fraud count, minimum fraud rate in percent).
# A band applies when either threshold is met.
FRAUD_BANDS = (("HIGH", 5, 20), ("MEDIUM", 2, 10))

# Display names of country codes.
COUNTRY_NAMES = {
    "AU": "Australia",
    "US": "United States",
    "UK": "United Kingdom",
    "GB": "United Kingdom",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "BR": "Brazil",
    "IN": "India",
    "JP": "Japan",
    "SG": "Singapore",
}

# Lookback windows available in the dashboard, in days.
LOOKBACK_CHOICES = (30, 90, 180, 365)
DEFAULT_LOOKBACK = 90

# Jobs take their dates as arguments so that reruns are deterministic. The named queries
# default to the end of the 2024-25 financial year.
DEFAULT_AS_OF = date(2025, 6, 30)
DEFAULT_LOAD_TIME = datetime(2025, 7, 3)
