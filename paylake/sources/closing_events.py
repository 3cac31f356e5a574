"""Synthetic log events derived from payments, for feeds that do not provide logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.draws import KeyedRandom
from paylake.functions.text import conform_code, format_id, map_code
from paylake.sources.inputs import with_load_time

# Error code and message of the closing event for each failure status.
_ERROR_CODES = {
    domain.DECLINED: "DO_NOT_HONOR",
    domain.TIMED_OUT: "TIMEOUT",
    domain.FRAUD_DETECTED: "FRAUD_ALERT",
    domain.ERROR: "SYSTEM_ERROR",
}
_ERROR_MESSAGES = {
    domain.DECLINED: "Card declined by issuer",
    domain.TIMED_OUT: "Transaction timeout",
    domain.FRAUD_DETECTED: "Suspicious activity detected",
    domain.ERROR: "System error",
}

_MAX_DELAY_SECONDS = 5


def generate_closing_events(
    raw_payments: DataFrame, load_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate one log row per raw payment row, up to five seconds later, on a random component.

    The status is not normalized; anything but an exact known status produces a system error event.
    """
    status = conform_code(F.col("transaction_status"), domain.STATUSES, domain.ERROR)
    rng = KeyedRandom("serial", seed)
    delay = F.make_dt_interval(secs=rng.integer("delay", 0, _MAX_DELAY_SECONDS))
    # IDs are generated per partition, so they are unique without a shuffle but not consecutive.
    events = raw_payments.withColumn("serial", F.monotonically_increasing_id()).select(
        format_id("LOG", "serial", 10).alias("log_id"),
        "transaction_id",
        (F.col("transaction_date") + delay).alias("event_time"),
        map_code(status, domain.CLOSING_EVENT_TYPES).alias("event_type"),
        map_code(status, _ERROR_CODES).alias("error_code"),
        map_code(status, _ERROR_MESSAGES).alias("error_message"),
        rng.choice("component", domain.SYSTEM_COMPONENTS).alias("system_component"),
    )
    return with_load_time(events, load_time)
