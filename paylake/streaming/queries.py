"""Named streaming queries, each of which replays an entire data folder through a job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from paylake.functions.money import from_cents, to_cents
from paylake.layers import Layers
from paylake.quality.counts import summarize_daily_log_loads
from paylake.sources import scratch, tables
from paylake.sources.warehouse import Warehouse
from paylake.streaming.logs import ComponentErrors, LogIngest, LogMatch
from paylake.streaming.payments import (
    CleanTransactions,
    FraudAlerts,
    FraudBands,
    HourlyKpis,
)
from paylake.streaming.sessions import CustomerSessions


def _create_stream_folder(spark: SparkSession) -> str:
    return scratch.create_folder(spark, "stream")
