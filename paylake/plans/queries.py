"""Named jobs that build or update a warehouse.

Each writes to the warehouse in ``target``, or to a temporary one if none is given, and returns a
report on what it wrote. With a ``name``, tables are registered in SQL as ``NAME_LAYER.TABLE``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOAD_TIME, DEFAULT_LOOKBACK
from paylake.functions.money import from_cents, to_cents
from paylake.layers import Layers
from paylake.operators.frames import union_all
from paylake.plans import corrections, gold, silver
from paylake.plans.dashboard import refresh_dashboard
from paylake.quality import counts
from paylake.sources import tables
from paylake.sources.inputs import read_input
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

DEFAULT_ARCHIVE_CUTOFF = datetime(2025, 4, 1)
# Amount columns whose totals must reconcile across layers.
_CONTROL_TOTAL_COLUMNS = {
    tables.SILVER_TRANSACTION: "amount_aud",
    tables.GOLD_FACT: "amount_aud",
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Write all dashboard datasets for one lookback period and return its headline KPIs.

    Uses the current gold tables, which are read from ``data_dir`` if it is a warehouse and
    otherwise derived from its input files.
    """
    return refresh_dashboard(
        Warehouse(spark, target), Layers(spark, data_dir), as_of, days
    )
