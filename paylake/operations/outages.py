"""Outage detection and root cause analysis for payment failures.

A *segment* is the traffic that shares the values of some attributes, such as one component, or one
bank in one country. Each segment is compared hourly with its own baseline failure rate using
Page's CUSUM test (Biometrika, 1954), run once per severity level. An outage appears in every
segment it overlaps, so each failed payment is then attributed to a single candidate episode, and
only candidates that retain most of their failures are reported.

All steps after the first aggregation operate on hourly totals, and no window spans more than one
segment's hours. The number of tasks scales with the number of those totals.
"""

from datetime import timedelta
from math import inf, sqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paylake.functions.money import from_cents
from paylake.functions.ratios import percent
from paylake.functions.text import fill_blank
from paylake.functions.times import floor_time
from paylake.gold.measures import filter_dated_payments, aggregate_measures
from paylake.operators.frames import union_all
from paylake.operators.joins import lookup_join, semi_join, anti_join, one_to_one_join
from paylake.operators.versions import first_per_key
from paylake.session import SHUFFLE_PARTITIONS
from paylake.sources import scratch

ATTRIBUTES = (
    "system_component",
    "bank_name",
    "customer_country",
    "merchant_country",
    "payment_type",
)

# A cell is the finest grain of traffic. An episode (spell) is one run of a segment's anomalous hours.
_CELL_KEYS = ["hour", *ATTRIBUTES]
_EPISODE_KEYS = ["segment", "odds_ratio", "spell"]
_BASELINE_COLUMNS = ("usual_rate", "dispersion", "search_cost")
_MEASURES = ("payments", "failed", "failed_cents")

_HOUR = timedelta(hours=1)
# An episode ends if its segment has no traffic for longer than this.
_MAX_TRAFFIC_GAP = timedelta(days=1)
# A segment's hourly deviations are clipped at the upper quantile, and also at this multiple of the
# lower quantile. This is robust as long as outages cover at most 20% of the time.
_EXTREME_QUANTILE = 0.95
_ORDINARY_QUANTILE = 0.8
_TIMES_ORDINARY = 9
# Each test targets episodes whose failure odds are this multiple of the baseline odds.
_ODDS_RATIOS = (1.25, 2.0, 6.0)
# Weight of a normal hour relative to an anomalous one. Keeps outages a day apart from merging.
_NORMAL_HOUR_WEIGHT = 4
# Extra evidence, in nats, required for each additional attribute. Favors the simpler cause
# unless the more specific one is clearly better.
_PENALTY_PER_ATTRIBUTE = 2.5
# Target number of cells per task, counting a cell once for each of its segments.
_CELLS_PER_TASK = 1_000_000


def enrich_payments(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return dated payments with all :data:`ATTRIBUTES`, filling missing ones with ``UNKNOWN``."""
    components = logs.select("transaction_id", "system_component")
    traffic = one_to_one_join(
        filter_dated_payments(payments), components, "transaction_id", "left"
    )
    traffic = lookup_join(
        traffic, customers.select("customer_id", "customer_country"), "customer_id"
    )
    traffic = lookup_join(
        traffic, merchants.select("merchant_id", "merchant_country"), "merchant_id"
    )
    return traffic.withColumns(
        {name: fill_blank(name, "UNKNOWN") for name in ATTRIBUTES}
    )


def find_failure_root_causes(
    traffic: DataFrame, min_evidence: float = 5.0
) -> DataFrame:
    """Return one row per episode with its time range, root cause segment and impact.

    A cause specifies any number of attributes, and the rest are null. ``evidence`` is the
    log-likelihood ratio of the episode's observed failure rate against the baseline, minus the log
    of the search space size to correct for multiple testing. No payment counts in two episodes.
    The baseline is estimated from ``traffic``, which should span several weeks.
    """
    hour = floor_time("transaction_date", _HOUR).alias("hour")
    is_significant = F.col("evidence") >= min_evidence
    with scratch.workspace(traffic.sparkSession) as spill:
        cells = spill(
            aggregate_measures(traffic, hour, *ATTRIBUTES).select(
                *_CELL_KEYS, *_MEASURES
            )
        )
        segments = spill(_find_candidate_segments(cells, min_evidence))
        candidates = _detect_candidate_episodes(
            _aggregate_segment_hours(cells, segments)
        ).where(is_significant)
        candidate_hours = spill(_with_surge(candidates, cells))
        candidate_cells = spill(_claims(candidate_hours, cells))
        episodes = scratch.spill(
            _summarize_episodes(_assign_cells_to_episodes(candidate_cells, spill))
        )
    attribute_labels = [F.concat(F.lit(f"{name}="), name) for name in ATTRIBUTES]
    excess_failures = F.col("failed") - F.col("payments") * F.col("usual_rate")
    return (
        episodes.where(is_significant)
        .select(
            F.col("first_hour").alias("episode_start"),
            (F.col("last_hour") + _HOUR).alias("episode_end"),
            fill_blank(F.concat_ws(", ", *attribute_labels), "all traffic").alias(
                "cause"
            ),
            *ATTRIBUTES,
            F.col("payments").alias("transaction_count"),
            F.col("failed").alias("failed_count"),
            percent("failed", "payments").alias("failure_rate_pct"),
            F.round(F.col("usual_rate") * 100, 2).alias("usual_failure_rate_pct"),
            F.round(excess_failures, 1).alias("excess_failures"),
            from_cents("failed_cents").alias("lost_revenue_aud"),
            F.round("evidence", 2).alias("evidence"),
        )
        .orderBy("episode_start", "cause")
    )


def _find_candidate_segments(cells: DataFrame, min_evidence: float) -> DataFrame:
    """Return one row per attribute combination and segment that could reach ``min_evidence``.

    ``mask`` is a bitmask of the attributes a segment specifies, and ``segment`` is the segment's
    hash. Pruning uses an upper bound on evidence: all of a segment's failures occurring in a row.
    """
    totals = cells.groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("hours"), *_measure_sums()
    )
    combinations = (
        _repartition_for_parallelism(totals, *ATTRIBUTES)
        .withColumn("mask", F.explode(F.lit(list(range(2 ** len(ATTRIBUTES))))))
        .withColumn("segment", _segment_id())
    )
    total_hours = cells.select(F.count_distinct("hour")).scalar()
    # Segments with the same number of attributes share a search cost based on their combined hours.
    segments = (
        combinations.groupBy("segment", F.bit_count("mask").alias("depth"))
        .agg(F.sum("hours").alias("hours"), *_measure_sums())
        .withColumn("hours", F.least("hours", total_hours))
    )
    search_costs = segments.groupBy("depth").agg(
        F.log(F.sum("hours")).alias("search_cost")
    )
    max_evidence = -F.col("failed") * F.log(
        _smoothed_failure_rate(F.col("failed"), F.col("payments"))
    )
    candidate_segments = segments.join(search_costs, "depth").where(
        max_evidence - F.col("search_cost") >= min_evidence
    )
    candidate_combinations = combinations.join(
        candidate_segments.select("segment", "search_cost"), "segment"
    )
    return candidate_combinations.select(*ATTRIBUTES, "hours", "mask", "search_cost")


def _aggregate_segment_hours(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute hourly totals for each of ``segments``, partitioned by segment.

    These far outnumber the cells, so the partition count scales to keep the load per task constant.
    """
    (exploded_cell_count,) = segments.select(F.zeroifnull(F.sum("hours"))).first()
    min_partitions = exploded_cell_count // _CELLS_PER_TASK + 1
    masks = segments.groupBy(*ATTRIBUTES).agg(F.collect_list("mask").alias("masks"))
    cells_with_masks = _repartition_for_parallelism(
        lookup_join(cells, masks, list(ATTRIBUTES), "inner"),
        "hour",
        at_least=min_partitions,
    )
    totals = (
        _explode_segments(cells_with_masks)
        .groupBy("segment", "mask", "hour")
        .agg(*_measure_sums())
    )
    # Small enough to broadcast: there is one search cost per attribute count.
    search_costs = segments.select(
        F.bit_count("mask").alias("depth"), "search_cost"
    ).distinct()
    return (
        _repartition_for_parallelism(totals, "segment", at_least=min_partitions)
        .join(F.broadcast(search_costs), F.bit_count("mask") == F.col("depth"))
        .drop("depth")
    )


def _claims(candidate_hours: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each hour of each candidate episode to the cells it covers."""
    masks = candidate_hours.groupBy("hour").agg(F.collect_set("mask").alias("masks"))
    return _explode_segments(cells.join(masks, "hour")).join(
        candidate_hours, ["segment", "mask", "hour"]
    )


def _explode_segments(cells: DataFrame) -> DataFrame:
    """Explode ``masks`` into one row per cell and segment."""
    exploded = cells.withColumn("mask", F.explode("masks")).drop("masks")
    return exploded.withColumn("segment", _segment_id())


def _repartition_for_parallelism(
    df: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition small but compute-heavy data explicitly so that Spark does not coalesce it."""
    num_partitions = max(at_least, int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
    return df.repartition(num_partitions, *keys)


def _with_baseline(totals: DataFrame) -> DataFrame:
    """Add each segment's all-time baseline failure rate and ``dispersion`` to its hourly totals.

    Retries and bursts cause failures to cluster. Dispersion is the ratio of observed hourly variance
    to the variance expected if payments failed independently. Outlier hours are clipped so that an
    outage is not mistaken for noise.
    """
    segment_window = _latest_first_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_failed = F.sum("failed").over(segment_window)
    baseline_rate = _smoothed_failure_rate(
        total_failed, F.sum("payments").over(segment_window)
    )
    expected = F.col("payments") * F.col("usual_rate")
    deviation = (F.col("failed") - expected) ** 2 / (
        expected * (1 - F.col("usual_rate"))
    )
    quantiles = F.percentile_approx(
        deviation, [_EXTREME_QUANTILE, _ORDINARY_QUANTILE], 1000
    )
    clipped = F.least(
        deviation, F.col("quantiles")[0], F.col("quantiles")[1] * _TIMES_ORDINARY
    )
    return (
        totals.withColumns({"ever_failed": total_failed, "usual_rate": baseline_rate})
        .withColumn("quantiles", quantiles.over(segment_window))
        .withColumn(
            "dispersion", F.greatest(F.lit(1.0), F.avg(clipped).over(segment_window))
        )
        .drop("quantiles")
    )


def _detect_candidate_episodes(totals: DataFrame) -> DataFrame:
    """Find each segment's runs of hours in which an outage is more likely than the baseline."""
    forward_window = Window.partitionBy("segment").orderBy("hour")
    backward_window = _latest_first_window()
    tests = {
        f"test_{index}": odds_ratio for index, odds_ratio in enumerate(_ODDS_RATIOS)
    }
    hourly = _with_baseline(totals).withColumns(dict.fromkeys(tests, F.lit(True)))
    # The CUSUM statistic stays elevated for a while after an outage ends and, when run backward,
    # before it starts. The outage is the interval where both are elevated.
    for window in (backward_window, forward_window):
        cumulative_sums, elevated_flags = {}, {}
        for test, odds_ratio in tests.items():
            llr = _log_likelihood_ratio(F.lit(odds_ratio))
            running_sum = F.col(f"sum_{test}")
            cumulative_sums[f"sum_{test}"] = F.sum(
                F.least(llr, llr * _NORMAL_HOUR_WEIGHT)
            ).over(window)
            elevated_flags[test] = F.col(test) & (
                running_sum > F.least(F.lit(0), F.min(running_sum).over(window))
            )
        hourly = hourly.withColumns(cumulative_sums).withColumns(elevated_flags)

    hourly = hourly.withColumn(
        "resumes", F.col("hour") > F.lag("hour").over(forward_window) + _MAX_TRAFFIC_GAP
    )
    episode_ids = {
        test: F.when(
            F.col(test),
            F.count_if(~F.col(test) | F.col("resumes")).over(forward_window),
        )
        for test in tests
    }
    # A low-severity test locates a severe outage imprecisely, so defer those to the next test.
    odds_limits = [
        sqrt(lower * upper)
        for lower, upper in zip(_ODDS_RATIOS, [*_ODDS_RATIOS[1:], inf])
    ]
    episode_structs = [
        F.struct(
            F.lit(tests[test]).alias("odds_ratio"),
            F.col(test).alias("spell"),
            F.lit(limit),
        )
        for test, limit in zip(tests, odds_limits)
    ]
    baseline_odds = F.col("usual_rate") / (1 - F.col("usual_rate"))
    return (
        hourly.withColumns(episode_ids)
        .select(
            "*",
            F.inline(F.array(*episode_structs)).alias("odds_ratio", "spell", "limit"),
        )
        .where(F.isnotnull("spell"))
        .groupBy(*_EPISODE_KEYS, "limit", "mask", "ever_failed", *_BASELINE_COLUMNS)
        .agg(*_episode_aggregates())
        .where(
            F.col("failed")
            <= F.expr("payments - failed + 1") * baseline_odds * F.col("limit")
        )
        .withColumn("evidence", _evidence_score())
    )


def _with_surge(episodes: DataFrame, cells: DataFrame) -> DataFrame:
    """Explode episodes into hours and add ``surge``, a score of each episode's excess failures.

    Failure rates alone cannot distinguish causes. A payment is attributed to the component where it
    ended, so a broken component's failure count rises even if its failure rate is always high. The
    surge therefore compares the failure count with that expected from *all* traffic in those hours.
    """
    total_payments = cells.select(F.sum("payments")).scalar()
    hourly_traffic = cells.groupBy("hour").agg(F.sum("payments").alias("traffic"))
    failed = F.col("failed")
    expected = F.col("traffic") / total_payments * F.col("ever_failed")
    surge = F.when(
        failed > expected, failed * F.log(failed / expected) - failed + expected
    )
    return (
        episodes.withColumn(
            "hour", F.explode(F.sequence("first_hour", "last_hour", F.lit(_HOUR)))
        )
        .join(hourly_traffic, "hour")
        .withColumn(
            "traffic", F.sum("traffic").over(Window.partitionBy(*_EPISODE_KEYS))
        )
        .withColumn("surge", surge.otherwise(0.0) - _complexity_penalty())
        .select(
            *_EPISODE_KEYS,
            "mask",
            "hour",
            *_BASELINE_COLUMNS,
            "surge",
            failed.alias("claimed"),
        )
    )


def _assign_cells_to_episodes(
    candidate_cells: DataFrame, spill: scratch.Spill
) -> DataFrame:
    """Select the episodes that explain the candidate cells, and assign each cell to one of them.

    Each cell is assigned to the covering episode with the highest surge. Episodes that retain most
    of their failures are accepted, and the remaining cells are reassigned in the next iteration.
    The number of iterations is roughly the number of concurrent outages.
    """
    accepted, pending = [], candidate_cells
    while not accepted or not pending.isEmpty():
        accepted.append(
            spill(_find_dominant_episodes(_select_top_claim_per_cell(pending)))
        )
        unassigned = anti_join(
            pending, semi_join(pending, accepted[-1], _EPISODE_KEYS), _CELL_KEYS
        )
        pending = spill(
            semi_join(unassigned, _find_dominant_episodes(unassigned), _EPISODE_KEYS)
        )
    return _select_top_claim_per_cell(
        semi_join(candidate_cells, union_all(accepted), _EPISODE_KEYS)
    )


def _select_top_claim_per_cell(candidate_cells: DataFrame) -> DataFrame:
    return first_per_key(
        candidate_cells,
        _CELL_KEYS,
        [F.desc("surge"), F.asc("mask"), F.desc("odds_ratio")],
    )


def _find_dominant_episodes(candidate_cells: DataFrame) -> DataFrame:
    """Return the episodes that retain at least two thirds of their failures in the given cells."""
    retained_failures = candidate_cells.groupBy(*_EPISODE_KEYS, "claimed").agg(
        F.sum("failed").alias("held")
    )
    return retained_failures.where("held * 3 >= claimed * 2")


def _summarize_episodes(assigned_cells: DataFrame) -> DataFrame:
    """Aggregate cells per episode, trimming boundary hours anomalous only due to another outage."""
    group_columns = [*_EPISODE_KEYS, "mask", *_BASELINE_COLUMNS, *ATTRIBUTES]
    episode_window = Window.partitionBy(*_EPISODE_KEYS)
    anomalous_hour = F.when(
        _log_likelihood_ratio(F.col("odds_ratio")) > 0, F.col("hour")
    )
    in_bounds = F.col("hour").between(
        F.min(anomalous_hour).over(episode_window),
        F.max(anomalous_hour).over(episode_window),
    )
    return (
        assigned_cells.withColumns(_masked_attributes())
        .groupBy(*group_columns, "hour")
        .agg(*_measure_sums())
        .withColumn("inside", in_bounds)
        .where("inside")
        .groupBy(*group_columns)
        .agg(*_episode_aggregates())
        .withColumn("evidence", _evidence_score())
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("segment").orderBy(F.desc("hour"))


def _segment_id() -> Column:
    return F.xxhash64("mask", *_masked_attributes().values())


def _masked_attributes() -> dict[str, Column]:
    return {
        name: F.when(F.col("mask").bitwiseAND(1 << position) > 0, F.col(name))
        for position, name in enumerate(ATTRIBUTES)
    }


def _smoothed_failure_rate(failed: Column, payments: Column) -> Column:
    return (failed + 1) / (payments + 2)


def _log_likelihood_ratio(odds_ratio: Column) -> Column:
    """Compute the log-likelihood ratio of an outage at ``odds_ratio`` for one row of totals."""
    cost_per_payment = F.log1p(F.col("usual_rate") * (odds_ratio - 1))
    return F.col("failed") * F.log(odds_ratio) - F.col("payments") * cost_per_payment


def _evidence_score() -> Column:
    """Compute an episode's dispersion-adjusted log-likelihood ratio, minus the search cost."""
    failed = F.col("failed")
    payments = F.col("payments")
    baseline_rate = F.col("usual_rate")
    outcomes = ((failed, baseline_rate), (payments - failed, 1 - baseline_rate))
    llr = sum(
        F.zeroifnull(count * F.log(count / (payments * rate)))
        for count, rate in outcomes
    )
    return F.when(
        failed > payments * baseline_rate,
        llr / F.col("dispersion") - F.col("search_cost"),
    )


def _complexity_penalty() -> Column:
    return F.bit_count("mask") * _PENALTY_PER_ATTRIBUTE


def _measure_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _episode_aggregates() -> list[Column]:
    return [
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        *_measure_sums(),
    ]
