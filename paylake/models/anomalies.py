"""Anomaly scores for approved payments, relative to customer and merchant baselines."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paylake.gold.measures import is_approved
from paylake.operators.joins import lookup_join
from paylake.sources import scratch

_PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "transaction_date",
    "amount_aud",
)
# Behavioural features scored for each party type.
_BEHAVIOUR_FEATURES = {
    "customer": ("at_night", "cross_border", "other_bank", "other_method"),
    "merchant": ("at_night", "cross_border"),
}
_AMOUNT_MOMENTS = ("log_amount", "log_amount_squared")

# Prior weight, in payments. Shrinks baselines with little history towards the global mean.
_PRIOR_PAYMENT_COUNT = 3
# Variance floor for the log amount, needed for parties whose amounts never vary.
_MIN_VARIANCE = 0.01
# Amounts are heavy-tailed, so they are scored using Student's t with this many degrees of freedom.
_DEGREES_OF_FREEDOM = 8


def transaction_anomalies(enriched_payments: DataFrame) -> DataFrame:
    """Score every approved payment from ``with_signals``; higher is more anomalous.

    The score is the total surprisal, in nats, of the amount and of each active behavioural feature.
    Each component uses a leave-one-out baseline of the party's approved payments, so an outlier
    cannot mask itself by inflating its own baseline. ``main_reason`` names the largest component.
    """
    features = (*_AMOUNT_MOMENTS, *_BEHAVIOUR_FEATURES["customer"])
    payments = scratch.spill(
        enriched_payments.where(is_approved())
        .withColumn("log_amount_squared", F.col("log_amount") ** 2)
        .select(*_PAYMENT_COLUMNS, *features)
    )
    global_means = (
        payments.agg(*[F.avg(feature).alias(feature) for feature in features])
        .fillna(0)
        .first()
    )
    scored = payments
    for party in _BEHAVIOUR_FEATURES:
        scored = lookup_join(
            scored, _aggregate_party_totals(payments, party), f"{party}_id", "inner"
        )
        scored = scored.withColumns(_anomaly_score_columns(party, global_means)).drop(
            "totals"
        )
    score_components = {
        party: [f"{party}_{feature}" for feature in ("amount", *behaviour_features)]
        for party, behaviour_features in _BEHAVIOUR_FEATURES.items()
    }
    top_component = F.greatest(
        *[
            F.struct(F.col(name).alias("surprise"), F.lit(name.upper()).alias("reason"))
            for names in score_components.values()
            for name in names
        ]
    )
    party_scores = {
        f"{party}_score": sum(map(F.col, names))
        for party, names in score_components.items()
    }
    return scored.withColumns(party_scores).select(
        *_PAYMENT_COLUMNS,
        "customer_amount_z",
        "merchant_amount_z",
        *party_scores,
        (F.col("customer_score") + F.col("merchant_score")).alias("anomaly_score"),
        top_component["reason"].alias("main_reason"),
    )


def _aggregate_party_totals(payments: DataFrame, party: str) -> DataFrame:
    sums = [
        F.sum(feature).alias(feature)
        for feature in (*_AMOUNT_MOMENTS, *_BEHAVIOUR_FEATURES[party])
    ]
    totals = F.struct(F.count("*").alias("payments"), *sums)
    return payments.groupBy(f"{party}_id").agg(totals.alias("totals"))


def _anomaly_score_columns(party: str, global_means: Row) -> dict[str, Column]:
    def leave_one_out_mean(feature: str) -> Column:
        smoothed_sum = (
            F.col(f"totals.{feature}")
            - F.col(feature)
            + global_means[feature] * _PRIOR_PAYMENT_COUNT
        )
        return smoothed_sum / (F.col("totals.payments") + (_PRIOR_PAYMENT_COUNT - 1))

    mean = leave_one_out_mean("log_amount")
    variance = F.greatest(
        leave_one_out_mean("log_amount_squared") - mean**2, F.lit(_MIN_VARIANCE)
    )
    z_score = (F.col("log_amount") - mean) / F.sqrt(variance)
    behaviour_scores = {
        f"{party}_{feature}": F.when(
            F.col(feature) > 0, -F.log(leave_one_out_mean(feature))
        ).otherwise(0.0)
        for feature in _BEHAVIOUR_FEATURES[party]
    }
    return {
        f"{party}_amount_z": z_score,
        f"{party}_amount": F.log1p(z_score**2 / _DEGREES_OF_FREEDOM)
        * ((_DEGREES_OF_FREEDOM + 1) / 2),
        **behaviour_scores,
    }
