"""Logistic regression model that predicts the probability that a payment is fraudulent."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake import domain
from paylake.gold.measures import filter_dated_payments
from paylake.models.signals import indicator
from paylake.sources import scratch
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

MODEL_TABLE = Table("models", "fraud_model")
SCORES_TABLE = Table("models", "fraud_scores")
QUALITY_TABLE = Table("models", "fraud_model_quality")

# Centring features on a typical value lets training converge in a few iterations.
_TYPICAL_LOG_AMOUNT = 4.0
_TYPICAL_RISK_SCORE = 550
# Payments below this amount in AUD are typical of card testing.
_SMALL_AMOUNT_THRESHOLD = 3.0
# ROC AUC is computed on scores rounded to this many decimal places.
_SCORE_DECIMAL_PLACES = 5


def _feature_columns() -> list[Column]:
    centred_log_amount = F.col("log_amount") - _TYPICAL_LOG_AMOUNT
    merchant_risk = F.col("merchant_risk_level")
    return [
        centred_log_amount,
        F.abs(centred_log_amount),
        indicator(F.col("amount_aud") < _SMALL_AMOUNT_THRESHOLD),
        F.zeroifnull(F.col("risk_score") - _TYPICAL_RISK_SCORE) / 100,
        indicator(F.isnull("risk_score")),
        indicator(~F.col("uses_twofactor_auth")),
        indicator(F.col("account_status") != "ACTIVE"),
        *[indicator(merchant_risk == level) for level in domain.MERCHANT_RISK_LEVELS],
        *map(F.col, ("at_night", "cross_border", "other_bank", "other_method")),
    ]


def build_labeled_examples(signals_df: DataFrame) -> DataFrame:
    """Return the label and ``predictors`` array for each dated payment from ``with_signals``."""
    return filter_dated_payments(signals_df).select(
        "transaction_id",
        F.col("transaction_date").cast("date").alias("day"),
        "is_fraud",
        "risk_score",
        F.array(*_feature_columns()).alias("predictors"),
    )


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model to rows from :func:`build_labeled_examples`."""
    labeled_df = train_df.select(
        F.col("is_fraud").cast("double").alias("label"), "predictors"
    )
    # Laplace smoothing: one neutral example per class keeps the fit defined when there is no fraud.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.array_repeat(F.lit(0.0), len(_feature_columns()))
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _with_feature_vector(labeled_df.union(prior_df))
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to rows from :func:`build_labeled_examples`."""
    probability = vector_to_array(F.col("probability"))[1].alias("fraud_probability")
    return model.transform(_with_feature_vector(df)).select(*df.columns, probability)


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and, as a baseline, for the customer's risk score.

    Payments are aggregated by rounded score first, which bounds the window partition size.
    """
    rankings_df = scored_df.select(
        "is_fraud",
        F.round("fraud_probability", _SCORE_DECIMAL_PLACES).alias("model"),
        F.zeroifnull("risk_score").cast("double").alias("risk_score"),
    ).unpivot("is_fraud", ["model", "risk_score"], "ranking", "score")
    cumulative_window = Window.partitionBy("ranking").orderBy("score")
    negatives_below = F.sum("sound").over(cumulative_window) - F.col("sound") / 2
    return (
        rankings_df.groupBy("ranking", "score")
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(~F.col("is_fraud")).alias("sound"),
        )
        .withColumn("wins", F.col("frauds") * negatives_below)
        .groupBy("ranking")
        .agg(
            (F.sum("frauds") + F.sum("sound")).alias("payments"),
            F.sum("frauds").alias("frauds"),
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum("frauds")), F.sum("sound")
            ).alias("auc"),
        )
    )


def train_and_score(
    warehouse: Warehouse, signals_df: DataFrame, split_date: date
) -> DataFrame:
    """Train on payments dated before ``split_date`` and score the rest with the saved model.

    The model, scores and ROC AUC metrics are written to the warehouse's ``models`` layer.
    """
    examples_df = scratch.spill(build_labeled_examples(signals_df))
    path = warehouse.path(MODEL_TABLE)
    fit(examples_df.where(F.col("day") < split_date)).write().overwrite().save(path)
    scored_df = score(
        LogisticRegressionModel.load(path),
        examples_df.where(F.col("day") >= split_date),
    )
    stored_df = warehouse.replace(SCORES_TABLE, scored_df.drop("predictors"))
    warehouse.replace(QUALITY_TABLE, compute_roc_auc(stored_df))
    return stored_df.select("transaction_id", "is_fraud", "fraud_probability")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("predictors")))
