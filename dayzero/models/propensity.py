"""Predict which buyers will order again within 30 days."""

import logging
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from dayzero.customers.retention import RETURN_DAYS
from dayzero.customers.segments import LAST_PRIOR_ORDER_DAY, LOOKBACK, with_channel_days
from dayzero.functions.dates import PROMO_DAY, Span, date_literal
from dayzero.functions.expressions import named_columns, value_if, total, totals
from dayzero.impact.base import buyers
from dayzero.operators.campaign_set import CAMPAIGN_KEYS
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.folders import Folder
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.workspace import fresh_path, written
from dayzero.study import Study

log = logging.getLogger(__name__)

HISTORY_DAYS = Span(-365, -1)
# Campaigns from the last 90 days are scored. To prevent label leakage, the training period ends
# early enough that all its 30-day labels are known by the date of the first scored campaign.
SCORED_DAYS = 90
TRAINING_GAP_DAYS = 32
# Training stops only on the convergence tolerance. Spark also needs maxIter, so use its maximum.
TOLERANCE = 1e-4
UNLIMITED = 2**31 - 1
SCORE_BINS = 1_000

FEATURES = {
    "orders_365d": f"log1p({total('orders', HISTORY_DAYS.holds('order_day'))})",
    "orders_120d": f"log1p({total('orders', LOOKBACK.holds('order_day'))})",
    "orders_30d": f"log1p({total('orders', Span(-30, -1).holds('order_day'))})",
    "orders_on_the_day": f"log1p({total('orders', PROMO_DAY.holds('order_day'))})",
    "days_away": f"ln(coalesce(datediff(promo_date, {LAST_PRIOR_ORDER_DAY}), {len(HISTORY_DAYS)}))",
}


def build_buyer_examples(study: Study) -> DataFrame:
    """Build one example per campaign and buyer, with features as of the promo date.

    The `returned` label is null until the return window has closed.
    """
    as_of_date = date_literal(study.settings.as_of)
    returned = value_if(
        "count_if(order_day > promo_date) > 0",
        f"date_add(promo_date, {RETURN_DAYS}) <= {as_of_date}",
    )
    return (
        with_channel_days(study, buyers(study), Span(HISTORY_DAYS.first, RETURN_DAYS))
        .groupBy(*CAMPAIGN_KEYS, "user_id")
        .agg(*named_columns(returned=returned, **FEATURES))
    )


def train_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, or a constant model if either class is missing."""
    has_both_classes = examples.agg(expr("min(returned) != max(returned)")).first()[0]
    # One all-zero example per class keeps the base rate strictly between 0 and 1.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *named_columns(returned="id = 1", **dict.fromkeys(FEATURES, "0D"))
    )
    training_data = _with_feature_vector(
        examples.select("returned", *FEATURES).unionByName(pseudo_examples)
    )
    estimator = LogisticRegression(
        maxIter=UNLIMITED if has_both_classes else 0, regParam=0.01, tol=TOLERANCE
    )
    return estimator.fit(
        training_data.select("features", *named_columns(label="double(returned)"))
    )


def get_convergence_metrics(model: LogisticRegressionModel) -> dict[str, Column]:
    """Return a newly trained model's `iterations` and whether its loss `converged`."""
    losses = model.summary.objectiveHistory[-2:]
    converged = losses[0] - losses[-1] <= TOLERANCE * losses[-1]
    return {
        "iterations": lit(model.summary.totalIterations),
        "converged": lit(converged),
    }


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's keys, label and predicted return probability (`score`)."""
    return model.transform(_with_feature_vector(examples)).select(
        "campaign_id",
        "user_id",
        "returned",
        vector_to_array("probability")[1].alias("score"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the row count, calibration and ROC AUC of the labeled predictions.

    AUC is approximated from a histogram of the scores to avoid sorting the rows.
    """
    histogram = (
        predictions.filter("returned IS NOT NULL")
        .groupBy(*named_columns(bin=f"floor(score * {SCORE_BINS})"))
        .agg(
            *named_columns(
                back="count_if(returned)",
                gone="count_if(NOT returned)",
                **totals("score"),
            )
        )
    )
    concordant_pairs = """
        aggregate(
            sort_array(collect_list(struct(bin, back, gone))),
            struct(0D AS pairs, 0D AS below),
            (s, b) -> struct(s.pairs + b.back * (s.below + b.gone / 2), s.below + b.gone),
            s -> s.pairs
        )
    """
    return histogram.agg(
        *named_columns(
            labelled=total("back + gone"),
            return_rate="try_divide(sum(back), sum(back + gone))",
            mean_score="try_divide(sum(score), sum(back + gone))",
            roc_area=f"try_divide({concordant_pairs}, double(sum(back)) * sum(gone))",
        )
    )


def return_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a 30-day return model on mature campaigns and score the buyers of recent campaigns.

    The scores estimate a campaign's retention on its promo day instead of a month later. Scoring
    uses the model reloaded from `models`. The `quality` table reports evaluation metrics for recent
    campaigns whose labels are already known, and whether training converged.
    """
    output_dir = output_dir or fresh_path(spark, "propensity")
    scoring_start = settings.as_of - timedelta(days=SCORED_DAYS)
    training_end = scoring_start - timedelta(days=TRAINING_GAP_DAYS)
    study = Study.open(spark, data_dir, settings)
    examples = written(build_buyer_examples(study), fresh_path(spark, "examples"))

    models_dir = Folder(spark, f"{output_dir}/models")
    model_path = models_dir.child(models_dir.next_serial())
    model = train_model(examples.filter(f"promo_date <= {date_literal(training_end)}"))
    model.save(model_path)
    recent_examples = examples.filter(f"promo_date >= {date_literal(scoring_start)}")
    predictions = score(LogisticRegressionModel.load(model_path), recent_examples)

    metrics = quality(predictions).withColumns(get_convergence_metrics(model))
    report = StoredTable.publish(metrics, f"{output_dir}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info("Return propensity: %s", report.first().asDict())
    return predictions


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))
