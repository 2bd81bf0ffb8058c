"""Models that predict product discontinuation and the time to a market's first generic entry.

Both are regularised linear models on hashed features. Hashing needs no vocabulary, so the model's
size doesn't grow with the data and values unseen in training carry no weight. Each job saves its
model to `out_dir/model` and its holdout metrics to `out_dir/quality`.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.drugs import is_marketed
from materia.functions.names import name_key
from materia.functions.text import split_once
from materia.operators.cells import parse_dates
from materia.plans.approved.history import current_products
from materia.plans.approved.star import PRODUCT_KEY
from materia.plans.markets.competition import MARKET_KEY
from materia.sinks.files import save
from materia.sources.tables import create_summary_df
from materia.workspace import checkpoint, run_with_metrics

log = logging.getLogger(__name__)

# Hold out entire applications and ingredients so that near-duplicates of holdout rows
# don't leak into the training set.
HOLDOUT_APPLICATION_PATTERN = r"[01]\z"
HOLDOUT_INGREDIENT_PATTERN = "^[A-F]"

NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 20

# Regularisation strength, as the number of rows a feature needs to noticeably affect predictions.
PRIOR_ROWS = 4.0

_CENTRE_YEAR = 2005
_MIN_PROBABILITY = 1e-6


def _form_and_age_features(approval_date_col: str) -> dict[str, Column]:
    form, route = split_once(F.upper("df_route"), ";")
    decades = (F.year(approval_date_col) - _CENTRE_YEAR) / 10
    return {
        "form_and_route": F.concat_ws(";", form, route),
        "form": form,
        "route": route,
        "decades": F.coalesce(decades, F.lit(0.0)),
        "date_missing": decades.isNull().cast("double"),
    }


def _train(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    out_dir: str,
) -> PipelineModel | None:
    """Fit and save a model, or return None if the training set is empty.

    Duplicate rows are collapsed into one weighted row, so each iteration scans only distinct rows.
    The model is reloaded after saving, so the reported metrics describe the persisted model.
    """
    weighted_df = train_df.groupBy(estimator.getLabelCol(), *feature_cols).count()
    weighted_df, metrics = run_with_metrics(
        checkpoint, weighted_df, rows=F.sum("count")
    )
    if not metrics["rows"]:
        return None
    estimator.setParams(
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        regParam=PRIOR_ROWS / metrics["rows"],
        standardization=False,
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    path = f"{out_dir}/model"
    Pipeline(stages=[hasher, estimator]).fit(weighted_df).write().overwrite().save(path)
    return PipelineModel.load(path)


def _write_metrics(
    scored: DataFrame, metrics: dict[str, float | None], out_dir: str
) -> None:
    log.info("held-out quality: %s", metrics)
    metrics_df = create_summary_df(
        scored.sparkSession, metrics.items(), "measure string, value double"
    )
    save(metrics_df, out_dir, "quality")


def _log_loss(probability: Column) -> Column:
    likelihood = F.when(F.col("label") == 1, probability).otherwise(1 - probability)
    return F.avg(-F.log(F.greatest(likelihood, F.lit(_MIN_PROBABILITY))))


def score_discontinuation_risk(products: DataFrame, out_dir: str) -> DataFrame:
    """Train a classifier and return `label` and predicted `risk` for held-out applications' products.

    If the training set is empty, every risk is 0.5 and no model is saved.
    """
    current = current_products(
        products,
        "marketing_type",
        "approval_date",
        "df_route",
        "appl_type",
        "applicant",
    )
    features = {
        **_form_and_age_features("approval_date"),
        "application_type": F.upper("appl_type"),
        "holder": name_key("applicant"),
    }
    label = F.when(is_marketed("marketing_type"), 0).when(
        F.upper("marketing_type") == "DISCN", 1
    )
    labelled = parse_dates(current, "approval_date", approval_prefix=True).filter(
        label.isNotNull()
    )
    is_holdout = F.col("appl_no").rlike(HOLDOUT_APPLICATION_PATTERN)
    examples, train_stats = run_with_metrics(
        checkpoint,
        labelled.withColumns(features).select(
            *PRODUCT_KEY, label.alias("label"), *features
        ),
        rate=F.coalesce(F.avg(F.when(~is_holdout, F.col("label"))), F.lit(0.5)),
    )
    baseline = F.lit(train_stats["rate"])
    scored = examples.filter(is_holdout).withColumn("risk", baseline)
    model = _train(
        LogisticRegression(), examples.filter(~is_holdout), list(features), out_dir
    )
    if model is not None:
        scored = model.transform(scored).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    scored, loss_metrics = run_with_metrics(
        checkpoint,
        scored.select(*PRODUCT_KEY, "label", "risk"),
        log_loss=_log_loss(F.col("risk")),
        baseline_log_loss=_log_loss(baseline),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
    _write_metrics(scored, {"area_under_roc": auc, **loss_metrics}, out_dir)
    return scored


def forecast_generic_entry(markets: DataFrame, out_dir: str) -> DataFrame:
    """Train on markets with a generic; predict the entry lag for holdout and no-generic markets.

    Only innovator features are used, since no others are available before generic entry.
    If the training set is empty, every prediction is zero and no model is saved.
    """
    features = _form_and_age_features("first_innovator_approval")
    role = (
        F.when(F.isnull("lag_days"), "forecast")
        .when(F.col("ingredient").rlike(HOLDOUT_INGREDIENT_PATTERN), "test")
        .otherwise("training")
    )
    innovator_markets = markets.filter(
        F.isnotnull("first_innovator_approval")
    ).withColumns(features)
    is_training = F.col("role") == "training"
    examples, train_stats = run_with_metrics(
        checkpoint,
        innovator_markets.select(
            *MARKET_KEY, role.alias("role"), "lag_days", *features
        ),
        median=F.coalesce(F.median(F.when(is_training, F.col("lag_days"))), F.lit(0.0)),
    )
    baseline = F.lit(train_stats["median"])
    scored = examples.filter(~is_training).withColumn("predicted_days", baseline)
    estimator = LinearRegression(labelCol="lag_days")
    model = _train(estimator, examples.filter(is_training), list(features), out_dir)
    if model is not None:
        scored = model.transform(scored).withColumn(
            "predicted_days", F.col("prediction")
        )
    scored, error_metrics = run_with_metrics(
        checkpoint,
        scored.select(*MARKET_KEY, "role", "lag_days", "predicted_days"),
        mean_absolute_error=F.avg(F.abs(F.col("lag_days") - F.col("predicted_days"))),
        baseline_mean_absolute_error=F.avg(F.abs(F.col("lag_days") - baseline)),
    )
    _write_metrics(scored, error_metrics, out_dir)
    return scored
