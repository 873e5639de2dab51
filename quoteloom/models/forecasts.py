"""Next-bar forecasts, trained on bars before a split date and evaluated from that date on.

A single model is shared by all tickers. Its features come only from a ticker's own earlier bars,
so it can also score tickers listed after the training period.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lag,
    lit,
    log,
    signum,
    sqrt,
    tanh,
    try_divide,
)

from quoteloom.operators.bars import ticker_window, with_clipped_returns
from quoteloom.session import checkpointed

_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class Forecast:
    """Scored test examples, with evaluation metrics for the model and its baselines."""

    scored: DataFrame
    quality: dict[str, float | None]


def forecast_direction(bars: DataFrame, split: date) -> Forecast:
    """Predict `p_up`, the probability of closing above the previous bar, by logistic regression.

    The baselines are ranking by the previous return, and always predicting the training set's
    positive rate.
    """
    window = ticker_window()
    clipped_return = col("move")
    prev_return = lag(clipped_return).over(window)
    features = [
        prev_return,
        signum(prev_return),
        tanh(try_divide(prev_return, _trailing_mean(F.abs(clipped_return), 20))),
        lag(clipped_return, 2).over(window),
        _trailing_mean(clipped_return, 5),
        _trailing_mean((clipped_return == 0).cast("double"), 20),
    ]
    examples = checkpointed(
        with_clipped_returns(bars)
        .select(
            "ticker",
            "date_only",
            (col("close") > lag("close").over(window)).cast("double").alias("label"),
            lag("daily_return").over(window).alias("last_return"),
            _feature_array(features),
        )
        .filter(col("last_return").isNotNull())
    )
    train_df, test_df = _train_test_split(examples, split)
    label = col("label")
    positive_rate, has_both_classes = train_df.agg(
        coalesce(avg(label), lit(0.5)), F.min(label) < F.max(label)
    ).first()
    if has_both_classes:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
        test_df = model.transform(test_df).withColumn(
            "p_up", vector_to_array("probability")[1]
        )
    else:
        test_df = test_df.withColumn("p_up", lit(positive_rate))
    scored = checkpointed(
        test_df.select("ticker", "date_only", label, "last_return", "p_up")
    )
    errors = scored.agg(
        F.count("*").alias("examples"),
        avg((col("p_up") - label) ** 2).alias("squared_error"),
        avg((positive_rate - label) ** 2).alias("constant_squared_error"),
    )
    metrics = errors.first().asDict()
    for name, score_col in (
        ("roc_area", "p_up"),
        ("last_return_roc_area", "last_return"),
    ):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        metrics[name] = evaluator.evaluate(scored) if metrics["examples"] else None
    went_up = (label == 1).alias("went_up")
    return Forecast(scored.select("ticker", "date_only", went_up, "p_up"), metrics)


def forecast_volume(bars: DataFrame, split: date) -> Forecast:
    """Predict log volume (`forecast`) for bars with positive volume, by linear regression.

    The baseline predicts the previous log volume. The model fits the residual from that baseline,
    mainly mean reversion towards the recent and long-run averages.
    """
    window = ticker_window()
    log_volume = col("log_volume")
    prev_log_volume = lag(log_volume).over(window)
    features = [
        lag(log_volume, 2).over(window) - prev_log_volume,
        _trailing_mean(log_volume, 5) - prev_log_volume,
        _trailing_mean(log_volume, 20) - prev_log_volume,
        avg(log_volume).over(window.rowsBetween(Window.unboundedPreceding, -1))
        - prev_log_volume,
        F.abs(lag("move").over(window)),
    ]
    examples = checkpointed(
        with_clipped_returns(bars.filter(col("volume") > 0))
        .withColumn("log_volume", log("volume"))
        .select(
            "ticker",
            "date_only",
            log_volume,
            prev_log_volume.alias("last"),
            _feature_array(features),
        )
        .filter(col("last").isNotNull())
    )
    train_df, test_df = _train_test_split(
        examples.withColumn("label", log_volume - col("last")), split
    )
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    metrics = scored.agg(
        F.count("*").alias("examples"),
        sqrt(avg((col("label") - col("prediction")) ** 2)).alias("rmse"),
        sqrt(avg(col("label") ** 2)).alias("last_volume_rmse"),
    ).first()
    forecast = (col("last") + col("prediction")).alias("forecast")
    return Forecast(
        scored.select("ticker", "date_only", log_volume, forecast), metrics.asDict()
    )


def _trailing_mean(value: Column, count: int) -> Column:
    return avg(value).over(ticker_window().rowsBetween(-count, -1))


def _feature_array(features: list[Column]) -> Column:
    """Assemble the `features` array, filling nulls (e.g. from insufficient history) with 0."""
    return array(*(coalesce(feature, lit(0.0)) for feature in features)).alias(
        "features"
    )


def _train_test_split(examples: DataFrame, split: date) -> tuple[DataFrame, DataFrame]:
    examples = examples.withColumn("features", array_to_vector("features"))
    return examples.filter(col("date_only") < split), examples.filter(
        col("date_only") >= split
    )
