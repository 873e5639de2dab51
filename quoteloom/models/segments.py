"""Cluster tickers by return, volatility and liquidity."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, log1p, stddev_samp

from quoteloom.operators.bars import MIN_RETURNS, with_returns
from quoteloom.session import checkpointed

FEATURE_COLUMNS = ["mean_return", "volatility", "liquidity"]

_SEED = 7


def compute_ticker_features(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each ticker with at least `min_returns` returns.

    Liquidity is the mean of ln(1 + volume).
    """
    return (
        with_returns(bars)
        .groupBy("ticker")
        .agg(
            count("daily_return").alias("returns"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            avg(log1p(greatest("volume", lit(0)))).alias("liquidity"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def segment_tickers(bars: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return ticker features with a zero-based `segment` from k-means on standardized values."""
    features = checkpointed(compute_ticker_features(bars))
    if len(features.select(FEATURE_COLUMNS).distinct().take(2)) < 2:
        return features.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=_SEED
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select("ticker", *FEATURE_COLUMNS, "segment")
    )
