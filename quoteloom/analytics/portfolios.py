"""Portfolio backtests and risk metrics.

Inputs come from `operators.bars.get_daily_bars`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    when,
)

from quoteloom.functions import times
from quoteloom.operators.bars import ranked_bars, ticker_window
from quoteloom.operators.sequences import (
    SKEW_THRESHOLD_ROWS,
    SequenceSpec,
    apply_with_skew_handling,
    find_crowds,
    running_sum,
    with_running,
)
from quoteloom.session import checkpointed

# Round summed losses to this many decimals so that ties do not depend on summation order.
_TIE_DECIMALS = 12


def backtest_weekly_momentum(
    bars: DataFrame, one_in: int = 10, crowd_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Backtest a strategy that holds the top `1 / one_in` of the previous week's tickers.

    Tickers are sorted by ascending mean daily rank, then by ticker. Only weekday bars with a
    positive open are used. A ticker's weekly return runs from its first open to its last close, and
    is zero if it has no bars. Each week with bars and candidates reports `holdings`, new `entries`,
    the mean returns of the holdings and of all candidates, and the compounded `equity`.

    Weeks with more than `crowd_rows` candidates are sorted across multiple tasks to handle skew.
    """
    ticker_weeks = checkpointed(_aggregate_ticker_weeks(bars))
    candidates = _build_weekly_candidates(ticker_weeks)
    ranked_candidates = apply_with_skew_handling(
        candidates,
        SequenceSpec(["week_start"], ["mean_rank", "ticker"]),
        find_crowds(
            ticker_weeks.select(_next_week_start().alias("week_start")),
            "week_start",
            crowd_rows,
        ),
        lambda df, spec: with_running(df, spec, place=running_sum(lit(1))),
    )
    weekly_counts = ticker_weeks.groupBy("week_start").count()
    candidate_counts = weekly_counts.withColumn("week_start", _next_week_start()).join(
        weekly_counts, "week_start", "left_semi"
    )
    is_held = col("place") <= ceil(col("count") / one_in)
    week_return = col("week_return")
    held_until = lag(when(is_held, _next_week_start())).over(_ticker_week_window())
    # An unpartitioned window is safe here because there is only one row per week.
    equity = product(1 + col("portfolio_return")).over(Window.orderBy("week_start"))
    return (
        ranked_candidates.join(broadcast(candidate_counts), "week_start")
        .withColumn("enters", is_held & ~held_until.eqNullSafe(col("week_start")))
        .groupBy("week_start")
        .agg(
            count_if(is_held).alias("holdings"),
            count_if("enters").alias("entries"),
            avg(when(is_held, week_return)).alias("portfolio_return"),
            avg(week_return).alias("market_return"),
        )
        .withColumn("equity", equity)
    )


def compute_tail_risk(
    bars: DataFrame, one_in: int = 20, min_observations: int = 60
) -> DataFrame:
    """Compute each ticker's one-day value at risk, expected shortfall and tail risk contribution.

    A loss is the negated close-to-close return, and the tail is the worst `1 / one_in` of losses,
    with the count rounded up. `value_at_risk` is the minimum of a ticker's tail and
    `expected_shortfall` is its mean. The `contribution` values sum to the expected shortfall of an
    equal-weighted portfolio of all tickers with at least `min_observations` losses. Ties for that
    portfolio's tail days go to the earlier date.
    """
    loss = col("loss")
    observations = col("observations")
    losses = checkpointed(
        bars.withColumn("loss", 1 - col("close") / lag("close").over(ticker_window()))
        .withColumn("observations", count(loss).over(Window.partitionBy("ticker")))
        .filter(loss.isNotNull() & (observations >= min_observations))
        .select("ticker", "date_only", "loss", "observations")
    )
    # Unpartitioned windows are safe here because there is only one row per date.
    rank_window = Window.orderBy(F.round(loss, _TIE_DECIMALS).desc(), "date_only")
    tail_day_count = ceil(count("*").over(Window.partitionBy()) / one_in)
    tail_days = (
        losses.groupBy("date_only")
        .agg(F.sum(loss).alias("loss"))
        .withColumns(
            {"place": row_number().over(rank_window), "bad_days": tail_day_count}
        )
        .filter(col("place") <= col("bad_days"))
        .select("date_only", "bad_days")
    )
    ticker_count = losses.select(count_distinct("ticker")).scalar()
    loss_rank = row_number().over(Window.partitionBy("ticker").orderBy(loss.desc()))
    return (
        losses.join(broadcast(tail_days), "date_only", "left")
        .withColumn("tail_loss", when(loss_rank <= ceil(observations / one_in), loss))
        .groupBy("ticker", "observations")
        .agg(
            F.min("tail_loss").alias("value_at_risk"),
            avg("tail_loss").alias("expected_shortfall"),
            coalesce(F.sum(loss / col("bad_days")), lit(0.0)).alias("contribution"),
        )
        .withColumn("contribution", col("contribution") / ticker_count)
    )


def _aggregate_ticker_weeks(bars: DataFrame) -> DataFrame:
    bar_date = col("date_only")
    growth_factor = max_by("close", bar_date) / min_by("open", bar_date)
    return (
        ranked_bars(bars.filter(times.is_weekday(bar_date) & (col("open") > 0)))
        .groupBy("ticker", times.week_start(bar_date).alias("week_start"))
        .agg(
            avg("rank_in_day").alias("mean_rank"),
            (growth_factor - 1).alias("week_return"),
        )
    )


def _build_weekly_candidates(ticker_weeks: DataFrame) -> DataFrame:
    """Shift each ticker's `mean_rank` forward one week and pair it with that week's return."""
    next_start, next_return = (
        lead(name).over(_ticker_week_window()) for name in ("week_start", "week_return")
    )
    forward_return = when(next_start == _next_week_start(), next_return).otherwise(0.0)
    return ticker_weeks.withColumn("week_return", forward_return).withColumn(
        "week_start", _next_week_start()
    )


def _next_week_start() -> Column:
    return date_add("week_start", 7)


def _ticker_week_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("week_start")
