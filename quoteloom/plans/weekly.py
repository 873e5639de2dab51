"""Weekly batch job that cleans last week's bars, ranks them within each day and indexes them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, next_day, weekday, when

from quoteloom.functions import times
from quoteloom.operators.bars import (
    BAR_KEY,
    current_bars,
    filter_valid_bars,
    ranked_bars,
)
from quoteloom.quality.counts import count_raw_and_clean_rows
from quoteloom.schemas import BAR_VALUE_COLUMNS, DATE, LONG, STRING, build_schema
from quoteloom.sinks.documents import RANKED_BARS
from quoteloom.sinks.index import SearchIndex
from quoteloom.sinks.store import BarStore
from quoteloom.sinks.tables import PartitionedTable

log = logging.getLogger(__name__)

# The batch is scheduled for Mondays at 01:00 UTC.
_RUN_SECOND_OF_DAY = 3600
_SUNDAY = 6
_COUNTS_SCHEMA = build_schema(ticker=STRING, raw_rows=LONG, clean_rows=LONG, week=DATE)
_PUBLISHED_COLUMNS = ("published_pct_change", "published_rank")


@dataclass(frozen=True)
class WeeklyReport:
    """Row counts before and after cleaning, in total and `per_ticker`, and the `ranked` bars."""

    week: times.DateRange
    raw_rows: int = 0
    clean_rows: int = 0
    per_ticker: DataFrame | None = None
    ranked: DataFrame | None = None


def build_ranked_documents(
    stored: DataFrame, date_range: times.DateRange | None
) -> DataFrame:
    """Return the latest bars in `date_range` (all if None) with `event_ts`, daily changes and rank."""
    bars = current_bars(stored, date_range).withColumn(
        "event_ts", times.bar_instant(col("time"))
    )
    return ranked_bars(bars).select(*RANKED_BARS.schema.names)


def index_ranked_bars(
    store: BarStore, index: SearchIndex, date_range: times.DateRange | None
) -> DataFrame:
    """Index and return the ranked bars in `date_range` (all if None), replacing earlier versions."""
    ranked = build_ranked_documents(store.read(date_range), date_range)
    index.write(RANKED_BARS, ranked, _segment_name(date_range))
    return ranked


def run_weekly_batch(
    store: BarStore,
    index: SearchIndex,
    reports_path: str,
    as_of: date | None = None,
    preview: Callable[[WeeklyReport], None] = lambda report: None,
) -> WeeklyReport:
    """Index the previous week's bars, relative to `as_of` (default today).

    Per-ticker counts are written to `<reports_path>/week=<Monday>`; totals are logged and returned.
    `preview` is called with the report before indexing. If the store is empty or missing, the job
    returns without calling `preview` or writing anything.
    """
    week = times.get_previous_week(as_of)
    stored = store.read()
    if stored.isEmpty():
        log.info("the store at %s holds no bars; nothing to index", store.folder.path)
        return WeeklyReport(week)
    counts_table = PartitionedTable(
        stored.sparkSession, reports_path, _COUNTS_SCHEMA, "week", regroup=False
    )
    counts_table.replace(
        count_raw_and_clean_rows(stored, week).withColumn("week", lit(week.first))
    )
    ticker_counts = counts_table.read([week.first]).drop("week")
    totals = ticker_counts.agg(F.sum("raw_rows"), F.sum("clean_rows")).first()
    log.info("%s to %s: %d stored rows, %d after cleaning", *week, *totals)
    report = WeeklyReport(
        week, *totals, ticker_counts, build_ranked_documents(store.read(week), week)
    )
    preview(report)
    index.write(RANKED_BARS, report.ranked, _segment_name(week))
    return report


def get_weekly_watchlist_bars(
    stored: DataFrame, watchlists: DataFrame, week: times.DateRange
) -> DataFrame:
    """Return the week's current bars for watchlist tickers, once per feed that lists the ticker."""
    watchlist_tickers = watchlists.select(
        "feed", col("symbol").alias("ticker")
    ).distinct()
    bars = current_bars(stored.join(watchlist_tickers, "ticker", "left_semi"), week)
    return bars.join(watchlist_tickers, "ticker").select(
        "feed", "ticker", "time", "date_only", *BAR_VALUE_COLUMNS
    )


def replay_runs(stored: DataFrame) -> DataFrame:
    """Recompute the output of each past Monday run from the rows available at that point in time.

    Each date belongs to exactly one run, except Sundays, which are excluded, so all runs are
    replayed in a single pass. Bars and corrections that arrived after their run are ignored.
    """
    run_at = times.make_utc_timestamp(
        next_day("date_only", "Monday"), _RUN_SECOND_OF_DAY
    )
    on_time_bars = _filter_scheduled_bars(stored).filter(col("kafka_ts") < run_at)
    return ranked_bars(current_bars(on_time_bars)).select(
        run_at.alias("run_at"),
        "ticker",
        "time",
        "date_only",
        "kafka_ts",
        "daily_pct_change",
        "rank_in_day",
    )


def find_outdated_ranks(stored: DataFrame) -> DataFrame:
    """Find bars whose published weekly results are stale or missing compared with the current store.

    `cause` is 'landed_late' if the bar arrived after its run, 'revised' if its percentage change
    has since been corrected, and 'displaced' if its rank changed only because of other bars.
    """
    metric_cols = ("daily_pct_change", "rank_in_day")
    published = replay_runs(stored).select(*BAR_KEY, *metric_cols)
    current = ranked_bars(current_bars(_filter_scheduled_bars(stored))).select(
        *BAR_KEY, "date_only", *metric_cols
    )
    cause = (
        when(col("published_rank").isNull(), "landed_late")
        .when(
            ~col("daily_pct_change").eqNullSafe(col("published_pct_change")), "revised"
        )
        .when(col("rank_in_day") != col("published_rank"), "displaced")
    )
    return (
        current.join(
            published.toDF(*BAR_KEY, *_PUBLISHED_COLUMNS), list(BAR_KEY), "left"
        )
        .withColumn("cause", cause)
        .filter(col("cause").isNotNull())
    )


def _segment_name(date_range: times.DateRange | None) -> str:
    return (
        "all-dates"
        if date_range is None
        else f"{date_range.first}-to-{date_range.last}"
    )


def _filter_scheduled_bars(stored: DataFrame) -> DataFrame:
    bars = filter_valid_bars(stored.drop("high", "low", "volume"))
    return bars.filter(weekday("date_only") != _SUNDAY)
