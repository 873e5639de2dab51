"""Application previews: a sample of the store at startup and the weekly batch results."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from quoteloom.functions.times import DateRange
from quoteloom.plans.weekly import WeeklyReport, build_ranked_documents
from quoteloom.schemas import LANDED_BAR_SCHEMA
from quoteloom.sinks.store import BarStore

log = logging.getLogger(__name__)

STORE_ROWS = 5
RANKED_ROWS = 20

# Callback that displays a DataFrame under a title.
ShowCallback = Callable[[str, DataFrame], None]

_RANK_ORDER = ("rank_in_day", "time", "ticker")


def print_rows(title: str, rows: DataFrame, count: int = RANKED_ROWS) -> None:
    """Print a title and the first `count` rows without truncating values."""
    print(title)
    rows.show(count, truncate=False)


def show_store(store: BarStore, show: ShowCallback = print_rows) -> None:
    """Show a sample of the store, or log a warning if it is empty or missing."""
    sample = store.read().limit(STORE_ROWS)
    if sample.isEmpty():
        log.warning("the store at %s is empty", store.folder.path)
    else:
        log.info("the store at %s has data", store.folder.path)
        show("Sample of the store", sample)


def show_report(report: WeeklyReport, show: ShowCallback = print_rows) -> None:
    """Show a weekly batch's total and per-ticker row counts and its top-ranked bars."""
    totals = (F.sum(name).alias(name) for name in ("raw_rows", "clean_rows"))
    show("Rows before and after cleaning", report.per_ticker.agg(*totals))
    show(
        "Rows before and after cleaning, per ticker",
        report.per_ticker.orderBy("ticker"),
    )
    show("Ranked bars", report.ranked.orderBy(*_RANK_ORDER))


def build_preview(store: BarStore, week: DateRange) -> DataFrame:
    """Union the store sample (`section` 'store') with the week's top-ranked bars ('ranked').

    `row_no` is the row number within a section; `total_rows` is its row count before the limit.
    """
    stored = store.read().select(*LANDED_BAR_SCHEMA.names)
    ranked = build_ranked_documents(store.read(week), week).select(
        *LANDED_BAR_SCHEMA.names, "daily_pct_change", "rank_in_day"
    )
    top_ranked = ranked.orderBy(*_RANK_ORDER).limit(RANKED_ROWS)
    return _build_section(
        "store", stored, stored.limit(STORE_ROWS), *stored.columns
    ).unionByName(
        _build_section("ranked", ranked, top_ranked, *_RANK_ORDER),
        allowMissingColumns=True,
    )


def _build_section(
    name: str, full_df: DataFrame, sample_df: DataFrame, *order_cols: str
) -> DataFrame:
    return sample_df.select(
        lit(name).alias("section"),
        row_number().over(Window.orderBy(*order_cols)).alias("row_no"),
        full_df.select(F.count("*")).scalar().alias("total_rows"),
        "*",
    )
