"""Registry of live views and their input sources."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteloom.deployment import Deployment
from quoteloom.schemas import HISTORICAL, REALTIME, Feed
from quoteloom.sinks.store import BarStore
from quoteloom.sinks.tables import Table
from quoteloom.streaming import (
    alerts,
    bar_match,
    daily_ranks,
    dedup,
    feed_sessions,
    quote_board,
    tick_views,
)

# The feed is polled once a minute; a shorter trigger would only recompute the same days more often.
VIEW_INTERVAL = "1 minute"


class LiveView(NamedTuple):
    """View definition. `start` takes one topic per feed, the bar store if needed, then the output table."""

    start: Callable[..., StreamingQuery]
    table: Callable[[SparkSession, str], Table]
    shown: StructType
    feeds: tuple[Feed, ...] = (REALTIME,)
    needs_store: bool = False


LIVE_VIEWS = {
    "tick_dedup": LiveView(
        dedup.start_tick_dedup, dedup.distinct_tick_table, dedup.DISTINCT_TICK_SCHEMA
    ),
    "tick_candles": LiveView(
        tick_views.start_tick_candles, tick_views.candle_table, tick_views.CANDLE_SCHEMA
    ),
    "tick_changes": LiveView(
        tick_views.start_tick_changes,
        tick_views.change_table,
        tick_views.PRICE_CHANGE_SCHEMA,
    ),
    "sliding_turnover": LiveView(
        tick_views.start_sliding_turnover,
        tick_views.turnover_table,
        tick_views.TURNOVER_SCHEMA,
    ),
    "latest_quotes": LiveView(
        quote_board.start_quote_board, quote_board.board_table, quote_board.QUOTE_SCHEMA
    ),
    "price_alerts": LiveView(
        alerts.start_price_alerts,
        alerts.alert_table,
        alerts.ALERT_SCHEMA,
        needs_store=True,
    ),
    "feed_sessions": LiveView(
        feed_sessions.start_feed_sessions,
        feed_sessions.session_table,
        feed_sessions.FEED_SESSION_SCHEMA,
    ),
    "daily_ranks": LiveView(
        daily_ranks.start_daily_ranks,
        daily_ranks.rank_table,
        daily_ranks.DAILY_RANK_SCHEMA,
        (HISTORICAL,),
    ),
    "tick_bar_match": LiveView(
        bar_match.start_tick_bar_match,
        bar_match.match_table,
        bar_match.MATCH_SCHEMA,
        (REALTIME, HISTORICAL),
    ),
}


def start_view(
    deployment: Deployment,
    name: str,
    interval: str | None = VIEW_INTERVAL,
    store: BarStore | None = None,
) -> StreamingQuery:
    """Start or resume a live view. If given, `store` overrides the deployment's bar store."""
    view = LIVE_VIEWS[name]
    inputs = [deployment.topic(feed) for feed in view.feeds]
    if view.needs_store:
        inputs.append(store or deployment.store)
    output = view.table(deployment.spark, deployment.table(name))
    return view.start(*inputs, output, deployment.progress(name), interval)


def read_view(deployment: Deployment, name: str) -> DataFrame:
    """Read the current contents of a live view, excluding its internal columns."""
    view = LIVE_VIEWS[name]
    return (
        view.table(deployment.spark, deployment.table(name))
        .read()
        .select(*view.shown.names)
    )
