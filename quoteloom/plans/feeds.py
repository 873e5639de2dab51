"""Publish fetched quotes as one keyed message per fetch."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, json_array_length, lit, size

from quoteloom.deployment import Deployment
from quoteloom.operators import quotes
from quoteloom.operators.dedup import last_per_key
from quoteloom.operators.messages import encode_messages, get_latest_messages
from quoteloom.schemas import REALTIME, Feed
from quoteloom.session import cached, checkpointed


def build_messages(feed: Feed, raw_quotes: DataFrame) -> DataFrame:
    """Build one message for each fetch that has records."""
    encode = partial(encode_messages, record=feed.record)
    if feed == REALTIME:
        return quotes.build_tick_records(raw_quotes, per_fetch=encode)
    return encode(quotes.build_bar_records(raw_quotes))


def publish(deployment: Deployment, feed: Feed, raw_quotes: DataFrame) -> None:
    """Publish each fetch that has records and update the feed's snapshot."""
    with cached(build_messages(feed, raw_quotes)) as messages:
        deployment.topic(feed).publish(messages)
        deployment.snapshots.update(feed, last_per_key(messages, ["key"], ["kafka_ts"]))


def publish_watchlist_feeds(
    deployment: Deployment,
    quotes_by_feed: Mapping[Feed, DataFrame],
    watchlists: DataFrame,
) -> DataFrame:
    """Publish each feed's quotes for its watchlist symbols and return the delivery summary."""
    for feed, raw_quotes in quotes_by_feed.items():
        publish(
            deployment,
            feed,
            quotes.filter_by_watchlist(raw_quotes, "symbol", watchlists, feed.name),
        )
    summaries = (
        summarize_deliveries(deployment, feed, watchlists) for feed in quotes_by_feed
    )
    return reduce(DataFrame.union, summaries)


def summarize_deliveries(
    deployment: Deployment, feed: Feed, watchlists: DataFrame
) -> DataFrame:
    """Summarize the topic and snapshot per watchlist symbol, filling missing counts with zero."""
    topic_stats = (
        deployment.topic(feed)
        .read()
        .groupBy(col("key").alias("symbol"))
        .agg(
            count("*").alias("messages"),
            F.sum(json_array_length(col("value").cast("string"))).alias("records"),
            F.max("kafka_ts").alias("last_fetched_at"),
        )
    )
    snapshot_counts = deployment.snapshots.read(feed).select(
        "symbol", size("records").cast("long").alias("snapshot_records")
    )
    return (
        quotes.get_watchlist_symbols(watchlists, feed.name)
        .join(topic_stats, "symbol", "left")
        .join(snapshot_counts, "symbol", "left")
        .fillna(0)
        .select(lit(feed.name).alias("feed"), "*")
    )


def rebuild_snapshot(deployment: Deployment, feed: Feed) -> DataFrame:
    """Rebuild a feed's snapshot from its topic and return the messages written."""
    latest = checkpointed(get_latest_messages(deployment.topic(feed).read()))
    deployment.snapshots.write(feed, latest)
    return latest.select(
        lit(feed.name).alias("feed"),
        col("key").alias("symbol"),
        "msg_offset",
        "kafka_ts",
        col("value").cast("string").alias("payload"),
        "record_count",
    )
