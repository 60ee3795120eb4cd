"""Publishing snapshots and stored ticks to a topic."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import at
from tickwright.operators import snapshots
from tickwright.operators.bars import current_bars, last_bar_day, filter_by_day
from tickwright.operators.messages import encode
from tickwright.operators.watchlists import filter_watched, get_watched_symbols
from tickwright.plans.reporting import report_findings
from tickwright.sources.scratch import cached
from tickwright.sources.topic import Topic


def scan_day(fetched_bars: DataFrame, symbols: DataFrame, day: date) -> DataFrame:
    """Return the fetched bars for `symbols` on one UTC day, including extended hours and earlier fetches."""
    return filter_watched(filter_by_day(fetched_bars, day), symbols)


def poll(
    watchlists: DataFrame, fetched_bars: DataFrame, day: date | None = None
) -> DataFrame:
    """Summarise each watched symbol's bars for a UTC day (default: the latest), with a `reason` for missing data."""
    bars = current_bars(filter_by_day(fetched_bars, day or last_bar_day(fetched_bars)))
    summaries = get_watched_symbols(watchlists).join(
        snapshots.summarize_days(bars), "symbol", "left"
    )
    return summaries.withColumn("reason", snapshots.missing_reason())


def publish_snapshots(
    watchlists: DataFrame,
    fetched_bars: DataFrame,
    sampled_at: datetime,
    topic: Topic,
    day: date | None = None,
    reports_path: str | None = None,
) -> int:
    """Publish a snapshot per watched symbol, timestamped `sampled_at`. Report skipped symbols and return the count."""
    with cached(poll(watchlists, fetched_bars, day)) as summaries:
        valid_df = snapshots.get_valid_snapshots(summaries)
        topic.publish(
            encode(valid_df.withColumn("sampled_at", at(sampled_at)), "sampled_at")
        )
        reason = F.coalesce("reason", F.lit("volume_too_large")).alias("reason")
        skipped_df = summaries.filter(~snapshots.has_snapshot()).select(
            "symbol", reason
        )
        return report_findings(
            skipped_df,
            "watched symbols without a snapshot",
            F.concat_ws(" ", "symbol", "reason"),
            reports_path,
        )


def build_watched_history(watchlists: DataFrame, fetched_bars: DataFrame) -> DataFrame:
    """Build the snapshot history of every watched symbol, as if it had been polled at the end of each bar."""
    return snapshots.build_snapshot_history(
        current_bars(filter_watched(fetched_bars, get_watched_symbols(watchlists)))
    )


def publish_history(
    watchlists: DataFrame, fetched_bars: DataFrame, topic: Topic
) -> None:
    """Publish the snapshots from `build_watched_history`, each timestamped with the end of its bar."""
    topic.publish(encode(build_watched_history(watchlists, fetched_bars), "sampled_at"))


def republish(raw_ticks: DataFrame, topic: Topic) -> None:
    """Republish stored ticks unchanged, to backfill a new topic or rebuild another store."""
    topic.publish(encode(raw_ticks))
