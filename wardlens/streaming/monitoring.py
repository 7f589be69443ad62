"""Streaming metrics on when corrections are issued: daily activity and releases.

Corrections must be counted however late they arrive, so these streams set no watermark. Their
state is one small row per revision, used to deduplicate repeated deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wardlens.sources.versions import Version, VersionedFolder
from wardlens.streaming.feed import deduplicate_revisions
from wardlens.streaming.sinks import KeyedTable, start_writing

ACTIVITY_TABLE = KeyedTable(
    "revision_activity",
    """publisher_id bigint, issued_day date, revision_count bigint, withdrawals bigint,
    late_count bigint, last_received_at timestamp""",
    ("publisher_id", "issued_day"),
    {
        "revision_count": "sum",
        "withdrawals": "sum",
        "late_count": "sum",
        "last_received_at": "max",
    },
)
_BURSTS_TABLE = KeyedTable(
    "revision_bursts",
    """publisher_id bigint, slot bigint, started_at timestamp, ended_at timestamp,
    revision_count bigint""",
    ("publisher_id", "slot"),
    {"started_at": "min", "ended_at": "max", "revision_count": "sum"},
)

_MINUTE_MICROS = 60 * 10**6
_DAY_MICROS = 24 * 60 * _MINUTE_MICROS
_RELEASE_GAP_MICROS = 30 * _MINUTE_MICROS


def track_activity(
    feed: DataFrame, folder: VersionedFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``ACTIVITY_TABLE`` per publisher and UTC issue date.

    Counts revisions, withdrawals and revisions received more than a day after they were issued.
    """
    issued_day = expr(
        f"date_from_unix_date(int({_issue_period(_DAY_MICROS)})) AS issued_day"
    )
    delay_sql = "unix_micros(received_at) - unix_micros(issued_at)"
    agg_exprs = [
        count("*").alias("revision_count"),
        expr("count_if(action = 'withdraw') AS withdrawals"),
        expr(f"count_if({delay_sql} > {_DAY_MICROS}) AS late_count"),
        F.max("received_at").alias("last_received_at"),
    ]
    return _track_totals(feed, ACTIVITY_TABLE, issued_day, agg_exprs, folder, every)


def track_releases(
    feed: DataFrame, folder: VersionedFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates revisions by publisher and half hour for ``read_releases``.

    Revisions in the same 30-minute slot always belong to the same release. Unlike a session window,
    this grouping key distributes a high-volume publisher across many tasks and needs no watermark.
    """
    slot = expr(f"{_issue_period(_RELEASE_GAP_MICROS)} AS slot")
    agg_exprs = [
        F.min("issued_at").alias("started_at"),
        F.max("issued_at").alias("ended_at"),
        count("*").alias("revision_count"),
    ]
    return _track_totals(feed, _BURSTS_TABLE, slot, agg_exprs, folder, every)


def read_releases(folder: VersionedFolder) -> DataFrame:
    """Sessionize each publisher's revisions into releases, splitting on gaps over 30 minutes.

    A publisher has at most 48 slots per day, so its window partition does not grow with its
    revision volume.
    """
    window = Window.partitionBy("publisher_id").orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
    return (
        _BURSTS_TABLE.read(folder.current())
        .withColumn("opens_release", gap_micros > _RELEASE_GAP_MICROS)
        .withColumn("release", count_if("opens_release").over(window))
        .groupBy("publisher_id", "release")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("revision_count").alias("revision_count"),
        )
        .drop("release")
    )


def _track_totals(
    feed: DataFrame,
    table: KeyedTable,
    period_col: Column,
    agg_exprs: list[Column],
    folder: VersionedFolder,
    every: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch's new revisions by publisher and period into ``table``."""

    def update_totals(batch_df: DataFrame, draft: Version) -> None:
        table.update(
            batch_df.groupBy("publisher_id", period_col).agg(*agg_exprs), draft
        )

    events_df = feed.select(
        "revision_id", "publisher_id", "action", "issued_at", "received_at"
    )
    deduplicated_df = deduplicate_revisions(events_df.filter("issued_at IS NOT NULL"))
    return start_writing(deduplicated_df, folder, table.name, update_totals, every)


def _issue_period(period_micros: int) -> str:
    """Return SQL for the period index of ``issued_at`` since the Unix epoch.

    The index does not depend on the session time zone.
    """
    return f"(unix_micros(issued_at) - pmod(unix_micros(issued_at), {period_micros})) div {period_micros}"
