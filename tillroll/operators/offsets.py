"""Consumer positions on the topic, kept as a commit log table.

A group's position on a partition is the offset of its latest commit (newest
committed_at, then greatest offset), i.e. the next offset to read. With no commit, or a
commit below the oldest stored offset (older messages expired), reading restarts at
the oldest stored offset.

Positions are built by grouping on (topic, partition), so they hold at most one row
per topic partition: a bound set by the topic's configuration, not by its data. They
are broadcast to the messages, so a partition holding a large share of the messages
is never gathered into one task by a shuffle join.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Oldest stored offset and end offset (greatest + 1) per topic partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(commits: DataFrame, group: str = None) -> DataFrame:
    """Latest commit per (group, topic, partition)."""
    rows = commits if group is None else commits.where(F.col("group_id") == group)
    latest = rows.groupBy("group_id", *PARTITION_KEY).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    )
    return latest.select(
        "group_id", *PARTITION_KEY,
        F.col("_latest.committed_offset").alias("committed"),
        F.col("_latest.committed_at").alias("last_commit_at"),
    )


def position_column() -> F.Column:
    return F.greatest(F.coalesce(F.col("committed"), F.col("earliest_offset")), F.col("earliest_offset"))


def stands(bounds: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Where `group` stands on every partition of `bounds`: bounds, commit and position."""
    latest = latest_commits(commits, group).drop("group_id")
    return bounds.join(latest, PARTITION_KEY, "left").withColumn("position", position_column())


def positions(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    return stands(partition_bounds(messages), commits, group)


def unread(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Stored messages at or after the group's position, with the position attached."""
    pos = positions(messages, commits, group).select(*PARTITION_KEY, "position")
    return messages.join(F.broadcast(pos), PARTITION_KEY).where(F.col("offset") >= F.col("position"))


class OffsetRange(NamedTuple):
    """Messages of one topic partition, from `start` up to but not including `end`."""

    topic: str
    partition: int
    start: int
    end: int


def plan_ranges(standing: DataFrame, most: int | None = None) -> list[OffsetRange]:
    """What one run reads from each partition, planned from positions alone.

    `standing` holds one row for each topic partition (see `stands`). With `most`, every
    partition gives the same number of messages as far as it has them, and the first ones
    give what is left over. Offsets that a partition skips count as messages.
    """
    rows = sorted(map(tuple, standing.where("position < end_offset").select(*PARTITION_KEY, "position", "end_offset").collect()))
    unread = sorted(end - start for *_, start, end in rows)
    share, left = unread[-1] if rows else 0, 0
    if most is not None and sum(unread) > most:
        left = most
        for done, n in enumerate(unread):
            share, over = divmod(left, len(unread) - done)
            if n > share:
                left = over
                break
            left -= n
    planned = []
    for topic, partition, start, end in rows:
        taken = min(end - start, share)
        if start + taken < end and left:
            taken, left = taken + 1, left - 1
        if taken:
            planned.append(OffsetRange(topic, partition, start, start + taken))
    return planned


def within(ranges: list[OffsetRange]) -> Column:
    """Whether a message lies in one of the ranges; their bounds are literals that reach the scan."""
    tests = [
        (F.col("topic") == r.topic) & (F.col("partition") == r.partition) & (F.col("offset") >= r.start) & (F.col("offset") < r.end)
        for r in ranges
    ]
    return reduce(Column.__or__, tests, F.lit(False))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group of the commit log and stored partition: position, lag and whether it was reset.

    A group stands on every partition, also on topics where it never committed.
    """
    groups = commits.agg(F.collect_set(F.struct("group_id"))).scalar()  # as few as there are consumers
    pairs = partition_bounds(messages).withColumn("groups", groups).select("*", F.inline("groups")).drop("groups")
    latest = latest_commits(commits)
    rows = pairs.join(latest, ["group_id", *PARTITION_KEY], "left").withColumn("position", position_column())
    return rows.select(
        "group_id",
        "partition",
        "earliest_offset",
        "end_offset",
        "committed",
        "position",
        (F.col("committed").isNull() | (F.col("committed") < F.col("earliest_offset"))).alias("reset"),
        F.greatest(F.col("end_offset") - F.col("position"), F.lit(0)).alias("lag"),
        "last_commit_at",
    )
