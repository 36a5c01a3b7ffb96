"""Consumer-position queries and bounded raw drain runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import offsets as O
from tillroll.plans import drain as D
from tillroll.plans.purchases import messages
from tillroll.session import new_work_dir
from tillroll.sources.index import FolderIndex
from tillroll.sources.tables import read_table
from tillroll.sources.topic import StoredTopic

COMMITS_TABLE = "offset_commits"


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMMITS_TABLE)


def unread_messages(spark: SparkSession, folder: str, group: str = D.GROUP) -> DataFrame:
    rows = O.unread(messages(spark, folder), commits(spark, folder), group)
    return rows.select("partition", "offset", F.col("timestamp").alias("broker_time"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag(messages(spark, folder), commits(spark, folder))


def _prepare(spark: SparkSession, folder: str, job: str):
    """A work folder whose commit log starts as a copy of the stored one."""
    work = new_work_dir(spark, job)
    commits_path = f"{work}/commits"
    commits(spark, folder).write.parquet(commits_path)
    return work, commits_path, f"{work}/archive"


def drain_raw_messages(spark: SparkSession, folder: str, group: str = D.GROUP, max_messages: int = 200) -> DataFrame:
    _, commits_path, archive_path = _prepare(spark, folder, "drain")
    archived = D.drain(spark, StoredTopic(messages(spark, folder)), commits_path, archive_path, group, max_messages, run="1")
    return archived.select(*D.ARCHIVE_COLUMNS)


def drain_successive_runs(spark: SparkSession, folder: str, runs: int = 4, max_messages: int = 200,
                          group: str = D.GROUP) -> DataFrame:
    _, commits_path, archive_path = _prepare(spark, folder, "drain-runs")
    m = messages(spark, folder)
    for run in range(1, runs + 1):
        D.drain(spark, StoredTopic(m), commits_path, archive_path, group, max_messages, run=str(run))
    return spark.read.parquet(archive_path).select(*D.ARCHIVE_COLUMNS, F.col("run").cast("int").alias("run"))


def commit_drain_offsets(spark: SparkSession, folder: str, group: str = D.GROUP, max_messages: int = 200) -> DataFrame:
    """Positions one drain run commits, per stored partition."""
    _, commits_path, archive_path = _prepare(spark, folder, "drain-commit")
    m = messages(spark, folder)
    before = O.positions(m, D.read_commits(spark, commits_path), group)
    before_path = f"{archive_path}_positions_before"
    before.write.parquet(before_path)
    archived = D.drain(spark, StoredTopic(m), commits_path, archive_path, group, max_messages, run="1")
    return D.committed_positions(spark, m, spark.read.parquet(before_path), archived)


def drain_backlog_to_index(spark: SparkSession, folder: str, group: str = D.GROUP) -> DataFrame:
    """A document index after one run has copied the group's whole unread backlog into it."""
    work, commits_path, _ = _prepare(spark, folder, "drain-index")
    index = FolderIndex(spark, f"{work}/index", D.DOCUMENT_SCHEMA)
    D.drain_to_index(spark, StoredTopic(messages(spark, folder)), commits_path, index, group)
    return index.read()
