"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A lookup is broadcast only when it has at most this many rows (overridable
# with the session setting below); larger lookups go through a shuffle join,
# where adaptive execution splits skewed keys.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# Days with a four-digit year: the most rows a time dimension can have.
CALENDAR_DAYS = 3_652_059
# A time row is four small fields, so even a full calendar broadcasts cheaply.
TIME_BROADCAST_MAX_ROWS = 4_000_000
BROADCAST_MAX_ROWS_CONF = "starmart.broadcast.maxRows"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder; on a cluster a machine-local
    folder would not be visible to the executors, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    log.warning("spark.checkpoint.dir was unset; using local folder %s", folder)
    return folder


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       known_max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven to be small.

    ``known_max_rows`` is an upper bound the caller can prove (for example a
    dimension can hold no more members than its master-data lookup); without
    it the rows are counted, a job over the lookup and not over the facts. A
    lookup within the limit is shipped to every task, so the large side is
    not shuffled and a hot key costs nothing extra. Beyond the limit the plan
    falls back to a shuffle join.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    if known_max_rows is not None and known_max_rows <= limit:
        return F.broadcast(df)
    rows = df.limit(limit + 1).count()
    if rows <= limit:
        return F.broadcast(df)
    log.info("lookup has more than %d rows; using a shuffle join", limit)
    return df
