"""Session settings and the shared work folder.

The settings matter at scale: adaptive execution re-plans joins from runtime
sizes (a feature table is broadcast only when its measured size is under the
threshold), splits skewed join partitions (a county with a third of all reports),
and coalesces small shuffle partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime (measured) size under which a join side is broadcast: county-sized
    # feature tables fit; anything larger stays a sort-merge join with skew splits.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Report ids seen by a stream are kept for good: on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "droughtlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and checkpoints go there so they survive the loss of an
    executor; a machine-local folder would not.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to a folder in the session's warehouse, which a cluster
        # keeps on shared storage, and record it as the session's checkpoint folder.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/droughtlens_work"
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the work folder and return the written table."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with_counts(df: DataFrame, name: str, counts: dict[str, Column]) -> tuple[DataFrame, dict]:
    """As ``stored``, with aggregates of the rows, taken while they are written.

    They are observed in the tasks that write, whose results count once even if a lost
    executor makes Spark run some again.
    """
    seen = Observation()
    observed = df.observe(seen, *[value.alias(key) for key, value in counts.items()])
    return stored(observed, name), seen.get


def stored_in_buckets(df: DataFrame, name: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a table that joins on all of ``keys`` can read without a shuffle.

    The table lies in the work folder and in the session's catalog. With as many buckets as the
    session has shuffle partitions (the default), the other side of a join is moved to it.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_output_dir(spark, name)
    table = f"{name}_{path.rsplit('/', 1)[1]}"
    # Rows are dealt out like the buckets, so that each is one file.
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", path).saveAsTable(table)
    return spark.table(table)


def checkpointer(spark: SparkSession):
    """A function that checkpoints a DataFrame into the shared work folder (cutting its lineage)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")

    def checkpoint(df):
        return df.checkpoint(eager=True)

    return checkpoint
