"""A Spark session configured for the feed jobs.

Reports run on any session; this builder only collects the settings that
matter at scale so deployments start from the same place:

* adaptive execution re-plans joins from measured sizes, coalesces small
  shuffle partitions and splits skewed join partitions;
* ``shuffle_partitions`` should give partitions of roughly 100-200 MB at the
  largest shuffle (e.g. 20,000 for tens of terabytes of shuffled data), and
  adaptive coalescing shrinks it for small stages;
* streaming state lives in RocksDB, so running aggregates over many keys do
  not sit on the JVM heap;
* time is UTC, so event-time windows mean the same everywhere;
* the web UI is off unless turned on through ``extra``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "feedlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings described above.

    ``checkpoint_dir`` should name a folder every executor can read (HDFS or
    an object store on a cluster); jobs that write intermediate tables put
    them there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # No web UI unless asked for (extra={"spark.ui.enabled": "true"}).
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
