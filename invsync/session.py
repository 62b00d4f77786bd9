"""Session settings and the shared checkpoint location.

Jobs take the caller's SparkSession. ``local_session`` builds one for tests and
small runs with the settings the jobs are designed for: UTC session time, AQE
(runtime broadcast of small sides, partition coalescing, skew-join splitting)
and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Shuffle partitions are coalesced or split toward this size at run time.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "invsync") -> SparkSession:
    """A local session for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that leaves it unset (a test run) gets a fresh folder
    under the system temporary directory; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="invsync-ckpt-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared checkpoint location.

    Only the path is made up here: Spark's writers create the folder through
    the file system that the path names, never through the driver's own disk.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def stored(frame: DataFrame, name: str, file_rows: int | None = None) -> DataFrame:
    """Write a result once to the shared checkpoint location and read it back.

    Cuts the lineage of steps whose result several later steps read, and
    survives the loss of the executors that computed it. ``file_rows`` bounds
    the rows of a file: readers hold thousands at once, too many if rows are large.
    """
    path = fresh_dir(frame.sparkSession, name)
    (frame.write.option("maxRecordsPerFile", file_rows) if file_rows else frame.write).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
