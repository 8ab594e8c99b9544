"""Session set-up and the shared work folder for stage tables.

Jobs write intermediate stage tables (to cut lineage and to survive the loss of
executors) under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "ledgerlight",
    driver_memory: str = "8g",
) -> SparkSession:
    """A local session for development and tests, with the web UI off and AQE on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_folder(spark: SparkSession) -> str:
    """Root under which this library writes its stage tables.

    On a cluster the folder must be set, since executors do not share local
    disks.  A single-machine session without one gets a new temporary folder.
    """
    root = checkpoint_folder(spark)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlight-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running ledgerlight jobs"
        )
    return root.rstrip("/") + "/ledgerlight"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder as it was configured, which outlives the session.

    Spark gives each session a folder of its own in it.
    """
    return work_folder(spark).rsplit("/", 2)[0]


_REMOVED_AT_EXIT: set[str] = set()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; nothing else ever writes there.

    It lies in a folder of this session, which goes when the session's JVM ends.
    """
    root = work_folder(spark)
    if root not in _REMOVED_AT_EXIT:
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.mkdirs(path) and files.deleteOnExit(path):
            _REMOVED_AT_EXIT.add(root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder this run owns and read it back.

    The reloaded DataFrame starts a new lineage at a durable table, so later
    stages neither recompute the plan nor depend on executors that held it.
    """
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class StageTables:
    """The intermediate tables of one run: written once, read back, removed when done."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under this run's folder and return the table read back."""
        table = write_and_reload(df, f"{self.folder}/{name}")
        self._written.add(name)
        return table

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for name in names:
            if name not in self._written:
                raise ValueError(f"{name} was not written by this run")
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
