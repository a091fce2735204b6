"""Session helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "deskpulse") -> SparkSession:
    """A local session for development and tests: UI off, AQE on, UTC."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", "8")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g")
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Only when it is unset (a local session) is one created under the local
    temporary folder; clusters must set it to shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        d = tempfile.mkdtemp(prefix="deskpulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


# Version of the written layouts; resumable jobs only resume state of the same version.
OUTPUT_VERSION = 6


def output_root(spark: SparkSession, name: str) -> str:
    """A folder for a job's written tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/deskpulse-v{OUTPUT_VERSION}/{name}"


def job_key(path: str, *settings: object) -> str:
    """A short name for a job's input and settings, so that other settings never reuse its stored output."""
    return hashlib.sha1(repr((path, *settings)).encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the files.

    Used where a result feeds several branches (levels of a report, both
    ends of a span lookup): the branches then read the written rows instead
    of each recomputing the joins above them, and a lost executor only
    recomputes from the last materialized step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder as a table and read it back.

    For lookup tables: Spark sees the size of their files and broadcasts them
    only if that is under its threshold.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
