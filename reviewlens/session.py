"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reviewlens") -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time zone (all feed timestamps are UTC), adaptive query
    execution with skew-join splitting, Arrow for the few Python stages, and
    no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("REVIEWLENS_DRIVER_MEMORY", "8g"))
        .config("spark.speculation", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share.  Only when the session has none (local runs and tests) is
    a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or _conf_or_none(spark)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        # Spark appends a per-application folder; its parent is the root.
        return current.rstrip("/").rsplit("/", 1)[0].replace("file:", "", 1)
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="reviewlens-ckpt-")
    sc.setCheckpointDir(local)
    return local


def _conf_or_none(spark: SparkSession) -> str | None:
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, *by: str) -> DataFrame:
    """The rows of df, computed once and read back from a table in the shared folder.

    A folder of its own holds the rows of each value of the columns ``by``.

    Later steps read the table instead of computing df again, also after an
    executor is lost.  Shuffle files of the finished job are freed at once.
    """
    spark = df.sparkSession
    path, free = scratch_path(spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(free, None)
    spark.conf.set(free, "true")
    try:
        df.write.partitionBy(*by).parquet(path)
    finally:
        spark.conf.unset(free) if before is None else spark.conf.set(free, before)
    return spark.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder holds, on any storage Spark reads; none if it does not exist."""
    folder, fs = _folder(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists and holds anything."""
    return bool(list_names(spark, path))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the folder."""
    return "_SUCCESS" in list_names(spark, path)


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    file, fs = _folder(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that no one sees before it is whole; fails if there is one."""
    file, fs = _folder(spark, path)
    part = file.suffix(".part")
    stream = fs.create(part, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(file) or not fs.rename(part, file):
        raise FileExistsError(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that the caller itself has written in this run."""
    folder, fs = _folder(spark, path)
    fs.delete(folder, True)
