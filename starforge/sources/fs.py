"""Small filesystem helpers over the Hadoop FileSystem API, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, so that two spellings of one place compare equal."""
    fs, jpath = _resolve(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _resolve(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many small files in a few tasks for each core.

    Spark's own limit of 10,000 gives nearly every file or folder a task of its own, which costs more
    than the listing.  A lower limit that the session already has is kept.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(setting)) > few:
        spark.conf.set(setting, few)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (schema documents, markers), replacing any previous content."""
    fs, jpath = _resolve(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
