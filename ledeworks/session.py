"""Session helpers: the shared work folder and file-system access.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage such as HDFS or an
object store), never on an executor's local disk.  Only a local-mode session
without that setting gets a fresh temporary folder.

File-system calls go through Hadoop's ``FileSystem`` API of the running JVM,
so they work on whatever storage the paths name.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up if missing in local
    mode."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="ledeworks-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a folder this job wrote to a path that does not exist."""
    fs, p, jvm = _fs(spark, src)
    parent = jvm.org.apache.hadoop.fs.Path(dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def move_file(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p, jvm = _fs(spark, src)
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file (a marker or manifest), failing if it
    exists."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside a folder."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())


def run_id() -> str:
    return uuid.uuid4().hex[:12]
