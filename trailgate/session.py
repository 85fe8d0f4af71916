"""Session-level helpers: the shared work folder, file-system checks and atomic pointer files.

Jobs that must write (the next state, quarantine tables, stream progress) do so under the shared
folder the cluster names in ``spark.checkpoint.dir``. It is read from the session; a local session
without one gets a fresh temporary folder, which is only acceptable off-cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting a local one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="trailgate-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/trailgate/{purpose}/{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as table ``name`` in a fresh folder and return the table as written."""
    spark = frame.sparkSession
    path = f"{work_dir(spark, 'tables')}/{name}.parquet"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on its file system."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, jpath, _ = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all; never replace one.

    The text goes to a unique staging name in the same folder and is then renamed into place.
    Raises FileExistsError when ``path`` already exists, so two writers cannot both claim it.
    """
    fs, jpath, jvm = _fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    parent = jpath.getParent()
    staging = jvm.org.apache.hadoop.fs.Path(parent, f".{jpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staging, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath) or not fs.rename(staging, jpath):
        raise FileExistsError(path)
