"""Session construction and the shared working folder.

Jobs that write tables (prepared posts, models, streaming state) put them under one
working folder.  On a cluster this must be shared storage, so it is taken from the
session: ``stormlens.work.dir`` if set, else ``spark.checkpoint.dir``.  Only a local
session without either setting falls back to a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

# Version of the layout and contents of everything jobs write under the working folder
# (prepared tables, commit logs, models, stream checkpoints).  It is part of the path,
# so output or streaming state written by an older version is never resumed by a newer
# one; bump it whenever a written table or a stream's state changes shape or meaning.
WORK_LAYOUT_VERSION = "5"

_LOCAL_FALLBACK: dict[int, str] = {}
_LOCK = threading.Lock()


def build_session(master: str | None = None, app_name: str = "stormlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and streaming state written by jobs.

    Reads ``stormlens.work.dir``, then ``spark.checkpoint.dir``, and uses
    ``<folder>/stormlens/v<layout version>``.  A local-mode session with neither gets a
    fresh folder for the life of the process; a cluster session with neither is an
    error, since a machine-local folder would not be shared.
    """
    d = spark.conf.get("stormlens.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if d:
        d = d.rstrip("/")
        base = os.path.join(d, "stormlens", f"v{WORK_LAYOUT_VERSION}")
    else:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or stormlens.work.dir) to a shared folder")
        with _LOCK:
            key = id(spark.sparkContext)
            if key not in _LOCAL_FALLBACK:
                _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="stormlens-work-")
            base = os.path.join(_LOCAL_FALLBACK[key], f"v{WORK_LAYOUT_VERSION}")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "_checkpoints"))
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), *parts)


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for outputs derived from one input folder."""
    import hashlib

    norm = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    base = os.path.basename(norm) or "data"
    return f"{base}-{hashlib.md5(norm.encode()).hexdigest()[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a path exists on the file system Spark writes to (local or shared)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on Spark's file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) one small text file on Spark's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
