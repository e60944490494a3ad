"""Small Hadoop-filesystem helpers, so paths may be local, HDFS or object stores.

They touch only metadata (existence, listing, sizes); data always moves
through Spark readers and writers.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (``/a/b`` becomes ``file:/a/b`` locally)."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def listing(spark: SparkSession, paths: list[str]) -> list[str]:
    """Name, size and modification time of every file under ``paths``."""
    parts = []
    for path in paths:
        fs, hpath = _path(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(parts)


def matches(spark: SparkSession, glob: str) -> bool:
    """Whether anything exists under a path with wildcards."""
    fs, hpath = _path(spark, glob)
    return bool(fs.globStatus(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def signature(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths``.

    Used to tell whether a derived table is still current for its inputs.
    """
    return hashlib.sha1("\n".join(listing(spark, paths)).encode()).hexdigest()[:16]


def is_within(spark: SparkSession, inner: str, outer: str) -> bool:
    """True when ``inner`` is ``outer`` or lies below it."""
    a = qualify(spark, inner).rstrip("/") + "/"
    b = qualify(spark, outer).rstrip("/") + "/"
    return a.startswith(b)


def join(base: str, *parts: str) -> str:
    """Join path parts with '/', tolerating a trailing '/' on ``base``."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def resolve(base: str, path: str) -> str:
    """``path`` itself when absolute or a URI, else ``path`` under ``base``."""
    if path.startswith("/") or "://" in path or path.startswith("file:"):
        return path
    return join(base, path)


def workspace(spark: SparkSession) -> str:
    """Shared folder for derived tables: the session's checkpoint folder.

    Falls back to the warehouse folder when no checkpoint folder is set.
    Both are cluster-wide settings, so every executor sees the same place.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.sql.warehouse.dir")


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run.

    Only for scratch folders the caller made itself (staging tables); never
    call it on a path that came from an argument, a setting or the data.
    """
    fs, hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, and its folder, unless it is there."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, True).close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a reliable checkpoint folder when it has none.

    A folder set by the cluster is kept; otherwise one is made under the
    shared workspace (the warehouse folder), never on a machine-local path.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(join(workspace(spark), "varlake-checkpoints"))
