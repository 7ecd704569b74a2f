"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on.  AQE coalesces small shuffles and splits skewed
# partitions (one channel can hold a large share of all chat).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON objects may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "chatlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, also in a session that was made elsewhere; without
    the setting every such object would count as malformed."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def shipped_by_value() -> Iterator[None]:
    """Send this package's functions and classes to Python workers by value, so
    executors need no installed copy of it (user backends from other modules
    must still be importable there).

    Holds for what is applied to a DataFrame inside the block, and for nothing after it.
    """
    import chatlens
    from pyspark import cloudpickle

    already = chatlens.__name__ in cloudpickle.list_registry_pickle_by_value()
    cloudpickle.register_pickle_by_value(chatlens)
    try:
        yield
    finally:
        if not already:
            cloudpickle.unregister_pickle_by_value(chatlens)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh private folder, which
    is then recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by all executors")
        root = tempfile.mkdtemp(prefix="chatlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``: the same storage layer Spark's
    readers and writers use, so markers work on HDFS, object stores and local
    disks alike.  Only small driver-side metadata goes through it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file (completion markers and manifests); an existing
    file is never replaced.

    The text is written under another name first, so that no reader ever sees a
    part of it.
    """
    if path_exists(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    attempt = f"{folder}/_{uuid.uuid4().hex}.{name}"
    fs, hpath = _file_system(spark, attempt)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    move(spark, attempt, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder that this run made; ``target`` must not exist."""
    fs, hpath = _file_system(spark, target)
    fs.mkdirs(hpath.getParent())
    if fs.exists(hpath) or not fs.rename(_file_system(spark, source)[1], hpath):
        raise FileExistsError(f"cannot move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this library wrote, or what is left of it after an earlier
    move to ``target`` was interrupted; files that are there already stay."""
    if not path_exists(spark, target):
        return move(spark, source, target)
    for name in list_dir(spark, source):
        if path_is_dir(spark, f"{source}/{name}"):
            move_files(spark, f"{source}/{name}", f"{target}/{name}")
        elif not path_exists(spark, f"{target}/{name}"):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _file_system(spark, path)
    jvm = spark.sparkContext._jvm
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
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
