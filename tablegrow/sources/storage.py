"""Scratch space on the cluster's shared checkpoint folder, and file-system helpers.

Jobs that must see exactly the same rows twice (counting, then numbering) or
that append to the table they read write an intermediate table once and read it
back.  That cuts the lineage: a lost executor re-reads those files instead of
recomputing a sort whose sampling could come out differently.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it to a folder that every executor shares"
        )
    return root.rstrip("/")


# Folders this process wrote under the scratch root, per Spark application.
_WRITTEN: dict[str, list[str]] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the scratch root."""
    return f"{scratch_root(spark)}/tablegrow-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame reading those files."""
    spark = df.sparkSession
    target = path or scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(target)
    if path is None:
        _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(target)
    return spark.read.parquet(target)


def release_scratch(spark: SparkSession) -> int:
    """Delete the intermediate tables this process wrote for the session; returns how many.

    Results of jobs that were not appended anywhere read these files, so call
    this only after they have been consumed.  Nothing else is touched: only
    folders recorded by :func:`materialize` in this run are removed.
    """
    written = _WRITTEN.pop(spark.sparkContext.applicationId, [])
    for path in written:
        fs = FileSystem(spark, path)
        fs.delete(path)
    return len(written)


class FileSystem:
    """Thin access to the Hadoop file system that holds a path (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def delete(self, path: str) -> bool:
        return bool(self._fs.delete(self._p(path), True))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def _local(self, path: str) -> str | None:
        """The plain local path when ``path`` is on the local file system, else None."""
        if str(self._fs.getScheme()) != "file":
            return None
        return str(self._fs.pathToFile(self._p(path)).getPath()) if hasattr(self._fs, "pathToFile") else (
            str(self._p(path).toUri().getPath())
        )

    def create_new(self, path: str, text: str) -> bool:
        """Create a file with ``text`` unless it exists; False when it already did.

        The text is written to a hidden file first and then published under its
        name in one step that fails if the name is taken: a hard link on the local
        file system, a rename elsewhere (atomic on HDFS).  So no reader sees a
        part of it.
        """
        folder, _, name = path.rpartition("/")
        hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
        local = self._local(path)
        if local is not None:
            draft = self._local(hidden)
            with open(draft, "x", encoding="utf-8") as out:
                out.write(text)
            try:
                os.link(draft, local)
            except FileExistsError:
                return False
            finally:
                os.unlink(draft)
            return True
        if self.exists(path):
            return False
        out = self._fs.create(self._p(hidden), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        try:
            published = self.rename(hidden, path)
        except Exception:
            if not self.exists(path):
                raise
            published = False
        if not published:
            self.delete(hidden)
        return published

    def records(self, path: str) -> list[str]:
        """Names in a folder without hidden files, which may still be in the making."""
        return [name for name in self.list(path) if not name.startswith(".")]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
