"""Directory operations on the cluster file system (HDFS, S3A, local).

These go through the Hadoop FileSystem of the session, so the same code
works on any store Spark can write to. Only metadata moves through here;
rows are always read and written by Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._IOUtils = jvm.org.apache.commons.io.IOUtils
        self._FileUtil = jvm.org.apache.hadoop.fs.FileUtil
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty if it is missing)."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def list_files(self, path: str) -> list[str]:
        """Names of the files under ``path``, at any depth (empty if missing)."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        names = []
        it = self._fs.listFiles(p, True)
        while it.hasNext():
            names.append(str(it.next().getPath().getName()))
        return sorted(names)

    def size_bytes(self, path: str) -> int:
        p = self._Path(path)
        if not self._fs.exists(p):
            return 0
        return int(self._fs.getContentSummary(p).getLength())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def copy(self, src: str, dst: str) -> None:
        """Copy a small file."""
        self._FileUtil.copy(self._fs, self._Path(src), self._fs, self._Path(dst), False, self._conf)

    def create_marker(self, path: str) -> bool:
        """Create an empty file and its folder; False if the file already exists (atomic on HDFS)."""
        try:
            return bool(self._fs.createNewFile(self._Path(path)))
        except Exception:
            if self.exists(path):  # another job was faster
                return False
            raise

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return str(self._IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def remove_own(self, path: str) -> None:
        """Remove a folder this run created itself (staging, lock files)."""
        self._fs.delete(self._Path(path), True)
