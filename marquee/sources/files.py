"""File-system operations on shared storage, through the session's Hadoop client.

Only metadata operations live here (exists, rename, listing, making
folders).  Data is always written by Spark jobs, which stage new data
beside the old and swap it in by renaming.  The one removal is of a
``_staging`` folder that the calling job wrote itself in the same run,
once what it held has been published.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*`` in it."""
    fs, p = _fs(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(p) or [])


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a written folder (skipping markers and hidden files)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file with the given content, replacing none."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder the caller created in this run and no longer reads."""
    if "/_staging/" not in path:
        raise ValueError(f"not a staging folder: {path}")
    fs, p = _fs(spark, path)
    fs.delete(p, True)
