"""File-system helpers for sinks, through the Hadoop FileSystem API.

They work on any file system Spark can write to (local, HDFS, object stores)
and list, create and rename; the only deletion is of a folder that the caller
has made in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly or indirectly under ``folder`` whose names end with ``suffix``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if name.endswith(suffix):
            found.append(name)
    return found


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, atomically replacing an earlier ``target``."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    fc.mkdir(dst.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    fc.rename(src, dst, rename_options)
