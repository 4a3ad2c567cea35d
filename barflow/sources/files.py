"""File utilities built on the Hadoop FileSystem API, so they work on any file system the cluster uses."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def copy(spark: SparkSession, path: str, target: str) -> str:
    """Stream a file to ``target`` and return the fully qualified target path."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_filesystem_and_path(spark, path), fs, target_path, False, fs.getConf()
    )
    return qualify_path(spark, target)


def rename(spark: SparkSession, path: str, target: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1])


def claim(spark: SparkSession, path: str, owner: str) -> bool:
    """Try to claim ``path`` and return whether ``owner`` was first. A successful claim is recorded as ``path/owner``.

    Relies on directory renames being atomic on HDFS and POSIX file systems and never replacing a non-empty directory.
    """
    fs, staging_path = _get_filesystem_and_path(spark, f"{path}-{owner}/{owner}")
    fs.mkdirs(staging_path)
    if not rename(spark, f"{path}-{owner}", path) and not exists(spark, path):
        raise OSError(f"Could not create {path}.")
    return exists(spark, f"{path}/{owner}")
