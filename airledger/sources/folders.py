"""Small-file I/O and directory listings on Hadoop-compatible file systems, such as HDFS or S3."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one "{path,path}" string to avoid a Py4J round trip per entry.
    entries = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = f"{paths[0].getParent().toString()}/" if len(paths) else "/"
    return sorted(name[:-1] for name in listing.split(parent)[1:])


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = resolve(spark, path)
    try:
        stream = file_system.open(hadoop_path)
        try:
            return _get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise OSError(f"cannot read {path}") from error


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place. The write is not atomic, so readers may see partial content."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_file_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file unless the path exists, and return whether it was created."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = resolve(spark, path)
    _, temp_hadoop_path = resolve(spark, temp_path)
    return not file_system.exists(hadoop_path) and file_system.rename(
        temp_hadoop_path, hadoop_path
    )


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
