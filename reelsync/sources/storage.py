"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so it is independent of the working directory and default FS."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_numbered_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names in ``parent`` of the form ``<number>`` or ``<number>-<label>``."""
    fs, hadoop_path = get_fs_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.partition("-")[0].isdigit())


def next_numbered_folder(spark: SparkSession, parent: str) -> str:
    """Return the path in ``parent`` with the next sequence number."""
    names = list_numbered_folders(spark, parent)
    last_number = int(names[-1].partition("-")[0]) if names else 0
    return f"{parent}/{last_number + 1:010d}"


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")
