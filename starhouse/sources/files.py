"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark supports."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def get_scheme_and_authority(location: str) -> tuple[str, str]:
    """Return the scheme and authority of an absolute URI."""
    return urlsplit(location)[:2]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
    file_system, path = _resolve(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory. Only use this on directories the caller created in the current run."""
    file_system, path = _resolve(spark, folder)
    file_system.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create(spark, location, text.encode())


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if the target exists."""
    temp_location = f"{location.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_location, location)
