"""Path utilities built on the Hadoop FileSystem API, for any file system Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def join(location: str, *parts: str) -> str:
    """Join path components onto ``location``."""
    return "/".join([str(location).rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location is a regular file."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def get_base_folder(spark: SparkSession, location: str) -> str:
    """Return the deepest folder containing everything matched by a folder, file or glob path."""
    qualified = qualify_path(spark, location)
    prefix = re.split(r"[*?\[{]", qualified)[0]
    return (
        qualified
        if prefix == qualified and not is_file(spark, qualified)
        else re.sub("[^/]*$", "", prefix)
    )


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def ensure_safe_to_overwrite(spark: SparkSession, location: str) -> str:
    """Return the location, or raise if it contains anything other than previous Spark output."""
    for name in list_names(spark, location):
        if not name.startswith(("part-", "_")):
            raise FileExistsError(
                f"{location} is not an earlier output: it holds {name}"
            )
    return location


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def remove_at_exit(spark: SparkSession, location: str) -> None:
    """Register a folder that this application just created for deletion on exit."""
    file_system, path = _resolve(spark, location)
    file_system.deleteOnExit(path)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or folder. Use only on paths the caller created in this run."""
    file_system, path = _resolve(spark, location)
    file_system.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file and its parent folders. Fails if the file exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()
