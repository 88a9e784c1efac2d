"""Path utilities for the cluster's configured file system: local, HDFS or an object store."""

import posixpath
import uuid
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError`, with `description` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new output folder")


def build_run_path(parent_dir: str) -> str:
    """Return a timestamped subdirectory path, so that each run gets its own directory."""
    return f"{parent_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single string, `{dir/a,dir/b}`, to avoid several Py4J calls per path.
    child_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(child_paths):
        return []
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(child_paths)
    return sorted(
        f",{serialized_paths[1:-1]}".split(
            f",{child_paths[0].getParent().toString().rstrip('/')}/"
        )[1:]
    )


def get_partition_path(
    spark: SparkSession, path: str, partition_col: str, value: object
) -> str:
    """Return the partition directory that Spark uses for the given partition column value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return f"{path}/{catalog_utils.getPartitionPathString(partition_col, str(value))}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within the same file system. The destination must not exist."""
    file_system, source_path = resolve_path(spark, source)
    if file_system.getUri().getScheme() == "file":
        # Use the raw local file system, because the checksum layer fails on names containing a colon.
        file_system = file_system.getLocal(file_system.getConf()).getRaw()
    destination_path = resolve_path(spark, destination)[1]
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"Could not move {source} to {destination}")


def get_sibling_path(path: str, name: str) -> str:
    """Return the path of `name` in the parent directory of `path`."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), name)


def set_aside(spark: SparkSession, path: str) -> None:
    """Archive `path` under a sibling `_replaced` directory, which readers ignore, to free it for new output."""
    archive_dir = build_run_path(get_sibling_path(path, "_replaced"))
    make_folder(spark, archive_dir)
    move(spark, path, f"{archive_dir}/{posixpath.basename(path.rstrip('/'))}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by staging and renaming it. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(staging_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has published {path}")
