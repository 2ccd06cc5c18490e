"""Helpers for Hadoop-compatible file systems and the shared scratch folder."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(child.getPath().getName() for child in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return the decoded path and modification time in ms of the file at an encoded URI."""
    file_system, path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return path.toString(), file_system.getFileStatus(path).getModificationTime()


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this application created for intermediate results."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if path.getParent().getName() != _get_scratch_name(spark):
        raise ValueError(f"{folder} is not one of this application's scratch folders.")
    file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_inside(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, location)}/".startswith(
        qualify_path(spark, folder).rstrip("/") + "/"
    )


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder for intermediate results, accessible to all executors.

    The folder is under the session's ``spark.checkpoint.dir``. The checkpoint directory may be
    unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_get_scratch_name(spark)}"


def _get_scratch_name(spark: SparkSession) -> str:
    return f"feedmill-{spark.sparkContext.applicationId}"


def make_unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"
