"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Metadata files written alongside data, and common suffixes of in-progress uploads.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(?:spark_|common_)?metadata|\.DS_Store|.*\.(?:crc|tmp|part|_COPYING_)"
)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    file_system, path = _get_fs_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob ``pattern`` without fetching their names."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def require_no_hidden_data(spark: SparkSession, location: str) -> None:
    """Raise ``ValueError`` if the input has data files or directories Spark would silently skip.

    Spark's readers skip every name that starts with ``_`` or ``.``, not just marker files.
    """
    file_system, path = _get_fs_and_path(spark, location)
    entries = [entry for entry in file_system.globStatus(path) or () if entry.isFile()]
    prefix = location.rstrip("/")
    while count_matches(spark, f"{prefix}/*"):
        entries += file_system.globStatus(
            spark._jvm.org.apache.hadoop.fs.Path(f"{prefix}/[_.]*")
        )
        prefix += "/*"
    hidden = sorted(
        uri
        for uri in (entry.getPath().toString() for entry in entries)
        if (name := uri.rpartition("/")[2])[0] in "_."
        and not _METADATA_FILE_PATTERN.fullmatch(name)
    )
    if hidden:
        raise ValueError(
            f"Spark can't read names that start with _ or .; rename or move {hidden}"
        )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Creation is atomic, even on object stores."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI with a trailing slash."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/") + "/"


def require_no_overlap(spark: SparkSession, output_dir: str, *input_paths: str) -> None:
    """Raise ``ValueError`` if ``output_dir`` equals, contains or is inside a read-only input."""
    output_uri = qualify_path(spark, output_dir)
    for location in input_paths:
        input_uri = qualify_path(spark, location)
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise ValueError(
                f"The output folder {output_dir} overlaps the input {location}"
            )
