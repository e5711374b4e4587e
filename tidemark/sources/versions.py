"""Versioned storage in which the latest numbered version supersedes older ones for all readers.

Versions are never overwritten, so a running job never sees a partially written model or table, and any
version can be reloaded for a rollback.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tidemark.sources import files


def latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version number, or 0 if no version has been saved."""
    return max(_list_version_numbers(spark, folder), default=0)


def list_version_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of all versions, oldest first."""
    return [
        _version_path(folder, version)
        for version in _list_version_numbers(spark, folder)
    ]


def save(spark: SparkSession, folder: str, write_fn: Callable[[str], None]) -> int:
    """Call ``write_fn`` on a hidden staging folder, commit it as the next version and return the version number."""
    with files.draft(spark, folder) as staging_path:
        write_fn(staging_path)
        version = latest_version(spark, folder) + 1
        files.move(spark, staging_path, _version_path(folder, version))
    return version


def resolve_version(
    spark: SparkSession, folder: str, version: int | None = None
) -> tuple[int, str]:
    """Return the number and path of a version. Defaults to the latest version."""
    version = version or latest_version(spark, folder)
    if not files.exists(spark, _version_path(folder, version)):
        raise FileNotFoundError(
            f"{folder} holds no saved version" + (f" {version}" if version else "")
        )
    return version, _version_path(folder, version)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name) for name in files.names(spark, folder) if name.isdigit())


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/{version:06d}"
