"""Versioned overwrites for directories that consumers read at a fixed path.

Spark's overwrite mode clears the target first, so a failed write loses data and a job cannot read the path it
overwrites. Instead, this module stages each new version in a versions directory next to the target, then swaps it
in with two renames once the write completes. The previous version is archived in the versions directory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from starhouse.sources import files
from starhouse.sources.scratch import unique_name

# Directory names start with their UTC creation timestamp.
FOLDER_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"
VERSIONS_DIR = "_editions"
VERSION_MARKER = "_EDITION"


def get_versions_dir(place: str) -> str:
    """Return the directory for staged and archived versions of ``place``.

    The leading underscore in ``VERSIONS_DIR`` hides it from readers of the parent directory.
    """
    parent, name = place.rstrip("/").rsplit("/", 1)
    return f"{parent}/{VERSIONS_DIR}/{name}"


def list_versions_dirs(spark: SparkSession, parent: str) -> list[str]:
    return [
        f"{parent}/{VERSIONS_DIR}/{name}"
        for name in files.list_names(spark, f"{parent}/{VERSIONS_DIR}")
    ]


def new_timestamped_path(parent: str) -> str:
    return f"{parent}/{unique_name(datetime.now(timezone.utc).strftime(FOLDER_TIMESTAMP_FORMAT))}"


def list_folders_older_than(
    spark: SparkSession, parent: str, min_age: timedelta
) -> list[str]:
    """List directories under ``parent`` that were named by ``new_timestamped_path`` at least ``min_age`` ago."""
    cutoff = (datetime.now(timezone.utc) - min_age).strftime(FOLDER_TIMESTAMP_FORMAT)
    names = files.list_names(spark, parent)
    return [
        f"{parent}/{name}"
        for name in names
        if name[0].isdigit() and name.split("_")[0] <= cutoff
    ]


def swap_folder(
    spark: SparkSession, staging_path: str, place: str, aside: str | None = None
) -> None:
    """Move ``staging_path`` to ``place``, archiving any existing content at ``aside``. Roll back if the move fails."""
    aside = aside or new_timestamped_path(get_versions_dir(place))
    target_existed = files.exists(spark, place)
    if target_existed:
        files.move(spark, place, aside)
    try:
        files.move(spark, staging_path, place)
    except BaseException:
        if target_existed:
            files.move(spark, aside, place)
        raise


@contextmanager
def new_edition(spark: SparkSession, place: str) -> Iterator[str]:
    """Yield a staging path that replaces ``place`` if the context exits without an error.

    An existing target must be empty or contain the version marker, so a mistyped path cannot replace unrelated data.
    """
    place = files.qualify_path(spark, place)
    existing_names = files.list_names(spark, place)
    if existing_names and VERSION_MARKER not in existing_names:
        raise FileExistsError(f"{place} holds something other than an earlier edition")
    staging_path = new_timestamped_path(get_versions_dir(place))
    yield staging_path
    files.create_text(spark, f"{staging_path}/{VERSION_MARKER}", "")
    swap_folder(spark, staging_path, place)
