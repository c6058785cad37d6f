"""Plain file output at a stable path, for tools that do not support versioned tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from loanloom.files import Location


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then move that folder to ``path``.

    Readers see all the old files, all the new files or, briefly, no folder; never a mix. This requires
    a file system with atomic directory renames. The old files are moved to a sibling ``_superseded``
    folder, and their owner is responsible for expiring them.
    """
    parent, _, name = path.rpartition("/")
    staging_path, backup_path = (
        f"{parent}/{subdir}/{name}-{uuid.uuid4().hex}"
        for subdir in ("_drafts", "_superseded")
    )
    write(staging_path)
    if Location(spark, path).exists():
        Location(spark, path).move_to(backup_path)
    Location(spark, staging_path).move_to(path)
