"""Versioned result tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and is not possible
when the same job reads the table. Instead, each write goes to a new folder and is committed by
creating an empty marker file of the same name. The name encodes the write's version and the
earliest version that it replaces::

    <path>/00000003-since-0-9f2c41d07be3/part-*.parquet
    <path>/_commits/000000/00000003-since-0-9f2c41d07be3

Any Parquet reader can read the folders listed by ``Table.parts``.
``Table.superseded`` lists the folders that a retention job may delete, and
``Table.reclaim`` deletes the subset written by this run. A table supports only one writer
at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.reporting import log
from reeltally.sources import folders

_COMMITS = "_commits"
# Markers are grouped into subfolders so finding the latest stays fast after years of micro-batches.
_VERSIONS_PER_GROUP = 100
# This non-Parquet file also makes an accidental read of all versions at once fail.
_NOTICE_FILE = "SEVERAL-VERSIONS.txt"
_NOTICE_TEXT = (
    "Some folders here are replaced versions. 'reeltally versions PATH' tells which.\n"
)

# Folders written by this run that have not been reclaimed yet.
_written: set[str] = set()


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. If ``schema`` is set, it reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = (
            name for group in self._newest_first() for name in self._newest_first(group)
        )
        return next((parse_version_range(name)[-1] for name in names), -1)

    def parts(self, since: int = 0) -> list[str]:
        """List the table's active Parquet folders, from version ``since`` onwards."""
        parts, earliest_covered = [], math.inf
        for group in self._newest_first():
            if earliest_covered > max(since, int(group) * _VERSIONS_PER_GROUP):
                for name in self._newest_first(group):
                    if since <= parse_version_range(name)[-1] < earliest_covered:
                        parts.append(folders.join(self.path, name))
                        earliest_covered = parse_version_range(name).start
        return parts[::-1]

    def superseded(self) -> list[str]:
        """List the folders of superseded versions, which new readers do not need."""
        names = [
            name for group in self._newest_first() for name in self._newest_first(group)
        ]
        existing = set(folders.list_names(self.spark, self.path)).intersection(names)
        return sorted(
            {folders.join(self.path, name) for name in existing}.difference(
                self.parts()
            )
        )

    def reclaim(self) -> list[str]:
        """Delete and return the superseded folders written by this run; they must not be in use."""
        reclaimable = sorted(_written.intersection(self.superseded()))
        for folder in reclaimable:
            folders.remove_owned_folder(self.spark, folder)
            _written.remove(folder)
        return reclaimable

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given ``parts``; later writes do not affect the result."""
        parts = self.parts() if parts is None else parts
        if self.schema is None:
            if not parts:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return self.spark.read.parquet(*parts)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        since: int = 0,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table, or only ``parts(since)``, with ``df`` and return the stored rows.

        ``df`` may be derived from the data that it replaces.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(f"{self.path} is already at version {latest}")
        name = f"{version:08d}-since-{since}-{uuid.uuid4().hex[:12]}"
        folder = folders.join(self.path, name)
        group = f"{version // _VERSIONS_PER_GROUP:06d}"
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        _written.add(folder)
        if since <= latest:
            folders.write_text_if_absent(
                self.spark, folders.join(self.path, _NOTICE_FILE), _NOTICE_TEXT
            )
        folders.create_marker(
            self.spark, folders.join(self.path, _COMMITS, group, name)
        )
        log.info("Stored %s", folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        version = self.version() + 1 if version is None else version
        self.replace(df, version, since=version)

    def _newest_first(self, *group: str) -> list[str]:
        """List the commit groups, or the markers in the given group, newest first."""
        return folders.list_names(
            self.spark, folders.join(self.path, _COMMITS, *group)
        )[::-1]


def parse_version_range(part: str) -> range:
    """Parse the range of versions that a write covers from its name or folder path."""
    version, _, since, _ = part.rpartition("/")[2].split("-")
    return range(int(since), int(version) + 1)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a path that contains either a ``Table`` or plain Parquet."""
    return spark.read.parquet(*(Table(spark, path).parts() or [path]))
