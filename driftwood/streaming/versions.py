"""Tables that a long-running stream rewrites as a whole, without piling up files.

A table has a few slots and keeps its last few versions in them. A new version overwrites
the oldest slot, so the files stay bounded however often the table is written. Readers
take the newest version that is complete, which a write becomes in one step, with the
marker file that Spark adds last; until then they see the version before. A version is
numbered by the caller, in a stream by the micro-batch that makes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import list_children, path_exists

SLOTS = 4
_VERSION = "_version"


class VersionedTable:
    """The table under ``root``; a reader may go on with its version for ``slots`` - 1 more writes."""

    def __init__(self, spark: SparkSession, root: str, slots: int = SLOTS):
        self.spark, self.root, self.slots = spark, root, slots

    def _slot(self, k: int) -> str:
        return os.path.join(self.root, f"slot={k}")

    def versions(self) -> dict[int, int]:
        """The slot of each complete version."""
        found = {}
        for k in range(self.slots):
            if path_exists(self.spark, os.path.join(self._slot(k), "_SUCCESS")):
                names = [name for name, is_dir in list_children(self.spark, self._slot(k)) if is_dir]
                found |= {int(n.split("=")[1]): k for n in names if n.startswith(f"{_VERSION}=")}
        return found

    def write(self, df: DataFrame, version: int) -> None:
        """Make ``df`` the table's content; without rows, the version before stays.

        Writing a version again replaces it. ``df`` may be made from older versions.
        """
        held = self.versions()
        free = [k for k in range(self.slots) if k not in held.values()]
        slot = held[version] if version in held else free[0] if free else held[min(held)]
        df.withColumn(_VERSION, F.lit(version)).write.mode("overwrite").partitionBy(_VERSION).parquet(self._slot(slot))

    def newest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one below ``before``."""
        return max((v for v in self.versions() if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of that version; None if there is none."""
        version = self.newest(before)
        if version is None:
            return None
        return self.spark.read.parquet(os.path.join(self._slot(self.versions()[version]), f"{_VERSION}={version}"))
