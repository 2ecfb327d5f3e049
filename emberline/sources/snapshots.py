"""Atomic replacement of stored results: an interrupted write leaves either the old state or the new one."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from emberline.support import files


@dataclass(frozen=True)
class Snapshots:
    """A folder of versioned snapshots.

    A writer stages its files in a new subfolder and then publishes a small commit record that points to them.
    Readers use the latest commit, so they never see a partial write. Superseded files are kept for
    active readers; cleanup is left to the storage system's retention policy.
    """

    spark: SparkSession
    path: str

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/commits")
        return sorted(
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def head(self) -> tuple[int, dict | None]:
        """Return the highest version number in use and the latest complete commit record, if any."""
        versions = self._versions()
        for version in reversed(versions):
            try:
                return versions[-1], files.read_json(
                    self.spark, self._record_path(version)
                )
            except json.JSONDecodeError:
                # Storage that implements rename as a copy can leave a truncated record if interrupted.
                continue
        return max(versions, default=0), None

    def latest(self) -> dict | None:
        """Return the latest complete commit record, if any."""
        return self.head()[1]

    def new_name(self) -> str:
        """Return a unique path for new files, relative to the store root so that the store can be moved."""
        return f"data/{uuid.uuid4().hex}"

    def publish(self, commit: dict, after: int | None = None) -> None:
        """Publish `commit` as the latest. With `after`, fail if another writer has committed since that version."""
        base_version = max(self._versions(), default=0) if after is None else after
        files.create_json(self.spark, self._record_path(base_version + 1), commit)
