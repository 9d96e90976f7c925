"""Table storage that commits writes by atomically renaming fully written directories.

Spark cannot overwrite a Parquet directory that the same query reads, and an interrupted write
leaves partial output behind. A table directory therefore has the following layout::

    staged/     one staging directory per write, populated by Spark
    versions/   one snapshot per full-table write; the latest is the current version
    pending/    commit markers for partition writes that are being swapped in
    finished/   the same markers once the partitions are live and registered in the catalog
    replaced/   the partitions superseded by each partition write

A full-table write commits in a single rename and leaves the previous version in place for active
readers. A partition write that fails before its marker exists has no effect; after that point, the
next writer completes the commit. Superseded data is never deleted. This requires a single writer
per table at a time and a file system with atomic directory renames.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from quotemill.errors import QuotemillError
from quotemill.sources.folders import StoragePath

WriteCallback = Callable[[StoragePath], Sequence[str] | None]
"""Writes to a staging directory. For partition writes, returns the relative paths to swap in."""


class TableFolder:
    """Manages the storage directory of a single table."""

    def __init__(self, root: StoragePath) -> None:
        self._root = root

    def live(self) -> StoragePath | None:
        """Return the directory of the current version, or None if there is none."""
        versions = (self._root / "versions").names()
        if not versions and (self._root / "data").exists():
            raise QuotemillError(
                f"{self._root} has the layout of release 0.1; load it anew"
            )
        return self._root / f"versions/{versions[-1]}" if versions else None

    def superseded(self) -> list[StoragePath]:
        """Return the directories of old versions, then of replaced partitions, each oldest first."""
        paths = [f"versions/{name}" for name in (self._root / "versions").names()[:-1]]
        paths += [f"replaced/{name}" for name in (self._root / "replaced").names()]
        return [self._root / path for path in paths]

    def add_version(self, write_fn: WriteCallback) -> None:
        """Commit the output of ``write_fn`` as a new version of the full table."""
        write_id, _ = self._stage(write_fn)
        next_version = int(max((self._root / "versions").names(), default=0)) + 1
        (self._root / f"staged/{write_id}").move_to(
            self._root / f"versions/{next_version:09}"
        )

    def swap_in(
        self,
        write_fn: WriteCallback,
        sync_catalog: Callable[[], None],
        label: str | None = None,
    ) -> None:
        """Add or replace the partitions written by ``write_fn``, then call ``sync_catalog``."""
        write_id, partition_dirs = self._stage(write_fn)
        staging_dir = self._root / f"staged/{write_id}"
        marker = _hash_marker_label(label or write_id)
        (staging_dir / "_marker").write_text(json.dumps([write_id, partition_dirs]))
        (staging_dir / "_marker").move_to(self._root / f"pending/{marker}")
        self._swap(marker, sync_catalog)
        staging_dir.remove()

    def has_finished(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return (self._root / f"finished/{_hash_marker_label(label)}").exists()

    def pending(self) -> list[str]:
        """Return the markers of writes that were interrupted mid-commit."""
        return (self._root / "pending").names()

    def finish_pending(self, sync_catalog: Callable[[], None]) -> None:
        """Complete any interrupted commits."""
        for marker in self.pending():
            self._swap(marker, sync_catalog)

    def _stage(self, write_fn: WriteCallback) -> tuple[str, Sequence[str] | None]:
        write_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = self._root / f"staged/{write_id}"
        try:
            return write_id, write_fn(staging_dir)
        except Exception:
            staging_dir.remove()
            raise

    def _swap(self, marker: str, sync_catalog: Callable[[], None]) -> None:
        marker_path = self._root / f"pending/{marker}"
        live_dir = self.live()
        write_id, partition_dirs = json.loads(marker_path.read_text())
        for partition_dir in partition_dirs:
            source = self._root / f"staged/{write_id}/{partition_dir}"
            target = live_dir / partition_dir
            if source.exists():
                if target.exists():
                    target.move_to(self._root / f"replaced/{write_id}/{partition_dir}")
                source.move_to(target)
        sync_catalog()
        marker_path.move_to(self._root / f"finished/{marker}")


def _hash_marker_label(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:32]
