"""Versioned outputs that are replaced atomically, without modifying files from earlier runs.

Each run writes a new directory under the output path, then commits it with a marker in
``_committed``. Readers see only committed directories, so a failed run leaves the output unchanged
and multiple results in one directory are published together. Overwriting in place guarantees
neither.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyframe.filesystem import list_directory, write_note

COMMIT_MARKER = "_committed"
REVISION_NAME_PATTERN = re.compile("[0-9]{10}-[0-9]{10}-[0-9a-f]{12}")


@dataclass(frozen=True)
class RevisionLog:
    """A commit log of the ``<revision>-<since>-<attempt>`` directories under a path.

    A revision supersedes all others numbered from ``since`` up to its own number.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def writing(self, revision: int, since: int) -> Iterator[str]:
        """Yield a new revision path and commit it if the block exits without an error."""
        name = f"{revision:010d}-{since:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        write_note(self.spark, f"{self.path}/{COMMIT_MARKER}/{name}")

    def replacing(self) -> AbstractContextManager[str]:
        """Like :meth:`writing`, but the new revision supersedes all earlier ones."""
        return self.writing(self.next_number(), since=0)

    def next_number(self) -> int:
        """Return the revision number that follows the latest committed one."""
        return max(self.live(), default=-1) + 1

    def current(self) -> str:
        """Return the directory of the latest committed revision."""
        live_dirs = self.live()
        if not live_dirs:
            raise FileNotFoundError(f"nothing has been committed in {self.path}")
        return live_dirs[max(live_dirs)]

    def live(self) -> dict[int, str]:
        """Return the directories of committed, non-superseded revisions, keyed by number."""
        live_dirs, superseded_from = {}, None
        for name in reversed(
            list_directory(self.spark, f"{self.path}/{COMMIT_MARKER}")
        ):
            revision, since = map(int, name.split("-")[:2])
            if superseded_from is None or revision < superseded_from:
                live_dirs[revision], superseded_from = f"{self.path}/{name}", since
        return live_dirs

    def superseded(self) -> list[str]:
        """List the commit markers, then the directories, of superseded or abandoned revisions.

        The storage owner can delete these paths, and should do so for long-running streams.
        """
        live_dirs = self.live()
        latest = max(live_dirs, default=-1)
        live_names = {path.rpartition("/")[2] for path in live_dirs.values()}
        return [
            f"{parent_dir}/{name}"
            for parent_dir in (f"{self.path}/{COMMIT_MARKER}", self.path)
            for name in list_directory(self.spark, parent_dir)
            if REVISION_NAME_PATTERN.fullmatch(name)
            and int(name[:10]) <= latest
            and name not in live_names
        ]
