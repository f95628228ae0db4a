"""A write-ahead journal that lets the next job recover from an interrupted write.

Spark commits one partition directory at a time, so an interrupted job can leave some partitions updated, some
stale and one missing. A rerun usually repairs this, unless its input came from the lost partition or it would
now start from a later date. Such writes record their intent before modifying the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from hooplake.sources.folders import Folder

_INTENT_FILE = "intent.json"
_SETTLED_MARKER = "settled"


class JournalEntry:
    """A directory holding one write's intent and any rows staged before the table is modified."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @property
    def rows_path(self) -> str:
        """The staging path for this write's rows."""
        return f"{self._folder.path}/rows"

    def declare(self, intent: Any) -> None:
        """Record the write's intent as JSON. An interruption after this point leaves the entry unfinished."""
        self._folder.write_text(_INTENT_FILE, json.dumps(intent))

    def intent(self) -> Any:
        """Return the recorded intent."""
        return json.loads(self._folder.read_text(_INTENT_FILE))

    def settle(self) -> None:
        """Mark another run's entry as resolved. Its files are left for the storage owner to expire."""
        self._folder.write_text(_SETTLED_MARKER, "")


class Journal:
    """The journal for one type of write to one table."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @contextmanager
    def entry(self) -> Iterator[JournalEntry]:
        """Yield a new entry that is deleted on success and retained on failure."""
        entry_dir = self._folder.child(uuid.uuid4().hex)
        yield JournalEntry(entry_dir)
        # Delete the intent first, so a partially deleted entry is never mistaken for an unfinished one.
        entry_dir.system.delete(entry_dir.child(_INTENT_FILE).hadoop_path, False)
        entry_dir.system.delete(entry_dir.hadoop_path, True)

    def unfinished(self) -> list[JournalEntry]:
        """Return the entries of interrupted runs that have a recorded intent and are not yet resolved."""
        entry_dirs = (
            folder
            for folder in self._folder.children()
            if folder.child(_INTENT_FILE).exists()
        )
        return [
            JournalEntry(folder)
            for folder in entry_dirs
            if not folder.child(_SETTLED_MARKER).exists()
        ]
