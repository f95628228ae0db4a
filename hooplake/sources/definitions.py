"""Persist a warehouse's table and view definitions alongside its data.

Spark's default in-memory catalog is lost when the process exits. These metadata files let later sessions
re-register the same tables and views without an external metastore.
"""

import json
from typing import Any

from hooplake.sources.folders import Folder


class DefinitionStore:
    """Versioned definition storage, with one directory per name and one numbered JSON file per version."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def put(self, name: str, definition: dict[str, Any]) -> None:
        """Save `definition` as the latest version for `name`, unless it is unchanged."""
        folder = self._folder.child(name)
        text = json.dumps(definition)
        version = self._version(folder)
        if not version or folder.read_text(f"{version}.json") != text:
            folder.write_text(f"{version + 1}.json", text)

    def current(self) -> list[dict[str, Any]]:
        """Return the latest definition for each name."""
        versions = (
            (folder, self._version(folder)) for folder in self._folder.children()
        )
        return [
            json.loads(folder.read_text(f"{version}.json"))
            for folder, version in versions
            if version
        ]

    @staticmethod
    def _version(folder: Folder) -> int:
        names = (child.name for child in folder.children())
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
