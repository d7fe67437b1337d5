"""The commit log: small numbered JSON files that list the Parquet folders in each table version."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from terrace.tables import layout
from terrace.tables.definition import Definition
from terrace.tables.folders import Folder

# Load progress by feed name: a batch ID, a high-water mark or an upstream version.
Progress = Mapping[str, int]

# Metadata stored with a commit, such as a run's expectation counts. Must be JSON-serializable.
CommitMetadata = Mapping[str, object]


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table first. This write was not committed."""


class FolderStats(NamedTuple):
    """A folder's file count and size in bytes, and the table's column count at write time."""

    files: int
    bytes: int
    columns: int


@dataclass(frozen=True)
class Version:
    """A table snapshot. If ``definition`` is None, the table does not exist at this version.

    ``folders`` lists the active folders, each from one write to one partition. ``drops`` counts how
    often the table was dropped. ``is_sink`` means a streaming file sink stores the data instead, and
    ``view`` is the name of the table's catalog view.
    """

    number: int = 0
    operation: str = ""
    committed_at: str = ""
    definition: Definition | None = None
    folders: Mapping[str, FolderStats] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)
    drops: int = 0
    is_sink: bool = False
    view: str | None = None

    def without(self, folders: Collection[str]) -> Version:
        excluded = set(folders)
        return replace(
            self,
            folders={
                name: stats
                for name, stats in self.folders.items()
                if name not in excluded
            },
        )

    def written_after(self, version_number: int) -> Version:
        """Return a copy containing only the folders written after ``version_number``."""
        return self.without(
            [name for name in self.folders if layout.version_of(name) <= version_number]
        )


class VersionFolder:
    """Reads and writes the version files of one table."""

    def __init__(self, folder: Folder):
        self.path = folder.path
        self._folder = folder
        self._newest_seen = Version()

    def latest(self) -> Version:
        """Return the latest version, using exponential search to avoid listing all version files."""
        version_number, step = self._newest_seen.number, 1
        while step:
            if self._folder.has(_file_name(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        self._newest_seen = self.load(version_number)
        return self._newest_seen

    def load(self, version_number: int) -> Version:
        if version_number == self._newest_seen.number:
            return self._newest_seen
        payload = json.loads(self._folder.read_text(_file_name(version_number)))
        definition = payload.pop("definition")
        folders = {
            name: FolderStats(*stats) for name, stats in payload.pop("folders").items()
        }
        return Version(
            **payload,
            definition=Definition.from_dict(definition) if definition else None,
            folders=folders,
        )

    def add(self, version: Version) -> None:
        payload = {
            **vars(version),
            "definition": version.definition.to_dict() if version.definition else None,
        }
        try:
            self._folder.publish_text(_file_name(version.number), json.dumps(payload))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer published {error} first; run the write again"
            ) from error
        self._newest_seen = version


def _file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
