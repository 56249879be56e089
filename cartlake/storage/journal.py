"""State stored as a folder of versioned JSON records, where the highest version is current."""

import json

from cartlake.storage.files import Folder

_MAX_CACHED_RECORDS = 10_000


class Journal:
    """An append-only log, so a crash at any point leaves the previous record intact."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._version: int | None = None
        self._recent: dict[int, dict] = {}

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:09d}.json"

    def version(self) -> int:
        """Return the current version, or 0 if the journal is empty."""
        version = self._version
        if version is None:
            stems = (name.removesuffix(".json") for name in self._folder.names())
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while self._folder.exists(self._file(version + 1)):
            version += 1
        self._version = version
        return version

    def read(self, version: int) -> dict | None:
        """Return the record for `version`, or None for version 0."""
        record = self._recent.get(version)
        if record is None and version:
            record = self._folder.read_json(self._file(version))
            self._remember(version, record)
        return record

    def latest(self) -> dict | None:
        return self.read(self.version())

    def add(self, record: dict, after: int | None = None) -> None:
        """Commit a record as version `after + 1`. `after` defaults to the current version.

        Raises `FileExistsError` if a concurrent run has already committed that version.
        """
        version = 1 + (self.version() if after is None else after)
        self._folder.create_json(self._file(version), record)
        self._remember(version, json.loads(json.dumps(record, default=str)))

    def _remember(self, version: int, record: dict) -> None:
        """Cache a record. Committed records are immutable, so entries never go stale."""
        if len(self._recent) >= _MAX_CACHED_RECORDS:
            self._recent = {}
        self._recent[version] = record
