"""A small, versioned JSON manifest that tracks the contents of an output location."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from ledgercheck.files import ConcurrentWriteError, Folder


class Manifest:
    """A snapshot of the manifest's key-value entries as of this instance's last load or commit."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._version, self._published = self._latest(0)
        self._staged: dict[str, Any] | None = None

    @property
    def in_transaction(self) -> bool:
        return self._staged is not None

    def section(self, prefix: str) -> dict[str, Any]:
        """Return the entries whose keys start with ``prefix``, with the prefix stripped."""
        entries = _merge_entries(self._published, self._staged or {})
        return {
            key.removeprefix(prefix): entries[key]
            for key in entries
            if key.startswith(prefix)
        }

    def versions_since(self, cutoff: datetime) -> Iterator[dict[str, Any]]:
        """Yield the entries of each version that was current at any time since ``cutoff``."""
        for version in range(self._version, 0, -1):
            yield json.loads(self._folder.read_text(_manifest_path(version)))
            if self._folder.modified_at(_manifest_path(version)) <= cutoff:
                return

    def update(self, changes: Mapping[str, Any]) -> None:
        """Upsert entries. A value of None deletes the entry."""
        with self.transaction():
            self._staged.update(changes)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's updates as a single version, or roll them back if it raises."""
        outer_staged, self._staged = self._staged, dict(self._staged or {})
        try:
            yield
            if outer_staged is None:
                self._publish(self._staged)
            else:
                outer_staged.update(self._staged)
        finally:
            self._staged = outer_staged

    def _publish(self, changes: dict[str, Any]) -> None:
        """Commit the next version optimistically, retrying after non-conflicting commits."""
        version, entries = self._version, self._published
        while not self._folder.create_text(
            _manifest_path(version + 1), _merge_to_json(entries, changes)
        ):
            version, entries = self._latest(version + 1)
            for key, value in changes.items():
                if entries.get(key) not in (self._published.get(key), value):
                    raise ConcurrentWriteError(f"another run has changed {key}")
        self._version, self._published = version + 1, _merge_entries(entries, changes)

    def _latest(self, known_version: int) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its entries.

        Versions are contiguous, so an exponential search finds the latest without a full listing.
        """
        version, step = known_version, 1
        while step:
            if self._folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, (
            json.loads(self._folder.read_text(_manifest_path(version)))
            if version
            else {}
        )


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:010}.json"


def _merge_entries(entries: dict[str, Any], changes: dict[str, Any]) -> dict[str, Any]:
    return {
        key: value for key, value in (entries | changes).items() if value is not None
    }


def _merge_to_json(entries: dict[str, Any], changes: dict[str, Any]) -> str:
    return json.dumps(_merge_entries(entries, changes), sort_keys=True)
