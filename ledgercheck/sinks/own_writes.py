"""Track the result folders written by this application, the only ones it may delete.

Folders are registered on commit and never discovered by listing a location, so cleanup cannot
delete files at a mistyped location or files from an in-progress write.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from threading import Lock
from typing import NamedTuple

from ledgercheck.files import UniqueFolder


class WriteRecord(NamedTuple):
    """A written folder and the relative paths that the manifest uses for it or its partitions."""

    folder: UniqueFolder
    parts: set[str]


_WRITES_BY_LOCATION: defaultdict[str, dict[str, WriteRecord]] = defaultdict(dict)
_CLEANUP_LOCK = Lock()


def track_writes(location: str, committed_writes: Iterable[WriteRecord]) -> None:
    _WRITES_BY_LOCATION[location].update(
        {write.folder.name: write for write in committed_writes}
    )


def delete_unreferenced(
    location: str, get_referenced_parts: Callable[[], set[str]]
) -> None:
    """Delete a location's tracked parts that are not returned by ``get_referenced_parts``."""
    with _CLEANUP_LOCK:
        # Snapshot the writes first, or one committed in between would appear unreferenced.
        writes = _WRITES_BY_LOCATION[location].copy()
        referenced_parts = get_referenced_parts()
        for name, (folder, parts) in writes.items():
            if parts.isdisjoint(referenced_parts):
                folder.remove()
                del _WRITES_BY_LOCATION[location][name]
                continue
            for part in parts - referenced_parts:
                folder.remove_part(part.rpartition("/")[2])
                parts.remove(part)
