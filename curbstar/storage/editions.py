"""Versioned directories with atomic publishing. The latest published version is the current one."""

import json
import re
from collections.abc import Iterator, Mapping

from curbstar.storage.locations import Location

_PUBLISHED_MARKER = "_PUBLISHED"


class VersionedFolders:
    """Version directories under ``root``, each named ``prefix`` followed by a version number."""

    def __init__(self, root: Location, prefix: str) -> None:
        self._root, self._prefix = root, prefix
        self._own: list[Location] = []

    def current(self) -> Location | None:
        return next(
            (
                folder
                for folder in self._newest_first()
                if (folder / _PUBLISHED_MARKER).exists()
            ),
            None,
        )

    def begin(self) -> Location:
        """Allocate the path for the next version without creating the directory."""
        latest = next(self._newest_first(), None)
        next_version = int(latest.name.removeprefix(self._prefix)) + 1 if latest else 1
        folder = self._root / f"{self._prefix}{next_version:09d}"
        self._own = [
            version_dir for version_dir in self._own if version_dir.name != folder.name
        ] + [folder]
        return folder

    def superseded(self) -> list[Location]:
        """List the versions older than the current one, newest first."""
        current = self.current()
        return [
            folder
            for folder in self._newest_first()
            if current and folder.name < current.name
        ]

    def discard_own(self, spare: int = 0) -> None:
        """Delete superseded versions created by this instance, retaining the newest ``spare`` of them."""
        current = self.current()
        superseded_dirs = [
            folder for folder in self._own if current and folder.name < current.name
        ]
        for folder in superseded_dirs[: max(len(superseded_dirs) - spare, 0)]:
            folder.file_system.delete(folder.hadoop_path, True)
            self._own.remove(folder)

    def _newest_first(self) -> Iterator[Location]:
        names = (
            name
            for name in self._root.list_names()
            if re.fullmatch(f"{self._prefix}[0-9]{{9}}", name)
        )
        return (self._root / name for name in sorted(names, reverse=True))


def publish(version_dir: Location, properties: Mapping[str, object]) -> None:
    """Make a fully written version current by writing a marker file that contains its properties."""
    (version_dir / _PUBLISHED_MARKER).write_whole(json.dumps(dict(properties)))


def read_version_properties(version_dir: Location) -> dict:
    """Read the properties that a version was published with."""
    marker = version_dir / _PUBLISHED_MARKER
    return json.loads((marker.exists() and marker.read_text()) or "{}")
