"""Appends and partition overwrites that commit exactly once, even if a run fails partway through.

Spark first writes new files to a staging directory. A numbered manifest of every partition's location then
commits the change; until it exists, the table is unchanged. New and overwritten partitions stay where they were
written, so the catalog can repoint them atomically and existing files never move. Only files appended to an
existing partition are moved, after the commit, and until then they are read from the staging directory.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from curbstar.storage.locations import Location

_CHANGE_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_MOVING, _DONE = "moving", "done"


class PartitionEntry(NamedTuple):
    """A partition's relative path (``None`` if dropped) and the last changes to set its location and alter its data."""

    folder: str | None
    placed: int = 0
    altered: int = 0


class Manifest(NamedTuple):
    """Table state after change ``number``. Partitions are named like ``year=2023/month=7``, or "" if unpartitioned.

    ``staged`` is the change's staging directory, ``extended`` lists the existing partitions it appends to, and
    ``vacated`` lists the directories it superseded.
    """

    number: int
    partitions: dict[str, PartitionEntry]
    staged: str = ""
    extended: Collection[str] = ()
    vacated: Collection[str] = ()


class ChangeLog:
    """The commit log for a data directory with ``depth`` partition levels."""

    def __init__(self, folder: Location, depth: int) -> None:
        self._folder, self._depth = folder, depth
        # Manifest file names encode the change number, the change ID and whether file moves are pending.
        self._notes = folder / "_notes"

    def ids(self) -> set[str]:
        """Return the IDs of all committed changes."""
        return {
            name.partition(".")[2].rpartition(".")[0]
            for name in self._notes.list_names()
        }

    def contains(self, change_id: str) -> bool:
        if not _CHANGE_ID_PATTERN.fullmatch(change_id):
            raise ValueError(
                f"{change_id!r} is not a plain name of letters, digits, '_', '.' and '-'"
            )
        return change_id in self.ids()

    def layout(self) -> Manifest:
        if manifest_file := self._last_note():
            return _read_manifest(manifest_file)
        return Manifest(
            0,
            {
                partition: PartitionEntry(partition)
                for partition in self._folder.list_paths(self._depth)
            },
        )

    def paths(self) -> list[Location]:
        """List the directories and files that contain the table's current data."""
        if not (manifest_file := self._last_note()):
            return [self._folder]
        manifest = _read_manifest(manifest_file)
        folders = [
            self._folder / entry.folder
            for entry in manifest.partitions.values()
            if entry.folder is not None
        ]
        return folders + (
            [source for source, _ in self._open_moves(manifest)]
            if manifest_file.name.endswith(_MOVING)
            else []
        )

    def apply(
        self,
        change_id: str,
        write: Callable[[Location], None],
        replaced: Collection[str] | None = (),
    ) -> None:
        """Commit the files produced by ``write``, unless ``change_id`` is already committed.

        The partitions in ``replaced`` are overwritten. ``None`` overwrites every partition that receives new files.
        """
        self.finish_moves()
        if self.contains(change_id):
            return
        previous = self.layout()
        staging_dir = f"_changes/{uuid.uuid4().hex}"
        write(self._folder / staging_dir)
        written = set((self._folder / staging_dir).list_paths(self._depth))
        replaced = written if replaced is None else set(replaced)
        existing = {
            partition
            for partition, entry in previous.partitions.items()
            if entry.folder is not None
        }

        change_number = previous.number + 1
        partitions = dict(previous.partitions)
        appended = (written & existing) - replaced
        for partition in written | (replaced & existing):
            if partition in appended:
                partitions[partition] = partitions[partition]._replace(
                    altered=change_number
                )
            else:
                folder = f"{staging_dir}/{partition}" if partition in written else None
                partitions[partition] = PartitionEntry(
                    folder, change_number, change_number
                )
        superseded_dirs = [
            previous.partitions[partition].folder
            for partition in sorted(replaced & existing)
        ]
        manifest = Manifest(
            change_number, partitions, staging_dir, sorted(appended), superseded_dirs
        )
        (self._notes / f"{change_number:09d}.{change_id}.{_MOVING}").write_whole(
            json.dumps(manifest._asdict())
        )
        self.finish_moves()

    def finish_moves(self) -> None:
        """Move any pending appended files from the latest change into their target partitions."""
        manifest_file = self._last_note()
        if manifest_file and manifest_file.name.endswith(_MOVING):
            # Moves are I/O-bound, so run them concurrently.
            with ThreadPoolExecutor() as pool:
                list(
                    pool.map(
                        lambda move: Location.move_to(*move),
                        self._open_moves(_read_manifest(manifest_file)),
                    )
                )
            manifest_file.move_to(
                self._notes / (manifest_file.name.removesuffix(_MOVING) + _DONE)
            )

    def vacated(self) -> list[Location]:
        """List the directories of replaced partitions that still exist."""
        manifests = (
            _read_manifest(self._notes / name) for name in self._notes.list_names()
        )
        folders = (
            self._folder / folder
            for manifest in manifests
            for folder in manifest.vacated
        )
        return [folder for folder in folders if folder.exists()]

    def _last_note(self) -> Location | None:
        # Stores that rename by copying can leave both a "moving" and a "done" manifest. If so, the moves are complete.
        name = max(
            self._notes.list_names(),
            key=lambda name: (name[:9], name.endswith(_DONE)),
            default=None,
        )
        return name and self._notes / name

    def _open_moves(self, manifest: Manifest) -> Iterator[tuple[Location, Location]]:
        """Yield the pending moves as (source, target) pairs.

        Spark file names are unique, so a file that exists at its target has been moved even if the source remains.
        """
        for partition in manifest.extended:
            source = self._folder / manifest.staged / partition
            target = self._folder / manifest.partitions[partition].folder
            yield from (
                (source / name, target / name)
                for name in source.list_names()
                if not (target / name).exists()
            )


def _read_manifest(manifest_file: Location) -> Manifest:
    manifest = Manifest(**json.loads(manifest_file.read_text()))
    return manifest._replace(
        partitions={
            name: PartitionEntry(*entry) for name, entry in manifest.partitions.items()
        }
    )
