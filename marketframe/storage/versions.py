"""Numbered version directories that become visible once their commit marker is written."""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

from marketframe.storage.files import Location

# Directories use Hive-style partition names, so Spark reads the version number as a column.
VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_VERSION.json"


@dataclass(frozen=True)
class Version:
    """Metadata stored in a version's commit marker.

    ``tag`` is a free-form idempotency key that lets a job skip completed work. ``details`` holds
    any other metadata the writer needs to read the version back.
    """

    number: int
    schema: str | None = None
    tag: str | None = None
    details: dict = field(default_factory=dict)


class VersionFolders:
    """Manages the versions under a root directory. Assumes a single writer at a time.

    The commit marker is written last, which makes commits atomic. An interrupted write leaves a
    directory without a marker, which readers skip, so they see either the old or the new version.
    """

    def __init__(self, root: Location) -> None:
        self.root = root
        self._markers: dict[int, Version] = {}

    def path(self, number: int) -> str:
        """Return the directory of a version."""
        return f"{self.root.path}/{VERSION_COLUMN}={number}"

    def add(
        self,
        write: Callable[[str], object],
        *,
        schema: str | None = None,
        tag: str | None = None,
        describe: Callable[[int], dict] = lambda number: {},
    ) -> Version:
        """Call ``write`` with a new version path, then commit with metadata from ``describe``."""
        number = max(self._numbers(), default=0) + 1
        write(self.path(number))
        version = Version(number, schema, tag, describe(number))
        self._marker(version.number).write_text(json.dumps(asdict(version)))
        self._markers[version.number] = version
        return version

    def newest_first(self, start: int | None = None) -> Iterator[Version]:
        """Yield committed versions in descending order, from ``start`` or the current version."""
        for number in sorted(self._numbers(), reverse=True):
            if (start is None or number <= start) and (version := self._read(number)):
                yield version

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.newest_first(), None)

    def get(self, number: int | None = None) -> Version:
        """Return a committed version (default: current). Raises ``LookupError`` if not found."""
        version = self.current() if number is None else self._read(number)
        if version is None:
            version_label = "version" if number is None else f"version {number}"
            raise LookupError(f"{self.root.path} has no {version_label}")
        return version

    def _numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.root.children())
        return [
            int(number) for column, _, number in name_parts if column == VERSION_COLUMN
        ]

    def _marker(self, number: int) -> Location:
        return self.root / f"{VERSION_COLUMN}={number}/{_COMMIT_MARKER}"

    def _read(self, number: int) -> Version | None:
        if number not in self._markers and (marker := self._marker(number)).exists():
            self._markers[number] = Version(**json.loads(marker.read_text()))
        return self._markers.get(number)
