"""Atomic replacement of outputs through immutable versions.

Every write goes to a new ``table_version=N`` directory and is committed by adding a small manifest to it.
Readers use the highest version that has a manifest. As a result, partial writes are never visible, the
previous version stays readable, and a job can replace the same table that it reads from.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable

from sectorstats.storage.folders import Folder

_VERSION_PREFIX = "table_version="
_MANIFEST_FILE = "_manifest.json"


def version_number(version: str) -> int:
    return int(version.removeprefix(_VERSION_PREFIX))


class VersionStore(Folder):
    """Manages the version directories of one output."""

    def _numbers(self) -> list[int]:
        names = (name for name in self.subfolders() if name.startswith(_VERSION_PREFIX))
        return sorted(map(version_number, names))

    def before(self, version: str) -> list[str]:
        """List the versions older than ``version``, including uncommitted ones."""
        return [
            f"{_VERSION_PREFIX}{number}"
            for number in self._numbers()
            if number < version_number(version)
        ]

    def current(self) -> dict | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        for number in reversed(self._numbers()):
            manifest_path = f"{_VERSION_PREFIX}{number}/{_MANIFEST_FILE}"
            if self.has(manifest_path):
                return json.loads(self.read_text(manifest_path))
        return None

    def add(self, write_fn: Callable[[str], dict]) -> dict:
        """Call ``write_fn`` with the next version name to write the data, then commit the manifest it returns."""
        version = f"{_VERSION_PREFIX}{max(self._numbers(), default=0) + 1}"
        manifest = {"version": version, **write_fn(version)}
        self.write_text(f"{version}/{_MANIFEST_FILE}", json.dumps(manifest))
        return manifest
