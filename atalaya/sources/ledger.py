"""A commit log that coordinates multiple applications using only a shared directory."""

import json
import uuid
from collections.abc import Callable

from atalaya.filesystem import Location, ManagedDirectory


class CommitLog:
    """A log of small JSON entries with optimistic concurrency control: only one writer can commit each version."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}"

    def _length(self) -> int:
        """Count entries by exponential search, avoiding a directory listing that grows with the log."""
        length, step = 0, 1
        while self._entry(step).exists():
            step *= 2
        while step := step // 2:
            length += step * self._entry(length + step).exists()
        return length

    def _note(self, version: int) -> dict:
        return (
            json.loads((self._entry(version) / "note.json").read_text())
            if version
            else {}
        )

    def append(self, build_entry: Callable[[dict], dict]) -> dict:
        """Commit and return the result of applying ``build_entry`` to the latest entry (``{}`` for an empty log)."""
        while True:
            length = self._length()
            entry = build_entry(self._note(length)) | {"writer": uuid.uuid4().hex}
            with ManagedDirectory.inside(self.folder) as staging:
                (staging / "note.json").create_text(json.dumps(entry))
                try:
                    staging.commit_as(self._entry(length + 1))
                except OSError:
                    if not self._entry(length + 1).exists():
                        raise
            # Check the writer ID: a rename that loses the race can still succeed by nesting inside the target.
            if self._note(length + 1)["writer"] == entry["writer"]:
                return entry
