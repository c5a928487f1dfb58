"""Write buffers that defer a run's table version and cursor commits while letting it read its own writes.

Each buffered write is appended to a list of callbacks. Calling them in sequence commits the writes in
their original order.
"""

from collections.abc import Callable, Mapping
from functools import partial

from tiffin.storage.cursors import CursorStore, serialize_settings
from tiffin.storage.files import Journal

type Steps = list[Callable[[], None]]


class BufferedJournal:
    def __init__(self, journal: Journal, pending_writes: Steps):
        self._journal = journal
        self._steps = pending_writes
        self._entries: dict[int, dict] = {}
        self._last = journal.last_number()

    def last_number(self) -> int:
        return self._last

    def read(self, version: int) -> dict:
        if version not in self._entries:
            self._entries[version] = self._journal.read(version)
        return self._entries[version]

    def write(self, version: int, entry: dict) -> None:
        self._entries[version], self._last = entry, version
        self._steps.append(partial(self._journal.write, version, entry))


class BufferedCursorStore:
    def __init__(self, cursors: CursorStore, pending_writes: Steps):
        self._cursors = cursors
        self._steps = pending_writes
        self._settings: dict[str, dict[str, str]] = {}

    def read(self, workflow: str) -> dict[str, str]:
        if workflow not in self._settings:
            self._settings[workflow] = self._cursors.read(workflow)
        return self._settings[workflow]

    def store(self, workflow: str, settings: Mapping[str, object]) -> None:
        self._settings[workflow] = self.read(workflow) | serialize_settings(settings)
        self._steps.append(partial(self._cursors.store, workflow, settings))
