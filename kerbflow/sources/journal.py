"""A write-ahead journal that readers and writers use to detect pending commits on warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from kerbflow.schemas import Table
from kerbflow.sources.folders import Folder


class UnfinishedChange(RuntimeError):
    """A table has a commit in progress, or an interrupted commit that has not been recovered."""


class Journal:
    """A per-table log whose latest entry is the current state. Plain input folders have none and count as committed."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_notes: dict[str, int] = {}

    def state(self, table: Table) -> dict[str, Any]:
        return self._folder.read_note(_entry_path(table, self._last_note(table))) or {}

    def save(self, table: Table, state: dict[str, Any]) -> None:
        self._folder.write_note(_entry_path(table, self._last_note(table) + 1), state)

    def require_whole(self, table: Table) -> None:
        if "pending" in self.state(table):
            raise UnfinishedChange(
                f"{table.name} is incomplete until the job that writes it has finished"
            )

    def _last_note(self, table: Table) -> int:
        last_known = self._last_notes.get(table.name, 0)
        self._last_notes[table.name] = find_last_sequence_number(
            lambda seq_num: self._folder.exists(_entry_path(table, seq_num)), last_known
        )
        return self._last_notes[table.name]


def find_last_sequence_number(
    exists: Callable[[int], bool], last_known: int = 0
) -> int:
    """Find the end of a contiguous sequence starting at 1, using exponential search to avoid listing a long journal."""
    stride = 1
    while stride:
        if exists(last_known + stride):
            last_known = last_known + stride
            stride = stride * 2
        else:
            stride //= 2
    return last_known


def _entry_path(table: Table, seq_num: int) -> str:
    return f"_journal/tables/{table.name}/{seq_num:08}.json"
