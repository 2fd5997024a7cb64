"""Helpers for injecting failures into a job and recording which tables it writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from halfstar.sources.store import Table

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stop_at(name: str, after_commit: bool = False) -> Iterator[None]:
    """Simulate a failure just before or after the named table's commit; expect the block to raise."""
    original_commit = Table._commit

    def commit_with_failure(table: Table, *args) -> str:
        path = original_commit(table, *args)
        if Path(table.path).name != name:
            return path
        if not after_commit:
            Path(path, "_SUCCESS").unlink()
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "_commit", commit_with_failure)
        yield


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Yield a list that collects the names of the tables written inside the block."""
    table_names, original_commit = [], Table._commit

    def record_commit(table: Table, *args) -> str:
        table_names.append(Path(table.path).name)
        return original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", record_commit)
        yield table_names
