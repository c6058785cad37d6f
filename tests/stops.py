"""Fault injection for simulating a job crash between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from loanloom.sinks.tables import StoredTable


@contextmanager
def stopped_at(table_name: str, version: int = 1) -> Iterator[None]:
    """Inject a failure between writing and committing the given table version, and assert that the block raises it."""
    original_write = StoredTable._write

    def write_then_fail(table, *args):
        written_dirs = original_write(table, *args)
        if table.path.endswith(f"/{table_name}") and table.version + 1 == version:
            raise RuntimeError("stopped by the test")
        return written_dirs

    with patch.object(StoredTable, "_write", write_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
