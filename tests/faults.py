"""Fault injection for table writes."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from airledger.sources.tables import FolderTable


@contextmanager
def outage(table_name, after_writing=False, from_write=0):
    """Expect the block to fail, because a made-up outage hits writes to the named table."""
    original_append = FolderTable.append
    write_counter = count()

    def failing_append(table, *args, **kwargs):
        should_fail = (
            table.layout.name == table_name and next(write_counter) >= from_write
        )
        if after_writing or not should_fail:
            original_append(table, *args, **kwargs)
        if should_fail:
            raise ConnectionError("made-up outage")

    expected_failure = pytest.raises(
        (StreamingQueryException, ConnectionError), match="outage"
    )
    with pytest.MonkeyPatch.context() as monkeypatch, expected_failure:
        monkeypatch.setattr(FolderTable, "append", failing_append)
        yield
