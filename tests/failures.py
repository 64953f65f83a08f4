"""Fault injection helpers that make a run fail at a specific write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from firmlake.sources.lake import Lake


@contextmanager
def stopping_before_logging():
    """Expect the enclosed run to fail after writing its tables but before logging anything."""
    with patch.object(Lake, "log", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def failing_to_write(failing_table: str):
    """Inject a write error for ``failing_table`` and expect the enclosed run to fail."""
    original_append = Lake.append

    def append_or_fail(lake, attempt, table_write):
        if table_write.table == failing_table:
            raise InterruptedError(table_write.table)
        original_append(lake, attempt, table_write)

    with patch.object(Lake, "append", append_or_fail), pytest.raises(InterruptedError):
        yield
