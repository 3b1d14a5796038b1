"""Fault injection helpers for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from deskwatch.sources.files import Location


@contextmanager
def stopped_at_move(into: str = "", after: int = 0) -> Iterator[None]:
    """Fail a rename whose target path contains ``into``, once ``after`` such renames have succeeded."""
    original_move_to = Location.move_to
    move_counter = count()

    def move_or_fail(source: Location, target: Location) -> None:
        if into in target.path and next(move_counter) == after:
            raise OSError("stopped by the test")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
