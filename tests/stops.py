"""Fault injection that simulates an application crash at a chosen point in a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from paystrata.sources.table import Table, Version


class Stopped(Exception):
    pass


@contextmanager
def stopping_at_publish(
    write_number: int = 1, table: str | None = None, after: bool = False
) -> Iterator[None]:
    """Raise ``Stopped`` just before the ``write_number``-th write is published, or just after if ``after`` is set.

    If ``table`` is given, only writes to that table are counted.
    """
    original_publish = Table._publish
    write_counter = itertools.count(1)

    def publish_with_fault(self: Table, version: Version) -> None:
        should_fail = (
            version.number > 0
            and table in (None, self.layout.name)
            and next(write_counter) == write_number
        )
        if after or not should_fail:
            original_publish(self, version)
        if should_fail:
            raise Stopped

    with mock.patch.object(Table, "_publish", publish_with_fault):
        yield
