"""Find a table's unreferenced data and delete it once readers can no longer need it.

Retention is based entirely on the stored folders and version files. An in-progress write that may still be
published is never listed, regardless of how long it has been running.
"""

from bisect import bisect_left
from datetime import datetime, timedelta
from functools import cache
from typing import NamedTuple

from paystrata.plans.views import SCHEMA_WRITE
from paystrata.sources.table import Table, Version, version_of

MIN_AGE = timedelta(hours=72)


class UnusedFolder(NamedTuple):
    """An unreferenced data folder and the time since it was superseded or could no longer be published."""

    name: str
    age: timedelta


def get_version_age(version: Version, now: datetime) -> timedelta:
    """Return the time since a version was published, superseding the previous one, or zero if it has no timestamp."""
    return (
        now - datetime.fromisoformat(version.published_at)
        if version.published_at
        else timedelta()
    )


def unused_folders(table: Table, min_age: timedelta = MIN_AGE) -> list[UnusedFolder]:
    """List the folders unreferenced for at least ``min_age`` by the table's clock, without deleting them."""
    table.refresh()
    current_version = table.version()
    now = table.clock()
    get_version = cache(table.version)
    writes = [
        name for name in sorted(table.data.sizes("write=*")) if name != SCHEMA_WRITE
    ]
    unused = []
    for write in writes:
        version_numbers = range(max(version_of(write), 1), current_version.number + 1)
        for folder in table.folders_of(write) or [write]:
            if version_numbers and not current_version.uses(folder):
                # Binary search works because a folder is used by consecutive versions from the one it was written for.
                first_unused_idx = bisect_left(
                    version_numbers,
                    True,
                    key=lambda number: not get_version(number).uses(folder),
                )
                superseding_version = (
                    get_version(version_numbers[first_unused_idx])
                    if version_of(write)
                    else current_version
                )
                unused.append(
                    UnusedFolder(folder, get_version_age(superseding_version, now))
                )
    return [folder for folder in unused if folder.age >= min_age]


def expire_unused_writes(
    table: Table, min_age: timedelta = MIN_AGE
) -> list[UnusedFolder]:
    """Delete this ``table`` instance's writes once unused for ``min_age`` and return the remaining expired folders.

    This lets a long-running job clean up its own superseded writes. Writes from other runs are only listed.
    """
    unused_by_name = {folder.name: folder for folder in unused_folders(table, min_age)}
    for write in list(table.own_writes):
        folders = set(table.folders_of(write) or [write])
        if folders <= unused_by_name.keys():
            table.own_writes.pop(write).discard()
            unused_by_name = {
                name: folder
                for name, folder in unused_by_name.items()
                if name not in folders
            }
    return list(unused_by_name.values())
