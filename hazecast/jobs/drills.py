"""Fault injection: fail a job mid-write to verify that it recovers on a normal restart."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from hazecast.jobs.workspace import Workspace
from hazecast.sources.keyed_table import KeyedTable
from hazecast.storage import Folder


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job failure."""


@contextmanager
def stopping_mid_write(workspace: Workspace) -> Iterator[Workspace]:
    """Yield a copy of `workspace` whose first feature table append fails partway, silently exiting the `with` block."""
    with suppress(InjectedFailure):
        yield _FaultInjectingWorkspace(**vars(workspace))


class _FaultInjectingWorkspace(Workspace):
    def feature_table(self) -> KeyedTable:
        table = super().feature_table()
        return _FaultInjectingTable(table.folder, table.spec)


class _FaultInjectingTable(KeyedTable):
    def _append(self, staging_dir: Folder) -> None:
        """Write only the latest date partition and then fail, advancing the watermarks past all unwritten rows."""
        latest_partition = staging_dir.names()[-1]
        (staging_dir / latest_partition).move_files_to(
            (self._data / latest_partition).create()
        )
        raise InjectedFailure("Stopped in the middle of a write")
