"""Fault injection helpers that fail a job mid-write, to verify that a rerun recovers fully."""

from contextlib import contextmanager

import pytest

from hooplake.sources.tables import Table


class Stopped(Exception):
    """Simulates an application crash."""


@contextmanager
def stopping(
    method_name: str,
    table_name: str,
    calls_before: int = 0,
    losing_partitions: bool = False,
):
    """Fail a write to the named table after `calls_before` successful calls, and assert that the block raises.

    With `losing_partitions`, the failure occurs after the old partitions are dropped but before new ones are written.
    """
    original_write = getattr(Table, method_name)
    calls = []

    def failing_write(self, df, *args):
        if self.spec.name == table_name:
            calls.append(method_name)
            if len(calls) > calls_before:
                if losing_partitions:
                    self.overwrite_with_nothing(self.partitions_of(df))
                raise Stopped(f"Stopped in {method_name}")
        return original_write(self, df, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped in"
    ):
        patch.setattr(Table, method_name, failing_write)
        yield


@contextmanager
def stopping_halfway(table_name: str, committed: str):
    """Fail a write after committing only rows matching the `committed` predicate, and assert that the block raises."""
    original_insert = Table._insert

    def partial_insert(self, df, **kwargs):
        if self.spec.name != table_name:
            return original_insert(self, df, **kwargs)
        original_insert(self, df.filter(committed), **kwargs)
        raise Stopped("Stopped in the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_insert", partial_insert)
        yield
