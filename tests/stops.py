"""Hooks for inspecting or interrupting a job before each change that is visible to readers."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from curbstar.storage.locations import Location


@contextmanager
def before_each_step(callback: Callable[[str], None]) -> Iterator[None]:
    """Call ``callback`` before each move (with its target path) and each table DDL statement (with its SQL).

    The callback sees the state readers would see if the job failed at that point. Raising from it aborts the job.
    """
    original_move = Location.move_to
    original_sql = SparkSession.sql
    lock = threading.RLock()

    def patched_move(source, target):
        with lock:
            callback(target.path)
            original_move(source, target)

    def patched_sql(spark, statement):
        with lock:
            if statement.startswith(("ALTER TABLE", "CREATE TABLE", "DROP TABLE")):
                callback(statement)
            return original_sql(spark, statement)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Location, "move_to", patched_move)
        monkeypatch.setattr(SparkSession, "sql", patched_sql)
        yield


@contextmanager
def stopped_before(should_interrupt: Callable[[str], bool]) -> Iterator[None]:
    """Interrupt the block before the first step matching ``should_interrupt``; fail if no step matches."""

    def interrupt_on_match(step: str) -> None:
        if should_interrupt(step):
            raise InterruptedError(step)

    with pytest.raises(InterruptedError), before_each_step(interrupt_on_match):
        yield
