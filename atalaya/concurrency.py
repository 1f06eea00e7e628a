"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results, or raise the first error after all have finished.

    Small writes leave most of a cluster idle. The threads inherit the caller's job group, so
    stopping a streaming query cancels them too. The first action runs in the calling thread.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        first_result = actions[0]()
    return [first_result, *(future.result() for future in futures)]


@contextmanager
def repeating(
    spark: SparkSession, action: Callable[[], Any], pause_seconds: float
) -> Iterator[None]:
    """Repeat an action in a background thread until the context exits, waiting ``pause_seconds`` before each run."""
    stop_event = Event()

    def run_periodically() -> None:
        while not stop_event.wait(pause_seconds):
            action()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_periodically))
        try:
            yield
        finally:
            stop_event.set()
    future.result()
