"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Drop every other map output of each new shuffle once it completes, and yield the affected shuffle ids.

    Spark then reruns the lost tasks and combines their output with that of the first attempt.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    stop_event, affected_ids = threading.Event(), []

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs(seen_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - seen_ids:
                status_option = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status_option.isDefined()
                    and (status := status_option.get())
                    .findMissingPartitions()
                    .isEmpty()
                ):
                    seen_ids.add(shuffle_id)
                    for map_index in range(0, status.numAvailableMapOutputs(), 2):
                        status.removeMapOutput(map_index, shuffle_server_id)
                    if status.findMissingPartitions().nonEmpty():
                        affected_ids.append(shuffle_id)
                    tracker.incrementEpoch()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()
