"""Cutting lineage: compute a DataFrame once into the cluster's checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame

from clinical_lake.session import shared_dir

R = TypeVar("R")


def run_concurrently(tasks: dict[str, Callable[[], R]]) -> dict[str, R]:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Each task submits its own jobs; Spark schedules them side by side, which fills cores
    that one small job at a time would leave idle. Errors are raised after all finish.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(len(tasks), 8)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed now and read back from a reliable checkpoint.

    The checkpoint folder is the session's own (`spark.checkpoint.dir`); only when none is
    set does it fall back to the lake's shared folder (see `shared_dir`). Reliable
    checkpoints survive the loss of the executors that computed them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
