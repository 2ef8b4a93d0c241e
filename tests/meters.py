"""Test helpers for measuring a job's file access and shuffle metrics."""

import ctypes
import os
import struct
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

# Linux inotify event masks (IN_OPEN, IN_CLOSE_NOWRITE) and the event header layout.
_OPENED, _CLOSED = 0x20, 0x10
_EVENT_STRUCT = struct.Struct("iIII")


@contextmanager
def opened_files(root: Path) -> Iterator[Counter]:
    """Count how often any process opens each file under `root`, keyed by relative path."""
    libc = ctypes.CDLL(None)
    if not hasattr(libc, "inotify_init1"):
        pytest.skip("only Linux reports which files are opened")
    inotify_fd = libc.inotify_init1(os.O_NONBLOCK)
    counts = Counter()
    # Also watch close events, because the kernel coalesces consecutive identical events.
    watched_dirs = {
        libc.inotify_add_watch(
            inotify_fd, bytes(directory), _OPENED | _CLOSED
        ): directory
        for directory in (root, *filter(Path.is_dir, root.rglob("*")))
    }
    try:
        yield counts
        events, offset = b"", 0
        with suppress(BlockingIOError):
            events = os.read(inotify_fd, 1 << 24)
        while offset < len(events):
            watch_descriptor, mask, _, name_len = _EVENT_STRUCT.unpack_from(
                events, offset
            )
            offset += _EVENT_STRUCT.size + name_len
            if mask == _OPENED:
                name = events[offset - name_len : offset].rstrip(b"\0").decode()
                counts[
                    str((watched_dirs[watch_descriptor] / name).relative_to(root))
                ] += 1
    finally:
        os.close(inotify_fd)


def measure_shuffle_write_bytes(spark, job: Callable[[], object]) -> int:
    """Run `job` and return the total shuffle bytes written across its stages."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def measure_max_task_rows(spark, job: Callable[[], object]) -> int:
    """Run `job` and return the maximum shuffle records read by a task in any multi-task stage."""
    store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = [0]
    for stage in _run_and_get_stages(spark, job):
        if stage.numTasks() > 1 and stage.shuffleReadRecords() > max(row_counts):
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
            row_counts += [task.shuffleReadMetrics().recordsRead() for task in metrics]
    return max(row_counts)


def measure_max_task_rows_per_stage(
    spark, job: Callable[[], object], min_rows: int
) -> list[int]:
    """Run `job` and return the maximum shuffle records read by a task in each stage.

    Only stages that read at least `min_rows` shuffle records are included, ordered by stage ID.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    max_row_counts = []
    for stage in sorted(
        _run_and_get_stages(spark, job), key=lambda stage: stage.stageId()
    ):
        if stage.shuffleReadRecords() >= min_rows:
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
            max_row_counts.append(
                max(task.shuffleReadMetrics().recordsRead() for task in metrics)
            )
    return max_row_counts


def _run_and_get_stages(spark, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for info in jobs
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
