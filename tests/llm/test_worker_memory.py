"""Test that Python workers, which are reused across tasks, release memory after each task."""

import os
import re
from pathlib import Path

import numpy as np
import pytest

from marketframe.llm.batches import map_batches, configure_for_text


@pytest.mark.skipif(
    not Path("/proc/self/status").exists(), reason="memory is read from /proc"
)
def test_idle_worker_releases_task_memory(spark):
    def get_rss_mb(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s*(\d+)", status)[1]) >> 10

    def allocate_128_mb(batch):
        arrays = [np.ones(1 << 20) for _ in range(16)]
        return {
            "process": [os.getpid()],
            "busy": [get_rss_mb("self")],
            "arrays": [len(arrays)],
        }

    configure_for_text(spark)
    schema = "process long, busy long, arrays long"
    (worker,) = map_batches(
        spark.range(1, numPartitions=1), allocate_128_mb, schema
    ).collect()
    assert get_rss_mb(worker.process) < worker.busy - 100
