"""Python workers give back the memory that their tasks have freed."""

from __future__ import annotations

import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from quarry.llm.memory import then_return_memory


def resident_mb() -> float:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_finished_task_holds_no_freed_memory():
    kept = []

    def task(batches):
        blocks = [bytes([i % 256]) * 2000 for i in range(100_000)]
        kept.extend(blocks[::1000])  # what stays in between keeps the allocator from shrinking
        yield from batches

    batch = pa.RecordBatch.from_pydict({"x": [1]})
    before = resident_mb()
    assert list(task(iter([batch]))) == [batch]
    held = resident_mb() - before
    assert held > 100  # without the return of memory
    assert list(then_return_memory(task)(iter([batch]))) == [batch]
    assert resident_mb() - before < held / 4
