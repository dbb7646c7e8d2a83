"""Test that workers release memory after a task."""

import platform
import re
from pathlib import Path

import pytest

from truetally.llm import tasks


def resident_megabytes() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_freed_memory_in_fragmented_heap_is_released_to_os():
    def fragment_heap(batches):
        blocks = [bytes([i % 256]) * 50_000 for i in range(2000)]
        yield blocks[49::50]

    tasks.release_memory()
    baseline_mb = resident_megabytes()
    (live_blocks,) = tasks.with_memory_release(fragment_heap)(iter([]))
    assert len(live_blocks) == 40
    assert resident_megabytes() - baseline_mb < 30
