import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest

from panelspark.llm.batches import with_memory_release


def get_rss_megabytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can trim its heap"
)
def test_completed_task_releases_fragmented_heap_memory():
    def fragment_heap(batches):
        buffers = [b"x" * (64 << 10) for _ in range(2000)]
        yield get_rss_megabytes(), buffers[19::20]

    ((peak_rss_mb, retained_buffers),) = with_memory_release(fragment_heap)(iter([]))
    assert len(retained_buffers) == 100 and get_rss_megabytes() < peak_rss_mb - 80


def test_failed_task_restores_default_memory_pool():
    def raise_error(batches):
        raise OSError("made up for the test")

    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(OSError, match="made up"):
        list(with_memory_release(raise_error)(iter([])))
    assert pa.default_memory_pool().backend_name == original_backend
