"""Tests that worker memory usage in neighbor search does not grow with table size."""

import platform
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from modelyard.operators.blocks import joined

MEMORY_RELEASE_SCRIPT = """
import mmap
from modelyard.operators.blocks import return_free_memory

def resident():
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * mmap.PAGESIZE

pieces = [b"x" * size for size in [100_000] * 640][::16]
before = resident()
return_free_memory()
print(before - resident())
"""


def test_fragmented_heap_memory_is_released_to_os():
    released_bytes = subprocess.check_output(
        [sys.executable, "-c", MEMORY_RELEASE_SCRIPT], cwd=Path(__file__).parents[1]
    )
    assert int(released_bytes) > 40_000_000 or platform.libc_ver()[0] != "glibc"
