"""Tests for the executor storage memory shared by concurrent model fits."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from formline.models import queries
from formline.session import get_storage_memory


@pytest.mark.parametrize(
    ("sizes", "total"), [([7], 7), ([1, 5, 5, 5], 15), ([5, 90, 5], 10), ([], 0)]
)
def test_storage_memory_counts_only_processes_that_run_tasks(sizes, total):
    cluster = Mock()
    executor_infos = [
        Mock(totalOnHeapStorageMemory=Mock(return_value=size)) for size in sizes
    ]
    cluster._jsc.sc().statusTracker().getExecutorInfos.return_value = executor_infos
    assert get_storage_memory(cluster) == total
