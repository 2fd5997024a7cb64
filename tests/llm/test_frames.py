"""Test that large tasks prefetch input when stalled, without dropping batches or swallowing errors."""

from threading import Event

import pytest

from halfstar.llm.frames import prefetch_on_stall


def test_stalled_task_prefetches_next_batch():
    prefetched = Event()

    def generate_batches():
        yield 0
        prefetched.set()
        yield from range(1, 500)

    batch_iter = prefetch_on_stall(generate_batches(), patience=0.01)
    assert next(batch_iter) == 0 and prefetched.wait(10)
    assert list(batch_iter) == list(range(1, 500))


def test_read_error_propagates_to_task():
    with pytest.raises(ZeroDivisionError):
        list(prefetch_on_stall(1 / n for n in (2, 1, 0)))
