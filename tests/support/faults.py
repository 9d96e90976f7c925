"""Fault injection helpers that simulate a job crashing at a chosen point."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def stop_at(
    owner,
    method: str,
    call: int = 1,
    after: bool = False,
    when: Callable = lambda *_: True,
) -> Iterator[None]:
    """Inject a fault before (or ``after``) a method's nth matching call; expect the block to fail."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_fault(*args, **kwargs):
        if not (when(*args) and next(call_counter) == call):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        patch.setattr(owner, method, inject_fault)
        yield


def match_table(spec) -> Callable:
    """Return a ``stop_at`` predicate that matches calls on the table with the given spec."""
    return lambda table, *_: table.spec is spec
