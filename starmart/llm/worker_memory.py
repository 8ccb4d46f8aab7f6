"""The one large object that a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_KEPT: dict[Hashable, object] = {}


def kept[T](key: Hashable, make: Callable[[], T]) -> T:
    """The object of this key, made when the worker does not hold it yet.

    Workers outlive the stages of a pipeline. Keeping a single object frees
    the memory of one stage, such as an index or a tokenizer, when the next needs its own.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Drop the kept object, at the start of work that needs none."""
    _KEPT.clear()
