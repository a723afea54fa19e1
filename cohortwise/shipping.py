"""Serialization for values sent to tasks repeatedly, pickling the code they depend on only once.

This package's classes are pickled by value for tasks, which takes longer than a pass over a small cohort.
"""

import io
import pickle
from typing import Any

from pyspark import cloudpickle


class ClosureSerializer:
    """Serializes values that may reference ``definitions`` or their dependencies; ``definitions`` must not change."""

    def __init__(self, *definitions: Any):
        self._code = io.BytesIO()
        self._pickler = cloudpickle.Pickler(self._code)
        self._pickler.dump(definitions)

    def pack(self, value: Any) -> bytes:
        stream = io.BytesIO()
        stream.write(self._code.getvalue())
        pickler = cloudpickle.Pickler(stream)
        pickler.memo = self._pickler.memo
        pickler.dump(value)
        return stream.getvalue()


def unpack(payload: bytes) -> Any:
    unpickler = pickle.Unpickler(io.BytesIO(payload))
    unpickler.load()
    return unpickler.load()
