"""Strict JSON handling built on the standard library, with no limit on integer length or nesting depth."""

import json
import json.scanner
import math
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SURROGATE_ESCAPE = re.compile(rb"\\u[dD][89a-fA-F]")
_LARGEST_RECURSION_LIMIT = 2**31 - 1


@contextmanager
def _unlimited_recursion() -> Iterator[None]:
    """Temporarily lift the recursion limit. This only helps pure Python code, whose frames are not on the C stack."""
    previous_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(_LARGEST_RECURSION_LIMIT)
    try:
        yield
    finally:
        sys.setrecursionlimit(previous_limit)


def _parse_finite_float(text: str) -> float | None:
    number = float(text.encode())
    return number if math.isfinite(number) else None


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def compact(value) -> str:
    """Serialize ``value`` as JSON with no whitespace between tokens."""
    encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    try:
        return encoder.encode(value)
    except RecursionError:
        with _unlimited_recursion():
            return "".join(encoder.iterencode(value))


class Decoder:
    """JSON decoder that uses the C scanner and falls back to the pure Python one for deeply nested input."""

    def __init__(self):
        sys.set_int_max_str_digits(0)
        self._fast = json.JSONDecoder(
            parse_float=_parse_finite_float, parse_constant=_reject_constant
        )
        # The pure Python scanner accepts any Unicode digit. Converting from bytes rejects non-ASCII digits.
        self._deep = json.JSONDecoder(
            parse_float=_parse_finite_float,
            parse_int=lambda n: int(n.encode()),
            parse_constant=_reject_constant,
        )
        self._deep.scan_once = json.scanner.py_make_scanner(self._deep)

    def _decode(self, text: str):
        try:
            return self._fast.decode(text)
        except RecursionError:
            with _unlimited_recursion():
                return self._deep.decode(text)

    def parse(self, raw: bytes):
        """Parse strict UTF-8 JSON, raising ``ValueError`` on invalid input."""
        value = self._decode(raw.decode())
        if _SURROGATE_ESCAPE.search(raw):
            # An unpaired surrogate is valid JSON but cannot be encoded as UTF-8, so replace it with "?".
            return self._decode(compact(value).encode(errors="replace").decode())
        return value
