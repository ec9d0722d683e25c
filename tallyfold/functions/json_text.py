"""Strict JSON decoding in Arrow batches. This is the only per-row Python code that runs on events.

Spark's JSON functions cannot do this step exactly. ``from_json`` needs the schema in advance and does not
distinguish ``7`` from ``"7"``; variants accept trailing characters, reject duplicate keys and cannot tell a
large integer from a double. These helpers only parse text into typed values. Interpreting those values is
left to downstream Spark expressions.
"""

import math
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyfold.functions.numbers import NUMERIC_TEXT
from tallyfold.functions.strict_json import Decoder, compact

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMERIC_TEXT = re.compile(NUMERIC_TEXT)
_MAX_CHUNK_ROWS = 256
_MAX_CHUNK_BYTES = 1 << 20


class Extractor(NamedTuple):
    """Extracts one typed value from each decoded object. Only the extractors that a job requests are evaluated."""

    arrow_type: pa.DataType
    take: Callable[[dict], Any]


def _infer_type_and_text(value) -> tuple[str, str | None]:
    python_type = type(value)
    if python_type is str:
        return "string", value
    if python_type is int:
        return "bigint" if -(2**63) <= value < 2**63 else "decimal", str(value)
    if python_type is dict:
        return "object", None
    if python_type is float:
        if value == 0 or 1e-3 <= abs(value) < 1e7:
            return "double", repr(value)
        return (
            "double",
            np.format_float_scientific(value, trim="0", exp_digits=1)
            .replace("+", "")
            .upper(),
        )
    if value is None:
        return "null", None
    return "boolean" if python_type is bool else "array", compact(value)


def _infer_free_form_type_and_text(text: str) -> tuple[str, str]:
    """Infer double for text that parses as a finite number, as in ``parse_number``, and string otherwise."""
    if match := _NUMERIC_TEXT.fullmatch(text):
        try:
            number = float(match[1]) if match[1] else float.fromhex(match[2])
        except OverflowError:
            number = math.inf
        if math.isfinite(number):
            return _infer_type_and_text(number)
    return "string", text


def value_at(*path: str) -> Extractor:
    """Extract the ``type`` and ``text`` of the value at a key path; the type is ``null`` if it is missing."""

    def extract(value):
        for key in path:
            value = value.get(key) if type(value) is dict else None
        return _infer_type_and_text(value)

    return Extractor(pa.struct({"type": pa.string(), "text": pa.string()}), extract)


def flattened(free_form_key: str, with_paths: bool = False) -> Extractor:
    """Extract the ``names``, ``types`` and ``texts`` of all fields at any depth, including nulls and objects.

    Names and types are joined with dots, which never occur in a name, because two strings are cheap to copy,
    hash and compare. If ``with_paths`` is set, every key path is listed. Otherwise names are deduplicated,
    preferring a value over a null or an object, then the deeper field, then the later one.
    """

    def extract(document):
        names, types, texts = [], [], []
        objects = [((), "", document)]
        for path, prefix, members in objects:
            is_free_form = path[:1] == (free_form_key,)
            for key, value in members.items():
                name = prefix + key.replace(".", "_")
                value_type, text = (
                    ("string", value)
                    if type(value) is str
                    else _infer_type_and_text(value)
                )
                if value_type == "object":
                    objects.append(((*path, key), name + "_", value))
                elif is_free_form and text is not None:
                    value_type, text = _infer_free_form_type_and_text(text)
                names.append(name)
                types.append(value_type)
                texts.append(text)
        if with_paths:
            return (
                ".".join(names),
                ".".join(types),
                texts,
                [[*path, key] for path, _, keys in objects for key in keys],
            )
        if len(set(names)) < len(names):
            index_by_name = {
                names[i]: i
                for i in sorted(range(len(names)), key=lambda i: texts[i] is not None)
            }
            names, types, texts = (
                [column[i] for i in index_by_name.values()]
                for column in (names, types, texts)
            )
        return ".".join(names), ".".join(types), texts

    columns = {
        "names": pa.string(),
        "types": pa.string(),
        "texts": pa.list_(pa.string()),
    }
    if with_paths:
        columns["paths"] = pa.list_(pa.list_(pa.string()))
    return Extractor(pa.struct(columns), extract)


COMPACT_TEXT = Extractor(pa.string(), compact)
MEMBER_COUNT = Extractor(pa.int32(), len)


def exclude_keys(*keys: str) -> Extractor:
    """Extract the object as JSON, without the top-level ``keys``."""
    return Extractor(
        pa.string(),
        lambda document: compact(
            {key: document[key] for key in document if key not in keys}
        ),
    )


def select_key(key: str) -> Extractor:
    """Extract a JSON object containing only the top-level ``key``, or ``{}`` if it is missing."""
    return Extractor(
        pa.string(),
        lambda document: compact({key: document[key]} if key in document else {}),
    )


def _pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield ``texts`` in chunks, flushing once the row or byte limit is reached. Nulls become empty bytes."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1])
        if len(chunk) == _MAX_CHUNK_ROWS or chunk_bytes >= _MAX_CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _decode_json(convert: Callable, arrow_type: pa.DataType, text: Column) -> Column:
    """Parse ``text`` and apply ``convert`` to the result; null if it is not strict UTF-8 JSON.

    Decoded values are several times larger than their text, so results are yielded in small chunks to limit memory.
    """

    def decode_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse = Decoder().parse

        def decode_row(raw: bytes):
            try:
                return convert(parse(raw))
            except ValueError:
                return None

        for batch in batches:
            for chunk in _pieces(batch):
                yield pa.array(list(map(decode_row, chunk)), arrow_type)

    # Marked non-deterministic so the optimizer never duplicates the UDF call into a filter.
    return F.arrow_udf(decode_json, from_arrow_type(arrow_type)).asNondeterministic()(
        text.cast("binary")
    )


def _build_struct_extractor(extractors: Mapping[str, Extractor]) -> Extractor:
    extract_fns = [extractor.take for extractor in extractors.values()]
    return Extractor(
        pa.struct(
            [(name, extractor.arrow_type) for name, extractor in extractors.items()]
        ),
        lambda value: (
            tuple([extract(value) for extract in extract_fns])
            if type(value) is dict
            else None
        ),
    )


def decode_object(text: Column, extractors: Mapping[str, Extractor]) -> Column:
    """Decode a JSON object into a struct with one field per extractor; null if ``text`` is not a single object.

    For duplicate keys, the last value is used.
    """
    struct_extractor = _build_struct_extractor(extractors)
    return _decode_json(struct_extractor.take, struct_extractor.arrow_type, text)


def decode_list(
    text: Column, list_key: str, extractors: Mapping[str, Extractor]
) -> Column:
    """Decode a JSON array that is either top-level or wrapped in an object under ``list_key``.

    The struct is null for malformed JSON, its ``elements`` field is null if there is no such array, and
    an element is null if it is not an object.
    """
    extractor = _build_struct_extractor(extractors)

    def convert(value):
        is_wrapped = type(value) is dict
        elements = value.get(list_key) if is_wrapped else value
        return is_wrapped, (
            list(map(extractor.take, elements)) if type(elements) is list else None
        )

    return _decode_json(
        convert,
        pa.struct(
            [("wrapped", pa.bool_()), ("elements", pa.list_(extractor.arrow_type))]
        ),
        text,
    )


def merge_objects(*objects: Column) -> Column:
    """Merge JSON objects into one. Inputs must have disjoint keys and no surrounding whitespace."""
    members = (
        F.nullif(F.substr(obj, F.lit(2), F.length(obj) - 2), F.lit(""))
        for obj in objects
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
