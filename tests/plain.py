"""Unoptimized pure-Python reference implementation of the library, written independently of its Spark expressions."""

import ipaddress
import json
import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cached_property
from typing import NamedTuple

MALFORMED = object()
AGGREGATIONS = ("min", "max", "avg", "sum", "count", "approx_count_distinct")
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
NOISE_FIELDS = {
    "geolocation",
    "ipaddress",
    "processordate",
    "processorlatency",
    "timestamp",
    "identity_installationid",
    "identity_applicationid",
}


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def compute_statistics(values) -> tuple:
    values = [float(value) for value in values if value is not None]
    if not values:
        return None, None, None, None, 0
    return (
        min(values),
        max(values),
        math.fsum(values) / len(values),
        math.fsum(values),
        len(values),
    )


def distinct(values) -> int:
    return len(set(values) - {None})


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text,
            parse_constant=reject_constant,
            parse_float=lambda t: None if math.isinf(float(t)) else float(t),
        )
    except (ValueError, TypeError):
        return MALFORMED


def parse_payload(payload: bytes) -> list | None:
    value = parse(payload)
    value = value.get("data") if isinstance(value, dict) else value
    return value if isinstance(value, list) else None


def event_time(text) -> datetime | None:
    match = (
        re.match(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)", text, re.ASCII)
        if isinstance(text, str)
        else None
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def minute(time: datetime) -> datetime:
    return time.replace(second=0, microsecond=0)


def bucket(time: datetime) -> datetime:
    return minute(time).replace(minute=time.minute - time.minute % 5)


def hour(time: datetime) -> datetime:
    return minute(time).replace(minute=0)


def number(text: str | None) -> float | None:
    stripped = re.sub(r"[dDfF]\Z", "", (text or "").strip("".join(map(chr, range(33)))))
    try:
        if re.fullmatch(r"[+-]?0[xX][0-9a-fA-F.]+[pP][+-]?[0-9]+", stripped):
            return float.fromhex(stripped)
        return (
            float(stripped)
            if set(stripped) <= set("0123456789+-.eE")
            and math.isfinite(float(stripped))
            else None
        )
    except (ValueError, OverflowError):
        return None


def format_double(value: float) -> str:
    if value == 0 or 0.001 <= abs(value) < 10_000_000:
        return repr(value)
    normalized = Decimal(repr(abs(value))).normalize()
    first_digit, *fraction_digits = map(str, normalized.as_tuple().digits)
    return f"{'-' if value < 0 else ''}{first_digit}.{''.join(fraction_digits) or 0}E{normalized.adjusted()}"


def is_number(value) -> bool:
    return type(value) in (int, float)


def infer_type(value) -> str:
    if type(value) is int:
        return "bigint" if value in range(-(2**63), 2**63) else "decimal"
    return {
        float: "double",
        bool: "boolean",
        list: "array",
        str: "string",
        dict: "object",
    }.get(type(value), "null")


def to_text(value) -> str | None:
    if value is None or isinstance(value, dict):
        return None
    if isinstance(value, float):
        return format_double(value)
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def is_noise_field(name: str) -> bool:
    return ascii_lower(name) in NOISE_FIELDS or ascii_lower(name).startswith(
        "geolocation_"
    )


def is_dynamic_field(name: str) -> bool:
    return not is_noise_field(name) and name not in (
        "ProjectId",
        "EventDate",
        "TargetId",
        "Identity_UserId",
        "Geohash",
    )


def point(latitude, longitude) -> tuple[float, float] | None:
    if (
        is_number(latitude)
        and is_number(longitude)
        and -90 <= latitude <= 90
        and -180 <= longitude <= 180
    ):
        return float(latitude), float(longitude)
    return None


def coordinates(row) -> tuple[float, float] | None:
    return row.geolocation and point(**row.geolocation)


def metadata(row) -> dict:
    entries = filter(None, row.metadata or [])
    return {
        entry["meta_key"]: entry["meta_value"]
        for entry in entries
        if entry["meta_key"] is not None
    }


def geohash(location, length: int = 6) -> str | None:
    if location is None:
        return None
    bounds, bits = [[-90.0, 90.0], [-180.0, 180.0]], ""
    for bit_index in range(5 * length):
        axis = 1 - bit_index % 2
        midpoint = sum(bounds[axis]) / 2
        in_upper_half = location[axis] >= midpoint
        bounds[axis][not in_upper_half] = midpoint
        bits += "01"[in_upper_half]
    return "".join(
        GEOHASH_ALPHABET[int(bits[start : start + 5], 2)]
        for start in range(0, len(bits), 5)
    )


def cell_centre(cell: str) -> tuple[float, float]:
    bounds = [[-90.0, 90.0], [-180.0, 180.0]]
    for bit_index, bit in enumerate(
        "".join(f"{GEOHASH_ALPHABET.index(char):05b}" for char in cell)
    ):
        axis = 1 - bit_index % 2
        bounds[axis][bit == "0"] = sum(bounds[axis]) / 2
    return sum(bounds[0]) / 2, sum(bounds[1]) / 2


def chord_distance(a, b) -> float:
    def to_unit_vector(location):
        lat, lon = map(math.radians, location)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return math.dist(to_unit_vector(a), to_unit_vector(b))


def distance_km(a, b) -> float:
    return 2 * 6371 * math.asin(min(1, chord_distance(a, b) / 2))


def connected_components(nodes, edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes) | set(neighbours)
    components = []
    while unvisited:
        frontier = {unvisited.pop()}
        component = set(frontier)
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
            component |= frontier
        unvisited -= component
        components.append(component)
    return components


def parse_ip_address(text, version: int) -> int | None:
    if not isinstance(text, str) or (version == 6 and set(text) & set(".%")):
        return None
    try:
        return int(
            (ipaddress.IPv4Address if version == 4 else ipaddress.IPv6Address)(text)
        )
    except ValueError:
        return None


class Blocks:
    def __init__(self, rows, version: int):
        self.version = version
        self.bits = 32 if version == 4 else 128
        self.by_prefix = {}
        for row in sorted(rows, key=lambda row: row.network):
            address_text, _, prefix_length = row.network.partition("/")
            network_address = parse_ip_address(address_text, version)
            if (
                network_address is not None
                and re.fullmatch("0|[1-9][0-9]*", prefix_length)
                and int(prefix_length) <= self.bits
            ):
                self.by_prefix.setdefault(
                    (network_address, self.bits - int(prefix_length)), row
                )

    def find(self, text):
        address = parse_ip_address(text, self.version)
        if address is None:
            return None
        prefixes = (
            (address >> host_bits << host_bits, host_bits)
            for host_bits in range(self.bits + 1)
        )
        return next(
            (self.by_prefix[prefix] for prefix in prefixes if prefix in self.by_prefix),
            None,
        )

    def point(self, text):
        block = self.find(text)
        return block and point(block.latitude, block.longitude)


class Project:
    def __init__(self, row):
        entries = [
            entry
            for entry in row.metrics or []
            if entry and entry["field_name"] is not None
        ]
        self.listed = set(row.dimensions or [])
        self.keys = {entry["field_name"] for entry in entries}
        self.fields = {f"Metadata_{key}" for key in self.keys}
        self.requests = {
            (entry["field_name"], entry["aggregation_type"])
            for entry in entries
            if entry["field_name"] and entry["aggregation_type"] in AGGREGATIONS
        }

    def metrics(self, schema: dict) -> list[str]:
        return [
            n
            for n, t in schema.items()
            if is_dynamic_field(n)
            and t in ("bigint", "double")
            and n not in self.fields
        ]

    def dimensions(self, schema: dict) -> list[str]:
        reserved_names = self.fields | self.keys
        return [
            n
            for n, t in schema.items()
            if is_dynamic_field(n)
            and t not in ("bigint", "double")
            and n not in reserved_names
        ]

    def dimension_columns(self, schema: dict) -> dict[str, str]:
        agg_columns = self.aggregate_columns(schema)
        return {
            f"{name}.dimension" if name in agg_columns else name: schema[name]
            for name in self.dimensions(schema)
        }

    def columns(self, schema: dict) -> dict[str, str]:
        fixed_columns = {"EventDate": "timestamp", "Geohash": "string"}
        return (
            fixed_columns
            | self.dimension_columns(schema)
            | self.aggregate_columns(schema)
        )

    def aggregate_columns(self, schema: dict) -> dict[str, str]:
        columns = {
            f"approx_count_distinct({name})": "bigint"
            for name in ("Identity_UserId", "TargetId")
        }
        for name in self.metrics(schema):
            columns |= {
                f"{aggregation}({name})": schema[name]
                for aggregation in ("min", "max", "sum")
            }
            columns |= {f"avg({name})": "double", f"count({name})": "bigint"}
        for key, aggregation in self.requests:
            columns[f"{aggregation}(Metadata_{key})"] = (
                "bigint" if "count" in aggregation else "double"
            )
        return columns


class EventField(NamedTuple):
    path: tuple
    name: str
    type: str
    value: object


def _flatten_fields(value: dict, path=()):
    for key, child in value.items():
        if path[:1] == ("Metadata",) and to_text(child) is not None:
            numeric_value = number(to_text(child))
            child = to_text(child) if numeric_value is None else numeric_value
        yield EventField(
            (*path, key),
            "_".join((*path, key)).replace(".", "_"),
            infer_type(child),
            child,
        )
        if isinstance(child, dict):
            yield from _flatten_fields(child, (*path, key))


class Event:
    def __init__(self, value: dict, row, position: int | None = None):
        self.value = value
        self.row = row
        self.position = position
        self.project = (
            str(value["ProjectId"]) if type(value.get("ProjectId")) is int else None
        )
        self.time = event_time(value.get("EventDate"))
        self.bucket = self.time and bucket(self.time)
        self.batch = minute(row.arrived_at)
        self.day = row.arrived_at.date()
        self.latency = self.number_at("Latency")
        self.coordinates = point(
            self.at("Geolocation", "Latitude"), self.at("Geolocation", "Longitude")
        )
        self.target = f"rollup-{self.project}-{self.day:%Y%m%d}"

    def at(self, *path):
        value = self.value
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def number_at(self, *path) -> float | None:
        return float(self.at(*path)) if is_number(self.at(*path)) else None

    @cached_property
    def members(self) -> list[EventField]:
        return list(_flatten_fields(self.value))

    @cached_property
    def leaves(self) -> list[EventField]:
        return [field for field in self.members if field.type not in ("null", "object")]

    @cached_property
    def fields(self) -> dict:
        """Non-null values by flattened name. On a name collision, use the deepest path, then the last occurrence."""
        return {
            leaf.name: leaf.value
            for leaf in sorted(self.leaves, key=lambda leaf: len(leaf.path))
        }

    def read(self, name: str, field_type: str | None):
        value = self.fields.get(name)
        if field_type == "string":
            return to_text(value)
        if field_type == "double" and is_number(value):
            return float(value)
        return (
            value
            if infer_type(value) == field_type
            or (infer_type(value), field_type) == ("bigint", "decimal")
            else None
        )

    def location(self, blocks: Blocks):
        return self.coordinates or blocks.point(self.at("IPAddress"))


def decode_record_events(records) -> list[Event]:
    return [
        Event(element, record, position)
        for record in records
        for position, element in enumerate(parse_payload(record.payload) or [], 1)
        if isinstance(element, dict)
    ]


def resolve_common_type(types: set) -> str | None:
    leaf_types = types - {"null", "object"}
    if not leaf_types:
        return None if "object" in types else "string"
    if len(leaf_types) == 1:
        return next(iter(leaf_types))
    if leaf_types <= {"bigint", "decimal", "double"}:
        return "double" if "double" in leaf_types else "decimal"
    return "string"


def schema(events) -> dict[str, str]:
    fields_by_name = group_by(
        (field for event in events for field in event.members), lambda field: field.name
    )
    types = {
        name: resolve_common_type({field.type for field in fields})
        for name, fields in fields_by_name.items()
    }
    return {name: field_type for name, field_type in types.items() if field_type}


def pinned_schema(events) -> dict[str, str]:
    first_batch = min(event.batch for event in events)
    return schema(event for event in events if event.batch == first_batch)


def group_by_project(events) -> dict:
    return group_by(events, lambda event: event.project)


def group_by_project_day(events) -> dict:
    return group_by(events, lambda event: (event.project, event.day))


def label(dimensions: dict) -> str:
    return "|".join(
        f"{name}={value}"
        for name, value in sorted(dimensions.items())
        if value is not None
    )


class TypedEvent(NamedTuple):
    """An event with a valid timestamp, with its dimensions and metrics read using a rollup's schema."""

    event: Event
    schema: dict
    geohash: str | None
    dimensions: dict
    metrics: dict

    @property
    def document(self) -> tuple:
        return (
            self.event.project,
            self.event.batch,
            self.event.bucket,
            self.geohash,
            *self.dimensions.values(),
        )

    @property
    def dims(self) -> str:
        return label({**self.dimensions, "Geohash": self.geohash})


def build_typed_events(data, event_groups: dict, infer_schema) -> list[TypedEvent]:
    typed_events = []
    for events in event_groups.values():
        field_types, project = infer_schema(events), data.projects[events[0].project]
        dimensions, metrics = project.dimensions(field_types), project.metrics(
            field_types
        )
        typed_events += [
            TypedEvent(
                event,
                field_types,
                geohash(event.location(data.blocks)),
                {
                    name: to_text(event.read(name, field_types[name]))
                    for name in dimensions
                },
                {name: event.read(name, field_types[name]) for name in metrics},
            )
            for event in events
            if event.time
        ]
    return typed_events


def metric_rows(
    typed_events: list[TypedEvent], key, keep_empty: bool = False
) -> list[tuple]:
    """Group metric values by ``key(typed_event, metric_name)`` and return (*key, min, max, avg, sum, count) rows."""
    values_by_key = defaultdict(list)
    for typed_event in typed_events:
        for name, value in typed_event.metrics.items():
            if keep_empty or value is not None:
                values_by_key[key(typed_event, name)].append(value)
    return [
        (*group_key, *compute_statistics(values))
        for group_key, values in values_by_key.items()
    ]
