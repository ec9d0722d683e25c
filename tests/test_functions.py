"""Test column functions against pure-Python reference implementations on synthetic input."""

import ipaddress
import json
import math
import random
import struct

from pyspark.sql import functions as F

from tallyfold.functions import addresses, geohash, numbers, times
from tallyfold.plans.fields import flatten_events
from tests import odd_rows, plain
from tests.dataset import assert_rows_equal, to_tuples

GEOHASH_LENGTHS = range(1, geohash.MAX_LENGTH + 1)


def evaluate(spark, values: list, value_type: str, *functions) -> list[tuple]:
    """Apply each column function to each value and return one tuple of results per value, in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {value_type}"
    )
    result_columns = [
        function(F.col("value")).alias(f"result_{index}")
        for index, function in enumerate(functions)
    ]
    return [row[1:] for row in sorted(to_tuples(df.select("place", *result_columns)))]


def generate_mutations(seeds: list[str], alphabet: str, count: int) -> list[str]:
    rng = random.Random(3)

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )

    return [*seeds, *(mutate(rng.choice(seeds)) for _ in range(count))]


def test_geohash_matches_bisection_reference_at_every_length(spark):
    rng = random.Random(1)
    random_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    boundary_points = [
        plain.cell_centre(plain.geohash(point, rng.randrange(1, 12)))
        for point in random_points
    ]
    near_boundary_points = [
        tuple(math.nextafter(degrees, -math.inf) for degrees in point)
        for point in boundary_points
    ]
    invalid_points = [(1e308, -1e308), (-math.inf, math.inf), (math.nan, 0.0)]
    points = [
        *random_points,
        *boundary_points,
        *near_boundary_points,
        *invalid_points,
        *filter(None, odd_rows.COORDINATES),
    ]
    encoders = [
        lambda point, n=length: geohash.encode(point["north"], point["east"], n)
        for length in GEOHASH_LENGTHS
    ]
    expected = [
        tuple(plain.geohash(plain.point(*point), length) for length in GEOHASH_LENGTHS)
        for point in points
    ]
    assert (
        evaluate(spark, points, "struct<north: double, east: double>", *encoders)
        == expected
    )
    assert plain.geohash((57.64911, 10.40744), 11) == "u4pruydqqvj"


def test_parse_number_matches_reference(spark):
    texts = generate_mutations(
        [*odd_rows.NUMERIC_TEXTS, *odd_rows.NON_NUMERIC_TEXTS],
        "019.eEpPxXdDfF+- \0_a",
        3000,
    )
    assert evaluate(spark, texts, "string", numbers.parse_number) == [
        (plain.number(text),) for text in texts
    ]


def test_doubles_are_formatted_with_shortest_representation(spark):
    rng = random.Random(2)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000))
    values = [
        0.0,
        -0.0,
        2e23,
        1e7,
        9999999.0,
        1e-3,
        9.99e-4,
        *filter(math.isfinite, random_doubles),
    ]
    assert evaluate(spark, values, "double", numbers.double_text) == [
        (plain.format_double(value),) for value in values
    ]


def test_event_times_and_buckets(spark):
    texts = generate_mutations(
        [text for text in odd_rows.DATES if text], "012369-:T Z٣", 2000
    )
    actual = evaluate(
        spark,
        texts,
        "string",
        times.event_time,
        lambda text: times.bucket_start(times.event_time(text)),
    )
    assert actual == [
        (time, time and plain.bucket(time)) for time in map(plain.event_time, texts)
    ]


def test_ip_address_parsing_matches_standard_library(spark):
    seeds = [
        *filter(None, odd_rows.ADDRESSES),
        ipaddress.IPv6Address("2001:db8::1").exploded,
    ]
    texts = generate_mutations(seeds, "0125fg.: ", 3000)
    actual = evaluate(
        spark, texts, "string", addresses.ipv4_number, addresses.ipv6_bits
    )
    assert [(v4, v6 and int(v6, 2)) for v4, v6 in actual] == [
        (plain.parse_ip_address(t, 4), plain.parse_ip_address(t, 6)) for t in texts
    ]


def test_flatten_events_handles_arbitrary_nesting_and_whitespace(spark, make_data):
    rng = random.Random(4)
    keys = ["a", "b", "a.b", "a_b", "", "Metadata", "é\0", '"']
    leaf_values = [
        None,
        True,
        0,
        -(2**63),
        2**63,
        1.0,
        1e-9,
        "",
        " 12 ",
        "x\ny",
        [],
        [{"k": 1}],
    ]

    def generate_document(depth: int) -> dict:
        return {
            key: (
                generate_document(depth - 1)
                if depth and rng.random() < 0.4
                else rng.choice(leaf_values)
            )
            for key in rng.sample(keys, rng.randrange(4))
        }

    bodies = [
        json.dumps(generate_document(5), ensure_ascii=n % 2 == 0, indent=n % 3 or None)
        for n in range(400)
    ]
    data = make_data(event_lines=list(map(odd_rows.line, bodies)))
    expected = [
        (
            event.row.line_id,
            leaf.name,
            len(leaf.path),
            leaf.type,
            plain.to_text(leaf.value),
        )
        for event in data.line_events
        for leaf in event.leaves
    ]
    assert_rows_equal(flatten_events(spark, data.path), expected)


def test_flatten_events_tolerates_pathological_json(spark, make_data):
    bodies = [
        '{"a":' * 300 + "1" + "}" * 300,
        '{"b":' + "9" * 6000 + "}",
        '{"c":"\\ud800"}',
        "[" * 100_000,
    ]
    flattened_df = flatten_events(
        spark, make_data(event_lines=list(map(odd_rows.line, bodies))).path
    )
    assert_rows_equal(
        flattened_df.select("depth", "field_text"),
        [(300, "1"), (1, "9" * 6000), (1, "?")],
    )
