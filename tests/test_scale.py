"""Tests for query plans and for the large-input and data-skew code paths, forced on small datasets."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfold.functions import json_text
from tallyfold.operators.components import find_component_roots
from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.ranking import rank_values
from tallyfold.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    with_group_aggregates,
)
from tallyfold.plans import aggregates, audience, fields, geo, ingest, rollups, store
from tests import odd_rows, plain
from tests.dataset import assert_job_matches_sql, assert_rows_equal

NO_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", False)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def create_skewed_df(spark):
    return spark.range(0, 6000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key"
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, capsys):
    lookup_df = spark.range(40).selectExpr("id AS key", "repeat('x', 100) AS name")
    assert "BroadcastHashJoin" in get_query_plan(
        LookupTable(lookup_df, ["key"]).join(create_skewed_df(spark)), capsys
    )
    configure(BROADCAST_LIMIT_SETTING, 4000)
    assert "Broadcast" not in get_query_plan(
        LookupTable(lookup_df, ["key"]).join(create_skewed_df(spark)), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_splits_skewed_key_and_matches_regular_join(
    spark, configure, no_broadcast, how
):
    configure(*NO_COALESCING)
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(40).selectExpr("id AS key", "hex(id) AS name")
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed_df, how)
    assert_rows_equal(
        joined_df,
        map(
            tuple,
            skewed_df.join(lookup_df, "key", how).select(joined_df.columns).collect(),
        ),
    )
    assert max_partition_rows(joined_df) < 2000


def test_group_aggregates_split_skewed_group_across_partitions(
    spark, configure, no_broadcast
):
    configure(*NO_COALESCING)
    skewed_df = create_skewed_df(spark)
    groups = plain.group_by(skewed_df.collect(), lambda row: row.key).values()
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], "id", size=(F.sum, F.lit(1)), first=(F.min, "id")
    )
    expected = [(row.id, len(group), group[0].id) for group in groups for row in group]
    assert_rows_equal(aggregated_df.select("id", "size", "first"), expected)
    assert max_partition_rows(aggregated_df) < 1000


def test_group_aggregates_and_identity_stitching_avoid_broadcast(
    spark, make_data, capsys
):
    aggregated_df = with_group_aggregates(
        create_skewed_df(spark), ["key"], "id", first=(F.min, "id")
    )
    assert "Broadcast" not in get_query_plan(aggregated_df, capsys)
    sign_ins = [
        odd_rows.make_feed_row(installation_id=name, user_id=user)
        for name, user in (("a", 1), ("b", 1), ("c", 2))
    ]
    identities_df = audience.identity_stitching(
        spark, make_data(app_events=sign_ins).path
    )
    assert_rows_equal(
        identities_df,
        [("7", "a", "a", 2, 1), ("7", "b", "a", 2, 1), ("7", "c", "c", 1, 1)],
    )
    assert "Broadcast" not in get_query_plan(identities_df, capsys)


def test_ranks_are_continuous_across_range_partitions(spark, configure):
    configure(*NO_COALESCING)
    skewed_df = create_skewed_df(spark).selectExpr(
        "nullif(key, 1) AS key", "id % 700 AS value"
    )
    expected = []
    for key, group in plain.group_by(skewed_df.collect(), lambda row: row.key).items():
        values, counts = zip(
            *sorted(Counter(row.value for row in group).items()), strict=True
        )
        offsets = itertools.accumulate(counts[:-1], initial=0)
        expected += [
            (key, *ranked, len(group))
            for ranked in zip(values, counts, offsets, strict=True)
        ]
    assert_rows_equal(rank_values(skewed_df, ["key"], "value"), expected)


def test_finds_connected_components_spanning_multiple_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    node_ids = random.Random(5).sample(range(1000), 60)
    graphs = {
        "chain": list(itertools.pairwise(node_ids)),
        "hub": [(500, node) for node in node_ids] + [(2000, 2001)] * 2,
    }
    edges = [
        (graph, *edge) for graph, graph_edges in graphs.items() for edge in graph_edges
    ]
    expected = [
        (graph, node, min(component))
        for graph, graph_edges in graphs.items()
        for component in plain.connected_components([], graph_edges)
        for node in component - {min(component)}
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "graph string, source int, target int"), ["graph"]
    )
    assert_rows_equal(roots_df.select("graph", "node", "root"), expected)


def test_ip_lookup_matches_sql_without_broadcast(spark, data, no_broadcast):
    assert_job_matches_sql(geo.geo_ip_lookup, spark, data)


def test_events_not_needing_ip_lookup_are_not_shuffled(spark, no_broadcast):
    blocks_df = spark.sql(
        "SELECT '9.0.0.0/8' AS network, 1d AS latitude, 2d AS longitude"
    )
    events_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id div 100 AS origin",
        "if(id % 3 = 0, 5d, NULL) AS latitude",
        "5d AS longitude",
        "if(id % 3 = 1, 'no address', '9.0.0.1') AS ip_address",
    )
    located = (
        AddressIndex(blocks_df)
        .locate(events_df)
        .select("geo_source", "origin", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.geo_source for row in located) == {
        "coordinates": 200,
        "none": 200,
        "ip": 200,
    }
    # Unshuffled rows share an output partition only with rows from the same input partition.
    for partition_rows in plain.group_by(located, lambda row: row[2]).values():
        assert (
            len(
                {
                    "shuffled" if row.geo_source == "ip" else row.origin
                    for row in partition_rows
                }
            )
            == 1
        )


def test_extracts_events_from_deeply_nested_json(spark, make_data):
    nested_json = "[" * 12_000 + '"\\u00e9",1.5' + "]" * 12_000
    payload = odd_rows.wrap_in_envelope(
        f'{{"ProjectId":7,"Deep":{nested_json}}}', odd_rows.event(8)
    )
    # The second and third payloads are intentionally malformed.
    records = [
        odd_rows.record(text)
        for text in (payload, payload[:-1], payload.replace("1.5", "1٧"))
    ]
    events_df = ingest.explode_events(spark, make_data(stream_records=records).path)
    assert_rows_equal(
        events_df.selectExpr("project_id", "length(event_json)"),
        [("7", 24_030), ("8", 49)],
    )


def test_json_decoding_keeps_python_worker_memory_bounded(spark):
    extractors = {
        "filler": json_text.Extractor(pa.string(), lambda _: "x" * 4000),
        "held": json_text.Extractor(pa.int64(), lambda _: pa.total_allocated_bytes()),
    }
    json_df = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "to_json(struct(id)) AS text"
    )
    decoded_df = json_df.select(
        json_text.decode_object(F.col("text"), extractors).alias("found")
    )
    output_size, memory_growth = decoded_df.selectExpr(
        "sum(length(found.filler))", "max(found.held) - min(found.held)"
    ).first()
    assert output_size == 40_000_000 and memory_growth < output_size / 8


def test_multi_page_schema_rolls_up_without_broadcast(spark, make_data, no_broadcast):
    rng = random.Random(6)
    metadata = [
        {f"m{n}": str(rng.randrange(99)) for n in rng.sample(range(50), size)}
        for size in range(30)
    ]
    bodies = [
        odd_rows.event(rng.choice([7, 8]), Kind=rng.choice("ab"), Metadata=pairs)
        for pairs in metadata
    ]
    projects = [
        odd_rows.project("7", metrics=[("m49", "approx_count_distinct")]),
        odd_rows.project("8"),
    ]
    data = make_data(
        event_lines=list(map(odd_rows.line, [*bodies, odd_rows.event()])),
        projects=projects,
    )
    typed_events = plain.build_typed_events(
        data, plain.group_by_project(data.line_events), plain.schema
    )
    expected = plain.metric_rows(
        typed_events,
        lambda r, name: (r.event.project, r.event.bucket, r.dims, name),
        keep_empty=True,
    )
    assert_rows_equal(rollups.rollup_dynamic(spark, data.path), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingest.explode_events,
        ingest.event_accounting,
        fields.flatten_events,
        rollups.rollup_configured_dimensions,
    ],
)
def test_json_is_decoded_in_single_arrow_udf_pass(spark, data, capsys, job):
    assert re.findall(
        r"^\(\d+\) (\w+Python\w*)", get_query_plan(job(spark, data.path), capsys), re.M
    ) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "job",
    [geo.geo_coverage, aggregates.rollup_declared_wide, aggregates.rollup_typed_table],
)
def test_columnar_feed_plans_avoid_python_udfs_and_nested_loop_joins(
    spark, data, capsys, job
):
    assert not re.search(
        "Python|NestedLoop|Cartesian|SinglePartition",
        get_query_plan(job(spark, data.path), capsys),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data, capsys):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(aggregates.agg_approx_distinct(spark, data.path), capsys),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "project_id",
        "event_date",
        "user_id",
        "target_id",
    ]
    pushed_filters = re.findall(
        "PushedFilters: (.*)",
        get_query_plan(store.store_heatmap(spark, data.path), capsys),
    )
    assert pushed_filters and all(
        "EqualTo(metric,Latency)" in filters for filters in pushed_filters
    )


def test_reusable_address_index_does_not_count_ip_blocks(spark, monkeypatch):
    blocks_df = spark.sql(
        "SELECT explode(array('10.0.0.0/24', 'junk', NULL)) AS network, 1D AS latitude, 2D AS longitude"
    )
    monkeypatch.setattr(
        blocks_df,
        "count",
        lambda: pytest.fail("the blocks were read just to be counted"),
    )
    events_df = spark.sql(
        "SELECT explode(array('10.0.0.7', '10.0.1.7', NULL)) AS ip_address"
    )
    resolved_df = (
        AddressIndex(blocks_df, reusable=True)
        .resolve(events_df)
        .select("ip_address", "network")
    )
    assert_rows_equal(
        resolved_df, [("10.0.0.7", "10.0.0.0/24"), ("10.0.1.7", None), (None, None)]
    )
