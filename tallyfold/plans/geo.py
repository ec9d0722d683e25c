"""Jobs that geolocate events and measure geolocation coverage and accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import geohash, sphere
from tallyfold.functions.fields import GEOHASH_FIELD
from tallyfold.functions.json_text import merge_objects, select_key, exclude_keys
from tallyfold.functions.statistics import most_frequent
from tallyfold.operators import events, locations
from tallyfold.operators.ranking import rank_values
from tallyfold.plans import inputs
from tallyfold.sinks.tables import write_and_read_back
from tallyfold.sources.tables import load
from tallyfold.workspace import new_temp_path, staged

MAX_GEOHASH_LENGTH = 8

_LOCATION_COLUMNS = ("latitude", "longitude", "ip_address")


def geo_blocks_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate a new IPv4 database before it is used, and publish it as numeric ranges.

    Writes the valid ``blocks`` and a ``quarantine``. Returns one row per network, with its status, address
    range and parent block.
    """
    output = output or new_temp_path(spark, "address-blocks")
    parsed = locations.parse_ipv4_blocks(load(spark, data_dir, "ip4_blocks"))
    valid = write_and_read_back(
        locations.with_parent_network(parsed.filter("first_address IS NOT NULL")),
        f"{output}/blocks",
    )
    malformed = write_and_read_back(
        parsed.filter("first_address IS NULL").select("network"), f"{output}/quarantine"
    )
    status = (
        F.when(F.isnull("first_address"), "malformed")
        .when(F.isnull("latitude"), "no_point")
        .otherwise("ok")
    )
    return valid.unionByName(malformed, allowMissingColumns=True).select(
        "network",
        status.alias("status"),
        "first_address",
        "last_address",
        "parent_network",
    )


def geohash_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's geohash and its ``[longitude, latitude]`` point, in the order maps expect.

    Returns one row per event; both values are null if its coordinates are missing or out of range.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return inputs.once(inputs.feed(spark, data_dir), "latitude", "longitude").select(
        "event_id",
        geohash.encode(latitude, longitude).alias("geohash"),
        F.when(
            geohash.is_valid_point(latitude, longitude), F.array(longitude, latitude)
        ).alias("lon_lat"),
    )


def geo_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's IPv4 address to its most specific block, and that block's coordinates and geohash.

    This is the fallback for events without coordinates. Returns one row per event, including unmatched events.
    """
    event_ips = inputs.once(inputs.feed(spark, data_dir), "ip_address")
    latitude = F.col("block_latitude")
    longitude = F.col("block_longitude")
    return (
        inputs.load_address_index(spark, data_dir)
        .resolve(event_ips)
        .select(
            "event_id",
            "network",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            geohash.encode(latitude, longitude).alias("geohash"),
        )
    )


def geo_ipv6_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each IPv6 address seen in events to its most specific block and that block's geohash.

    Returns one row per distinct address string (not normalized), with its event count.
    """
    candidates = load(spark, data_dir, "app_events").filter(
        F.col("ip_address").contains(":")
    )
    address_counts = candidates.groupBy("ip_address").agg(F.count("*").alias("events"))
    resolved = locations.Ipv6Index(load(spark, data_dir, "ip6_blocks")).resolve(
        address_counts
    )
    block_geohash = geohash.encode(F.col("block.latitude"), F.col("block.longitude"))
    return resolved.select(
        "ip_address", "events", "block.network", block_geohash.alias("geohash")
    )


def geo_dual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each event by its coordinates, falling back to its IPv4 or IPv6 address.

    Mobile networks are often IPv6-only, so an IPv4 database cannot locate their users. Returns one row per
    event, with its ``geo_source``, the ``network`` if one was looked up, its coordinates and its geohash.
    """
    index = locations.AddressIndex(
        load(spark, data_dir, "ip4_blocks"), load(spark, data_dir, "ip6_blocks")
    )
    located = index.locate(inputs.feed(spark, data_dir))
    return inputs.once(
        located, "geo_source", "network", "latitude", "longitude", "geohash"
    )


def geo_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geolocate each JSON event by its coordinates, falling back to its IP address.

    Writes ``events`` with a Geohash field added and valid coordinates rewritten as
    ``[longitude, latitude]``. Returns one row per event, with its location and ``geo_source``.
    """
    output = output or new_temp_path(spark, "enriched")
    raw_position = events.EventColumn("sent_position", select_key("Geolocation"))
    other_fields = events.EventColumn(
        "others", exclude_keys("Geolocation", GEOHASH_FIELD)
    )
    with staged(
        inputs.load_logged_events(
            spark, data_dir, *events.POSITION, raw_position, other_fields
        )
    ) as decoded:
        located = inputs.load_address_index(spark, data_dir).locate(decoded)
        point_json = F.to_json(
            F.struct(F.array("longitude", "latitude").alias("Geolocation"))
        )
        position_json = F.when(
            F.col("geo_source") == "coordinates", point_json
        ).otherwise(F.col("sent_position"))
        geohash_json = F.to_json(
            F.struct(F.col("geohash").alias(GEOHASH_FIELD)),
            {"ignoreNullFields": "false"},
        )
        columns = ["line_id", "geo_source", "latitude", "longitude", "geohash"]
        event_json = merge_objects(F.col("others"), position_json, geohash_json).alias(
            "event_json"
        )
        enriched = located.select(*columns, "arrived_at", event_json)
        return write_and_read_back(enriched, f"{output}/events").select(columns)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per project and day by geolocation source or failure reason.

    This distinguishes a gap in the IP database from an app that stopped sending coordinates. Each event is
    counted under one of six outcomes; ``cells`` is the number of distinct geohashes.
    """
    outcome_conditions = {
        "by_coordinates": "geo_source = 'coordinates'",
        "no_address": "coalesce(ip_address, '') = ''",
        "not_ipv4": "address IS NULL",
        "no_block": "network IS NULL",
        "no_point": "block_latitude IS NULL",
        "by_address": "true",
    }
    first_match = F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in outcome_conditions.items()
        )
    )
    located = inputs.load_address_index(spark, data_dir).locate(
        events.with_arrival_day(inputs.feed(spark, data_dir))
    )
    return (
        located.withColumn("outcome", first_match)
        .groupBy("project_id", "arrival_day")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_conditions
            ),
            F.count_distinct("geohash").alias("cells"),
        )
    )


def geo_ip_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the IP-derived location and the true coordinates, for events with both.

    This shows what map resolution the IP fallback can support. Returns one row per project, with the mean,
    exact median and 90th percentile error in kilometres, and how often both points share a geohash cell.
    """
    with_coordinates = inputs.once(
        events.filter_valid_coordinates(inputs.feed(spark, data_dir)),
        "project_id",
        *_LOCATION_COLUMNS,
    )
    matched = (
        inputs.load_address_index(spark, data_dir)
        .resolve(with_coordinates)
        .filter("block_latitude IS NOT NULL")
    )
    true_point = F.col("latitude"), F.col("longitude")
    block_point = F.col("block_latitude"), F.col("block_longitude")
    geohashed = matched.withColumns(
        {
            "true_cell": geohash.encode(*true_point),
            "block_cell": geohash.encode(*block_point),
        }
    )
    error = F.struct(
        sphere.distance_km(*true_point, *block_point).alias("km"),
        F.expr("true_cell = block_cell AS same_cell_6"),
        F.expr("left(true_cell, 4) = left(block_cell, 4) AS same_cell_4"),
    )
    ranked = rank_values(
        geohashed.select("project_id", error.alias("error")), ["project_id"], "error"
    )
    return ranked.groupBy("project_id").agg(
        F.expr("sum(copies) AS events"),
        F.expr("sum(error.km * copies) / sum(copies) AS mean_km"),
        F.expr("max(error.km) FILTER (WHERE 2 * before < group_size) AS median_km"),
        F.expr("max(error.km) FILTER (WHERE 10 * before < 9 * group_size) AS p90_km"),
        F.expr("sum(if(error.same_cell_6, copies, 0)) AS same_cell_6"),
        F.expr("sum(if(error.same_cell_4, copies, 0)) AS same_cell_4"),
    )


def geohash_precision_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and roll-up rows that each geohash length would produce, to help choose a precision.

    Returns one row per project and length from 1 to 8, including the cell with the most events.
    """
    bucketed = events.assign_time_buckets(
        events.filter_has_project(inputs.feed(spark, data_dir))
    )
    located = (
        inputs.load_address_index(spark, data_dir)
        .locate(bucketed, MAX_GEOHASH_LENGTH)
        .filter("geo_source != 'none'")
    )
    max_precision_counts = located.groupBy(
        "project_id", "geohash", F.struct("bucket_start", "event_type").alias("row")
    ).count()
    cell_counts = (
        max_precision_counts.withColumn(
            "geohash_length", F.explode(F.sequence(F.lit(1), F.lit(MAX_GEOHASH_LENGTH)))
        )
        .groupBy(
            "project_id",
            "geohash_length",
            F.left("geohash", "geohash_length").alias("cell"),
        )
        .agg(
            F.sum("count").alias("events"), F.count_distinct("row").alias("rollup_rows")
        )
    )
    return cell_counts.groupBy("project_id", "geohash_length").agg(
        F.count("*").alias("cells"),
        F.sum("rollup_rows").alias("rollup_rows"),
        most_frequent(F.col("cell"), F.col("events")).alias("busiest_cell"),
        F.max("events").alias("busiest_events"),
    )
