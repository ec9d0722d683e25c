"""Geospatial jobs on event locations: geohash cells, regions, service areas and IP geolocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import geohash, sphere
from tallyfold.functions.addresses import ipv4_number
from tallyfold.operators import address_model, areas
from tallyfold.operators.events import filter_valid_coordinates, filter_has_project
from tallyfold.plans import inputs
from tallyfold.plans.geo import MAX_GEOHASH_LENGTH
from tallyfold.sinks.tables import write_and_read_back
from tallyfold.workspace import new_temp_path

MAX_SERVICE_AREAS = 16


def adaptive_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each project's geohash precision by event density: fine in dense areas, coarse in sparse ones.

    Returns one row per project and cell. A project's cells do not overlap, so each geolocated event counts once.
    """
    feed_df = filter_has_project(inputs.feed(spark, data_dir))
    events_df = inputs.once(
        feed_df, "project_id", "latitude", "longitude", "ip_address"
    )
    located_df = (
        inputs.load_address_index(spark, data_dir)
        .locate(events_df, MAX_GEOHASH_LENGTH)
        .filter("geo_source != 'none'")
    )
    return areas.build_adaptive_cells(located_df, MAX_GEOHASH_LENGTH)


def busy_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells with at least two installations into connected regions, so that maps can show towns.

    Returns one row per qualifying cell, with its region's size and id. The id is the region's minimum geohash.
    """
    events_df = inputs.once(
        filter_valid_coordinates(inputs.feed(spark, data_dir)),
        "latitude",
        "longitude",
        "installation_id",
    )
    cells_df = events_df.groupBy(
        geohash.encode(F.col("latitude"), F.col("longitude")).alias("cell")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("installation_id").alias("installations"),
    )
    regions_df = areas.connect_cells(
        cells_df.filter("installations >= 2").select("cell", "events")
    )
    return regions_df.select(
        "cell", "events", "region_id", "region_cells", "region_events"
    )


def location_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster event coordinates into up to 16 service areas, a dimension much coarser than a geohash.

    Writes each event's cluster to ``assignments``. Writes the centroids and their event counts to ``centres``
    and returns that table.
    """
    output = output or new_temp_path(spark, "service-areas")
    events_df = inputs.once(
        filter_valid_coordinates(inputs.feed(spark, data_dir)), "latitude", "longitude"
    )
    centroids = areas.learn_centres(events_df, MAX_SERVICE_AREAS) or [(0.0, 0.0, 1.0)]

    vectors_df = events_df.withColumns(
        sphere.unit_vector(F.col("latitude"), F.col("longitude"))
    )
    assignments_df = vectors_df.select(
        "event_id", areas.nearest_centre(centroids).alias("cluster_id")
    )
    assignments_df = write_and_read_back(assignments_df, f"{output}/assignments")

    centroid = F.get(F.lit([list(vector) for vector in centroids]), "cluster_id")
    cluster_sizes_df = assignments_df.groupBy("cluster_id").agg(
        F.count("*").alias("events")
    )
    centroids_df = cluster_sizes_df.withColumns(
        sphere.vector_to_coordinates(centroid[0], centroid[1], centroid[2])
    )
    return write_and_read_back(
        centroids_df.select("cluster_id", "latitude", "longitude", "events"),
        f"{output}/centres",
    )


def learn_address_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an IP geolocation model on events that also have coordinates, to fill gaps in the IP address database.

    The saved ``model`` is trained on all arrival days except the last, which is held out. Returns the held-out
    events that have an IPv4 address, each with its predicted location.
    """
    output = output or new_temp_path(spark, "address-model")
    feed_df = inputs.feed(spark, data_dir)
    is_holdout = F.col("arrived_at") >= inputs.get_last_day_start(feed_df)
    ipv4_events_df = feed_df.withColumn(
        "address", ipv4_number(F.col("ip_address"))
    ).filter("address IS NOT NULL")

    training_df = inputs.once(
        filter_valid_coordinates(ipv4_events_df.filter(~is_holdout)),
        "address",
        "latitude",
        "longitude",
    )
    model_df = write_and_read_back(address_model.fit(training_df), f"{output}/model")
    holdout_df = inputs.once(ipv4_events_df.filter(is_holdout), "ip_address", "address")
    return address_model.predict(model_df, holdout_df).drop("address")
