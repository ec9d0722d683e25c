"""An IPv4 geolocation model trained on events that have both an address and coordinates.

Providers allocate addresses in blocks that serve one area. The model stores a location for every observed
prefix at several prefix lengths, and predicts by longest-prefix match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import addresses, geohash, sphere
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize

PREFIX_LENGTHS = (0, 8, 12, 14, 16, 18, 19, 20, 21, 22, 23, 24, 26, 32)

_VOTE_CELL_LENGTH = 3
_PREFIX = ["prefix_length", "first_address"]


def _with_prefixes(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("prefix_length", F.explode(F.lit(list(PREFIX_LENGTHS))))
    return exploded.withColumn(
        "first_address",
        addresses.ipv4_block_start(F.col("address"), F.col("prefix_length")),
    )


def fit(events: DataFrame) -> DataFrame:
    """Fit the model on ``address``, ``latitude`` and ``longitude``. The result can be used as ``ip4_blocks``.

    A prefix's location is the mean position within the geohash cell that has the most of its distinct addresses.
    Voting by address keeps roaming users and single high-volume devices from skewing it toward an empty area.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    observations = events.groupBy(
        "address", geohash.encode(latitude, longitude, _VOTE_CELL_LENGTH).alias("cell")
    ).agg(
        F.count("*").alias("events"),
        *(
            F.avg(component).alias(axis)
            for axis, component in sphere.unit_vector(latitude, longitude).items()
        ),
    )
    votes = (
        _with_prefixes(observations)
        .groupBy(*_PREFIX, "cell")
        .agg(
            F.count("*").alias("addresses"),
            *(F.sum(column).alias(column) for column in ("events", "x", "y", "z")),
        )
    )
    top_cells = votes.groupBy(_PREFIX).agg(
        F.max(F.struct("addresses", "events", "cell", "x", "y", "z")).alias("best")
    )
    coordinates = sphere.vector_to_coordinates(
        F.col("best.x"), F.col("best.y"), F.col("best.z")
    )
    network = addresses.ipv4_network(F.col("first_address"), F.col("prefix_length"))
    return top_cells.withColumns(
        {"network": network, **coordinates, "addresses": F.col("best.addresses")}
    ).drop("best")


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add the predicted ``latitude`` and ``longitude`` of each ``address``. Returns no rows if the model is empty."""
    prefix_lookup = LookupTable(
        model.select(*_PREFIX, "latitude", "longitude"), _PREFIX
    )
    predictions = (
        prefix_lookup.join(_with_prefixes(df.select("address").distinct()))
        .groupBy("address")
        .agg(
            *(
                F.max_by(column, "prefix_length").alias(column)
                for column in ("latitude", "longitude")
            )
        )
    )
    return LookupTable(materialize(predictions, "address-points"), ["address"]).join(df)
