"""Geolocate events by their own coordinates, falling back to an IP address block lookup."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import addresses, geohash
from tallyfold.operators.skew import LookupTable, estimate_total_bytes
from tallyfold.workspace import materialize

_PAGE_BITS = 12
_PAGES = 1 << (addresses.IPV4_BITS - _PAGE_BITS)
_RANGE_BYTES = 64


def _nullify_invalid_coordinates(blocks: DataFrame) -> DataFrame:
    is_valid = geohash.is_valid_point(F.col("latitude"), F.col("longitude"))
    return blocks.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("latitude", "longitude")}
    )


def parse_ipv4_blocks(blocks: DataFrame) -> DataFrame:
    """Add ``prefix_length``, ``first_address`` and ``last_address``; the last two are null for a malformed network."""
    network = F.col("network")
    address = F.col("address")
    length = F.col("prefix_length")
    # Emit the parsed fields through a generator so that filter pushdown cannot duplicate the parsing regexes.
    cidr_fields = F.struct(
        addresses.ipv4_number(addresses.network_address(network)).alias("address"),
        addresses.network_prefix_length(network, addresses.IPV4_BITS).alias(
            "prefix_length"
        ),
    )
    block_start = F.when(
        addresses.ipv4_block_start(address, length) == address, address
    )
    return (
        _nullify_invalid_coordinates(blocks)
        .select("*", F.inline(F.array(cidr_fields)))
        .withColumns(
            {
                "first_address": block_start,
                "last_address": block_start + addresses.ipv4_block_size(length) - 1,
            }
        )
        .drop("address")
    )


def with_parent_network(parsed_blocks: DataFrame) -> DataFrame:
    """Add ``parent_network``: the smallest other valid block that contains each block, or null if there is none."""
    parent_lengths = F.when(
        F.col("prefix_length") > 0, F.sequence(F.lit(0), F.col("prefix_length") - 1)
    )
    candidates = parsed_blocks.withColumn(
        "parent_length", F.explode_outer(parent_lengths)
    ).withColumn(
        "parent_start",
        addresses.ipv4_block_start(F.col("first_address"), F.col("parent_length")),
    )
    parents = parsed_blocks.select(
        F.col("first_address").alias("parent_start"),
        F.col("prefix_length").alias("parent_length"),
        F.col("network").alias("parent_network"),
    )
    matched_length = F.when(F.isnotnull("parent_network"), F.col("parent_length"))
    return (
        LookupTable(parents, ["parent_start", "parent_length"])
        .join(candidates, "left")
        .groupBy(parsed_blocks.columns)
        .agg(F.max(matched_length).alias("parent_length"))
        .select(
            *parsed_blocks.columns,
            addresses.ipv4_network(
                addresses.ipv4_block_start(
                    F.col("first_address"), F.col("parent_length")
                ),
                F.col("parent_length"),
            ).alias("parent_network"),
        )
    )


def _split_into_disjoint_ranges(valid_blocks: DataFrame) -> DataFrame:
    """Split nested blocks into disjoint ranges, each within one page and mapped to its most specific block.

    This is a sweep line over each page's block boundaries. Blocks of equal prefix length never overlap, so the
    running sum of their power-of-two sizes is a bitmask of open blocks. The lowest set bit is the most specific.
    """
    block_pages = valid_blocks.selectExpr(
        "first_address",
        "last_address + 1 AS next_address",
        f"explode(sequence(shiftright(first_address, {_PAGE_BITS}), shiftright(last_address, {_PAGE_BITS}))) AS page",
    )
    boundaries = block_pages.selectExpr(
        "page",
        f"""stack(2,
            greatest(first_address, shiftleft(page, {_PAGE_BITS})), next_address - first_address,
            least(next_address, shiftleft(page + 1, {_PAGE_BITS})), first_address - next_address
        ) AS (range_start, change)""",
    )
    page_window = Window.partitionBy("page").orderBy("range_start")
    intervals = boundaries.withColumns(
        {
            "open_sizes": F.sum("change").over(page_window),
            "range_end": F.lead("range_start").over(page_window),
        }
    )
    block_size = F.expr("open_sizes & -open_sizes")
    block_start = F.col("range_start").bitwiseAND(-block_size)
    ranges = intervals.filter("open_sizes > 0 AND range_start < range_end").withColumns(
        {"first_address": block_start, "last_address": block_start + block_size - 1}
    )
    return ranges.join(valid_blocks, ["first_address", "last_address"]).select(
        "page",
        "range_start",
        "range_end",
        "prefix_length",
        F.col("latitude").alias("block_latitude"),
        F.col("longitude").alias("block_longitude"),
    )


class Ipv6Index:
    """Longest-prefix lookup of IPv6 addresses.

    Each address is exploded into one row per prefix length in the database (at most 129). Because of this
    fan-out, use it on distinct addresses rather than on events.
    """

    def __init__(self, blocks: DataFrame):
        network = F.col("network")
        bits = F.col("bits")
        length = F.col("prefix_length")
        parsed_blocks = _nullify_invalid_coordinates(blocks).select(
            F.struct("network", "latitude", "longitude").alias("block"),
            addresses.ipv6_bits(addresses.network_address(network)).alias("bits"),
            addresses.network_prefix_length(network, addresses.IPV6_BITS).alias(
                "prefix_length"
            ),
        )
        valid_blocks = parsed_blocks.filter(~F.substr(bits, length + 1).contains("1"))
        prefixes = materialize(
            valid_blocks.select(F.left(bits, length).alias("prefix"), "block"),
            "ipv6-prefixes",
        )
        self._lengths, size_bytes = prefixes.agg(
            F.collect_set(F.length("prefix")), estimate_total_bytes()
        ).collect()[0]
        self._prefixes = LookupTable(prefixes, ["prefix"], max_bytes=size_bytes)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Keep the distinct rows with an IPv6 ``ip_address``, and add their ``block`` (network and coordinates)."""
        bits = F.col("bits")
        length = F.col("prefix_length")
        candidates = (
            df.withColumn("bits", addresses.ipv6_bits(F.col("ip_address")))
            .filter(bits.isNotNull())
            .withColumn("prefix_length", F.explode(F.lit(self._lengths or [0])))
            .withColumn("prefix", F.left(bits, length))
        )
        longest_match = F.min(F.when(F.isnotnull("block"), F.struct(-length, "block")))[
            "block"
        ]
        return (
            self._prefixes.join(candidates, "left")
            .groupBy(df.columns)
            .agg(longest_match.alias("block"))
        )


class AddressIndex:
    """Longest-prefix lookup of IPv4 addresses as a single equi-join that never duplicates an event.

    The address space is split into pages of 4,096 addresses. The page is the join key, so an event is only compared
    with the disjoint ranges in its own page. Pass ``reusable`` to materialize the ranges once for many lookups.

    IPv6 blocks, and IPv4 ranges too large to broadcast, are joined with the distinct addresses only. The results are
    joined back to the events that need them, while other events bypass that join. This scans the events more than
    once, so they should be read from a table rather than decoded on the fly.
    """

    def __init__(
        self,
        blocks: DataFrame,
        ip6_blocks: DataFrame | None = None,
        reusable: bool = False,
    ):
        ranges = _split_into_disjoint_ranges(
            parse_ipv4_blocks(blocks).filter("first_address IS NOT NULL")
        )
        if not reusable:
            # Upper bound on size: every range starts at one of a block's two boundaries or at the start of a page.
            self._ranges = LookupTable(
                ranges, ["page"], max_bytes=(2 * blocks.count() + _PAGES) * _RANGE_BYTES
            )
        if reusable or not self._ranges.is_small:
            ranges = materialize(ranges, "address-ranges")
            self._ranges = LookupTable(
                ranges, ["page"], max_bytes=ranges.count() * _RANGE_BYTES
            )
        self._ipv6 = None if ip6_blocks is None else Ipv6Index(ip6_blocks)

    def _with_ipv4_block(self, df: DataFrame) -> DataFrame:
        address = F.col("address")
        length = F.col("prefix_length")
        with_page = df.withColumn("page", F.shiftright(address, _PAGE_BITS))
        # Skip skew detection: only distinct addresses are shuffled here, and a page has too few to be a hot key.
        empty_counts = with_page.limit(0).groupBy("page").count()
        joined = self._ranges.join(
            with_page,
            "left",
            F.expr("range_start <= address AND address < range_end"),
            empty_counts,
        )
        network = addresses.ipv4_network(
            addresses.ipv4_block_start(address, length), length
        )
        return joined.withColumn("network", network).drop(
            "page", "range_start", "range_end", "prefix_length"
        )

    def _answers(self, keyed_events: DataFrame) -> DataFrame:
        """Return each distinct ``_wanted`` address with its event ``count`` and matching ``_block``."""
        address_counts = (
            keyed_events.filter("_wanted IS NOT NULL")
            .groupBy("_wanted", "address")
            .count()
        )
        results = []
        if not self._ranges.is_small:
            block_expr = "struct(network, block_latitude AS latitude, block_longitude AS longitude) AS _block"
            ipv4_results = self._with_ipv4_block(
                address_counts.filter("address IS NOT NULL")
            )
            results.append(ipv4_results.selectExpr("_wanted", "count", block_expr))
        if self._ipv6 is not None:
            non_ipv4 = address_counts.filter("address IS NULL").selectExpr(
                "_wanted AS ip_address", "count"
            )
            results.append(
                self._ipv6.resolve(non_ipv4).selectExpr(
                    "ip_address AS _wanted", "count", "block AS _block"
                )
            )
        return materialize(reduce(DataFrame.union, results), "resolved-addresses")

    def resolve(
        self, events: DataFrame, needs_lookup: Column | bool = True
    ) -> DataFrame:
        """Add ``network``, ``block_latitude`` and ``block_longitude`` for ``ip_address`` where ``needs_lookup``.

        Also adds ``address``, the integer value of an IPv4 address.
        """
        lookup_ip = F.when(F.lit(needs_lookup), F.col("ip_address"))
        df = events.withColumn("_wanted", lookup_ip).withColumn(
            "address", addresses.ipv4_number(F.col("_wanted"))
        )
        block_fields = {
            "network": "network",
            "block_latitude": "latitude",
            "block_longitude": "longitude",
        }
        is_deferred = F.lit(self._ipv6 is not None) & F.col("_wanted").contains(":")
        if not self._ranges.is_small:
            df = df.withColumns(dict.fromkeys(block_fields, F.lit(None)))
            is_deferred = is_deferred | F.isnotnull("address")
        elif self._ipv6 is not None:
            df = self._with_ipv4_block(df)
        else:
            return self._with_ipv4_block(df).drop("_wanted")

        keyed_events = df.withColumn("_wanted", F.when(is_deferred, F.col("_wanted")))
        address_blocks = self._answers(keyed_events)
        enriched = LookupTable(address_blocks.drop("count"), ["_wanted"]).enrich(
            keyed_events, counts=address_blocks
        )
        coalesced_cols = {
            column: F.coalesce(column, f"_block.{field}")
            for column, field in block_fields.items()
        }
        return enriched.withColumns(coalesced_cols).drop("_wanted", "_block")

    def locate(
        self, events: DataFrame, geohash_length: int = geohash.DEFAULT_LENGTH
    ) -> DataFrame:
        """Set ``latitude`` and ``longitude`` to the resolved location, and add ``geo_source`` and ``geohash``.

        The columns from ``resolve`` are populated only for events without valid coordinates; others skip the lookup.
        """
        has_coords = F.coalesce(
            geohash.is_valid_point(F.col("latitude"), F.col("longitude")), F.lit(False)
        )
        located = self.resolve(events, ~has_coords).withColumns(
            {
                "geo_source": F.when(has_coords, "coordinates")
                .when(F.isnotnull("block_latitude"), "ip")
                .otherwise("none"),
                "latitude": F.when(has_coords, F.col("latitude")).otherwise(
                    F.col("block_latitude")
                ),
                "longitude": F.when(has_coords, F.col("longitude")).otherwise(
                    F.col("block_longitude")
                ),
            }
        )
        return located.withColumn(
            "geohash",
            geohash.encode(F.col("latitude"), F.col("longitude"), geohash_length),
        )
