"""Strict parsing of IP addresses and networks. Invalid or ambiguous input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_BITS = 32
IPV6_BITS = 128

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
_GROUPS = r"(?:\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){0,7})?"
_IPV6 = rf"^{_GROUPS}(?:::{_GROUPS})?\z"
_PREFIX_LENGTH = r"^[^/]*/(0|[1-9]\d{0,2})\z"


def ipv4_number(text: Column) -> Column:
    """Parse a dotted-quad IPv4 address without leading zeros into an unsigned 32-bit integer."""
    octets = [
        F.substring_index(F.substring_index(text, ".", pos), ".", -1).cast("bigint")
        for pos in (1, 2, 3, 4)
    ]
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(text.rlike(_IPV4), number)


def ipv4_network(first_address: Column, prefix_length: Column) -> Column:
    """Format an IPv4 block in CIDR notation."""
    octets = [
        F.shiftright(first_address, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)
    ]
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), prefix_length)


def ipv4_block_size(prefix_length: Column) -> Column:
    return F.call_function("shiftright", F.lit(1 << IPV4_BITS), prefix_length)


def ipv4_block_start(address: Column, prefix_length: Column) -> Column:
    """Return the first address of the CIDR block with the given prefix length that contains ``address``."""
    return address.bitwiseAND(-ipv4_block_size(prefix_length))


def ipv6_bits(text: Column) -> Column:
    """Parse an IPv6 address into a string of 128 bits, so network membership becomes a prefix match."""
    group_count = F.regexp_count(text, F.lit("[^:]+"))
    zero_groups = F.concat(F.lit(":"), F.repeat(F.lit("0:"), 8 - group_count))
    groups = F.split(
        F.btrim(F.replace(text, F.lit("::"), zero_groups), F.lit(":")), ":"
    )
    bits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 2), 16, "0")), ""
    )
    has_valid_group_count = F.when(text.contains("::"), group_count < 8).otherwise(
        group_count == 8
    )
    return F.when(text.rlike(_IPV6) & has_valid_group_count, bits)


def network_address(network: Column) -> Column:
    return F.substring_index(network, "/", 1)


def network_prefix_length(network: Column, address_bits: int) -> Column:
    """Extract the CIDR prefix length; null unless it follows a single slash, has no leading zero and is in range."""
    length = F.regexp_extract(network, _PREFIX_LENGTH, 1).try_cast("int")
    return F.when(length <= address_bits, length)
