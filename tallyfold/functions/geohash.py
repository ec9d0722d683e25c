"""Geohash encoding and decoding using built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LENGTH = 6
MAX_LENGTH = 12

# The standard geohash alphabet, and the digits that ``conv`` uses for base 32.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# Each character interleaves bits of both axes. Sorting by one axis's bits, then the other's, gives an 8x4 lookup table.
_CHARACTER_GRID = "".join(
    ALPHABET[code]
    for code in sorted(range(32), key=lambda code: (code & 0b10101, code))
)
_AXIS_BITS = 5 * MAX_LENGTH // 2


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range; null or false if either is null or NaN."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def grid_index(degrees: Column, limit: int, bits: int) -> Column:
    """Quantize a valid coordinate into one of ``2 ** bits`` equal bins between ``-limit`` and ``limit``.

    Dividing before adding the offset stops a point just west or south of a boundary from rounding across it.
    """
    half = 1 << (bits - 1)
    return F.least(F.floor(degrees / (limit / half)), F.lit(half - 1)) + half


def encode(latitude: Column, longitude: Column, length: int = DEFAULT_LENGTH) -> Column:
    """Encode a point as a geohash, or null if it is invalid. Boundary points go to the cell to the north or east.

    Each character encodes the next three bits of one axis and two of the other, alternating between the axes.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"a geohash has 1 to {MAX_LENGTH} characters, not {length}")
    axis_bins = grid_index(longitude, 180, _AXIS_BITS), grid_index(
        latitude, 90, _AXIS_BITS
    )
    grid = F.split(F.lit(_CHARACTER_GRID), "")
    characters = []
    for pos in range(length):
        three_bits = F.shiftright(
            axis_bins[pos % 2], _AXIS_BITS - (5 * pos + 6) // 2
        ).bitwiseAND(7)
        two_bits = F.shiftright(
            axis_bins[1 - pos % 2], _AXIS_BITS - (5 * pos + 5) // 2
        ).bitwiseAND(3)
        characters.append(grid[F.shiftleft(three_bits, 2) + two_bits])
    # A null prefix makes the whole geohash null. Inside a conditional, Spark would recompute the bins per character.
    return F.concat(F.when(is_valid_point(latitude, longitude), ""), *characters)


def is_valid_geohash(text: Column, length: int = DEFAULT_LENGTH) -> Column:
    return text.rlike(rf"^[{ALPHABET}]{{{length}}}\z")


def centre(cell: Column, length: int) -> tuple[Column, Column]:
    """Decode a geohash of ``length`` characters into the latitude and longitude of its cell's centre."""
    bits = F.lpad(F.conv(F.translate(cell, ALPHABET, _BASE_32), 32, 2), 5 * length, "0")

    def decode_axis(bit_pattern: str, limit: int, num_bits: int) -> Column:
        index = F.conv(F.regexp_replace(bits, bit_pattern, "$1"), 2, 10).cast("double")
        return (index + 0.5) * (2 * limit / 2**num_bits) - limit

    return decode_axis(".(.?)", 90, 5 * length // 2), decode_axis(
        "(.).?", 180, (5 * length + 1) // 2
    )
