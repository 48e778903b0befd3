"""IPv4 helpers: validation, numeric conversion, range checks and CIDR networks."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from ipaddress import IPv4Address, IPv4Network
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    rlike,
    shiftright,
    substring_index,
    when,
)

AddressRange = tuple[int, int]
LAST_ADDRESS = 2**32 - 1

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Unlike $, the \z anchor does not match before a trailing newline.
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def cidr_range(block: str) -> AddressRange:
    """Return the first and last address of a CIDR block, such as ``10.0.0.0/8``, as integers."""
    network = IPv4Network(block)
    return int(network.network_address), int(network.broadcast_address)


# RFC 1918 private address ranges.
PRIVATE_RANGES = tuple(
    map(cidr_range, ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
)
# Legacy consumers rely on this filter: only 10.0.0.0/8, excluding its first and last address.
LEGACY_RANGES = ((int(IPv4Address("10.0.0.1")), int(IPv4Address("10.255.255.254"))),)
ADDRESS_FILTERS = {"private": PRIVATE_RANGES, "legacy": LEGACY_RANGES}


def is_ipv4(ip: Column | str) -> Column:
    """Check that a string is exactly four octets of one to three ASCII digits, each at most 255."""
    return rlike(ip, lit(_IPV4))


def is_ipv4_outside(ip: Column | str, ranges: tuple[AddressRange, ...]) -> Column:
    """Check that a string is a valid IPv4 address outside a small set of ranges.

    Uses a single regex instead of parsing the address.
    """
    range_patterns = [
        _range_regex(low.to_bytes(4), high.to_bytes(4))
        for low, high in ranges
        if low <= high
    ]
    return rlike(
        ip, lit(r"\A" + "".join(f"(?!{pattern})" for pattern in range_patterns) + _IPV4)
    )


def _range_regex(first: bytes, last: bytes) -> str:
    """Build a prefix regex that matches valid dotted addresses from ``first`` to ``last``."""
    if not first.strip(b"\x00") and not last.strip(b"\xff"):
        return ""
    octets_by_suffix = defaultdict(list)
    for octet in range(first[0], last[0] + 1):
        low = first[1:] if octet == first[0] else b"\x00" * (len(first) - 1)
        high = last[1:] if octet == last[0] else b"\xff" * (len(last) - 1)
        octets_by_suffix[_range_regex(low, high)].append(str(octet))
    alternatives = [
        rf"0*(?:{'|'.join(octets)})(?:\.|\z){suffix}"
        for suffix, octets in octets_by_suffix.items()
    ]
    return f"(?:{'|'.join(alternatives)})"


def ipv4_to_long(ip: Column | str) -> Column:
    """Convert an address to a long, or null if invalid. Zero-padded octets are read as decimal."""
    octets = [
        substring_index(substring_index(ip, ".", position), ".", -1).try_cast("long")
        * 256 ** (4 - position)
        for position in (1, 2, 3, 4)
    ]
    return when(is_ipv4(ip), reduce(add, octets))


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a numeric address to dotted-decimal notation, without leading zeros."""
    return concat_ws(".", *[shiftright(ip_long, bits) % 256 for bits in (24, 16, 8, 0)])


def in_ranges(ip_long: Column, ranges: tuple[AddressRange, ...]) -> Column:
    """Check whether a numeric address is in any of a small, fixed set of inclusive ranges."""
    return reduce(
        or_, (ip_long.between(first, last) for first, last in ranges), lit(False)
    )


def network_start(ip_long: Column, prefix_len: int) -> Column:
    """Mask a numeric address to its network address for the given prefix length."""
    return ip_long.bitwiseAND(-(2 ** (32 - prefix_len)))


def network_name(start: Column, prefix_len: Column) -> Column:
    """A network in CIDR notation, such as ``240.1.0.0/16``."""
    return concat_ws("/", long_to_ipv4(start), prefix_len)
