"""Validation and conversion of IPv4 address strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, get, shiftleft, shiftright, split

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# RFC 1918 private ranges: 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
_INTERNAL = (
    rf"\A(?:10\.{_OCTET}|172\.(?:1[6-9]|2\d|3[01])|192\.168)\.{_OCTET}\.{_OCTET}\z"
)
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(address: Column) -> Column:
    """Check whether `address` is a valid dotted-decimal IPv4 address with no leading zeros or whitespace."""
    return address.rlike(_IPV4)


def is_internal(address: Column) -> Column:
    """Check whether `address` is an IPv4 address in a private range."""
    return address.rlike(_INTERNAL)


def ipv4_to_long(address: Column) -> Column:
    """Convert a valid IPv4 address to a bigint, which is cheaper to shuffle and aggregate than a string."""
    octets = split(address, r"\.")
    return sum(
        shiftleft(get(octets, index).try_cast("bigint"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )


def long_to_ipv4(value: Column) -> Column:
    """Convert a bigint to an IPv4 address string. Inverse of `ipv4_to_long`."""
    return concat_ws(
        ".",
        *(
            shiftright(value, shift).bitwiseAND(255).cast("string")
            for shift in _OCTET_SHIFTS
        ),
    )
