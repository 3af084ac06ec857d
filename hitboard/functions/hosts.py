"""Column expressions for parsing visitor hostnames and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, substring_index, when

from hitboard.functions.text import ascii_lower, drop_last_chars, split_part

ADDRESS_BITS = 32
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6 = r"^\p{XDigit}{1,4}:\p{XDigit}{1,4}:[\p{XDigit}:.]*:[\p{XDigit}.]+\z"
_HOST_IN_DOMAIN = r"^[^.\s:/]+(?:\.[^.\s:/]+){2,127}\.?\z"


def host_name(visitor: Column) -> Column:
    """Return the ASCII-lowercased hostname without a trailing dot, or null for IPv4 and IPv6 addresses."""
    is_hostname = visitor.rlike(r"[^\d.]") & ~visitor.contains(":")
    return when(
        is_hostname,
        ascii_lower(drop_last_chars(visitor, visitor.endswith(".").cast("int"))),
    )


def extract_domain(host: Column) -> Column:
    """Extract the last two labels of a hostname."""
    return substring_index(host, ".", -2)


def is_ipv4(visitor: Column) -> Column:
    """Return whether the visitor is a dotted-decimal IPv4 address; leading zeros are allowed."""
    return visitor.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def ipv4_to_long(address: Column) -> Column:
    """Convert an address that passes ``is_ipv4`` to its integer value."""
    result = lit(0)
    for position in range(1, 5):
        result = result * 256 + split_part(address, ".", position).try_cast(
            "smallint"
        ).cast("bigint")
    return result


def extract_network(visitor: Column) -> Column:
    """Extract the visitor's network: the first three IPv4 octets, first two IPv6 groups, or the domain.

    Returns null if the host-specific part can't be removed: for hostnames with one or two labels,
    values with a port, and any other malformed input.
    """
    return (
        when(is_ipv4(visitor), substring_index(visitor, ".", 3))
        .when(visitor.rlike(_IPV6), lower(substring_index(visitor, ":", 2)))
        .when(visitor.rlike(_HOST_IN_DOMAIN), extract_domain(host_name(visitor)))
    )
