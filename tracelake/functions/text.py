"""Normalization of IP addresses, URLs, messages and version numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
_RELEASE_PART_PATTERN = r"(?:0|[1-9]\d{0,8})"
_RELEASE_PATTERN = rf"\A{_RELEASE_PART_PATTERN}(?:\.{_RELEASE_PART_PATTERN}){{2}}\z"


def subnet(ip_address: Column) -> Column:
    """Return the /24 subnet of a canonical dotted-decimal IPv4 address, or null otherwise."""
    cidr = F.concat(F.substring_index(ip_address, ".", 3), F.lit(".0/24"))
    return F.when(ip_address.rlike(_IPV4_PATTERN), cidr)


def resolve_client_ip(forwarded_for: Column, peer_ip: Column) -> Column:
    """Return the first ``X-Forwarded-For`` hop, or ``peer_ip`` if it is missing or unknown."""
    first_hop = F.trim(F.substring_index(forwarded_for, ",", 1))
    return F.when(~first_hop.isin("", "unknown"), first_hop).otherwise(peer_ip)


def route(url: Column) -> Column:
    """Return the URL path with each numeric segment replaced by ``{id}``."""
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.regexp_replace(path, r"(?<![^/])\d++(?![^/])", "{id}")


def message_template(message: Column) -> Column:
    """Return the first line of a message with each number replaced by ``#``."""
    return F.trim(F.regexp_replace(F.substring_index(message, "\n", 1), r"\d+", "#"))


def release_order(version: Column) -> Column:
    """Parse ``major.minor.patch`` into a sortable integer array, or null for other formats."""
    return F.when(
        version.rlike(_RELEASE_PATTERN), F.split(version, r"\.").try_cast("array<int>")
    )
