"""Strict dotted IPv4 parsing.

An address is four groups of one to three ASCII digits, each at most 255,
separated by dots and nothing else: no spaces, no IPv6, no missing groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(ip: Column) -> Column:
    """a*16777216 + b*65536 + c*256 + d for a strict dotted IPv4 text, else NULL."""
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, number)


def is_ipv4(ip: Column) -> Column:
    """True when ``ip`` is strict dotted IPv4; false for NULL."""
    return ipv4_number(ip).isNotNull()
