"""IP address column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted IPv4, four groups of one to three digits.
_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_mapped_prefix(ip: Column | str) -> Column:
    """Drop a leading '::ffff:' (IPv4 written as IPv6); NULL stays NULL."""
    return F.regexp_replace(_c(ip), r"^::ffff:", "")


def ipv4_number(ip: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 text, NULL for anything else."""
    ip = _c(ip)
    octets = [F.regexp_extract(ip, _IPV4, i).try_cast("long") for i in range(1, 5)]
    ok = ip.rlike(_IPV4)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(ok, value)
