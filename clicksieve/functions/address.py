"""Column expressions for IP address strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def extract_subnet(ip: Column) -> Column:
    """Return the /24 subnet of a plain IPv4 address, or null otherwise (including addresses with padding or a port)."""
    return F.when(
        ip.rlike(_IPV4), F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    )


def is_held_out(ip: Column) -> Column:
    """Check whether an IP address is in the deterministic 25% holdout set excluded from all training."""
    return F.substring(F.md5(ip), 1, 1).isin("0", "1", "2", "3")
