"""Fixed report order of territory names.

Reports list regions and zones in a business order, not alphabetically. A name's key is its
1-based place in the list; unlisted names and NULL get 0 and so come first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report order of dealer regions.
REGION_ORDER = ("Central", "East", "North", "PMB", "South", "West")

# Report order of dealer zones.
ZONE_ORDER = (
    "UP", "West", "UK", "PMB", "Bihar", "Punjab", "HP", "JK", "CH",
    "Rajasthan", "Jharkhand", "Chhattisgarh", "UP Central", "Delhi",
)

ORDER_BY_LEVEL = {"region": REGION_ORDER, "zone": ZONE_ORDER}


def order_key(col: Column | str, names: tuple[str, ...]) -> Column:
    """1-based position of the exact name in ``names``; 0 when unlisted or NULL."""
    col = F.col(col) if isinstance(col, str) else col
    listed = F.array(*[F.lit(n) for n in names])
    return F.coalesce(F.array_position(listed, col), F.lit(0)).cast("int")


def level_order(level: str) -> tuple[str, ...]:
    """The fixed name order of a territory level ('region' or 'zone')."""
    try:
        return ORDER_BY_LEVEL[level]
    except KeyError:
        raise ValueError(f"unknown territory level {level!r}; use 'region' or 'zone'") from None
