"""Revenue banding of station-days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_REVENUE = 10000
MEDIUM_REVENUE = 5000


def revenue_tier(total_revenue: Column | str = "total_revenue",
                 high: float = HIGH_REVENUE, medium: float = MEDIUM_REVENUE) -> Column:
    """'High' when strictly above ``high``, 'Medium' when strictly above
    ``medium``, otherwise 'Low' (a NULL revenue is 'Low' too)."""
    c = F.col(total_revenue) if isinstance(total_revenue, str) else total_revenue
    return (F.when(c > F.lit(high), "High")
            .when(c > F.lit(medium), "Medium")
            .otherwise("Low"))
