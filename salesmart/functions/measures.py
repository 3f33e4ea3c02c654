"""Money measures of the marts.

Revenue is an exact decimal sum, converted to double only at the end, so a
result never depends on partitioning or summation order.  Averages per order
divide that double by the row count, which counts sales with a missing total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def per_order_average(revenue: Column | str, orders: Column | str) -> Column:
    """Revenue divided by the order count; NULL when revenue is NULL or there are no orders."""
    revenue = F.col(revenue) if isinstance(revenue, str) else revenue
    orders = F.col(orders) if isinstance(orders, str) else orders
    return F.try_divide(revenue.cast("double"), orders.cast("double"))
