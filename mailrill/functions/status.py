"""Status expressions driven by the policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrill.policy import DEFAULT_POLICY, Policy


def status_priority(status_id: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Ranking priority of an event status (1 wins); NULL for unranked statuses."""
    expr = None
    for status, priority in policy.priorities:
        cond = status_id == F.lit(status)
        expr = F.when(cond, F.lit(priority)) if expr is None else expr.when(cond, F.lit(priority))
    return expr.otherwise(F.lit(None).cast("int"))
