"""Channel names from attribution sources and ad-network names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlift.config import DEFAULT_CHANNEL_RULES, DEFAULT_NETWORK_ALIASES


def normalize_channel(source: Column, rules=DEFAULT_CHANNEL_RULES, missing: str = "organic") -> Column:
    """Channel of an attribution source.

    The source is lower-cased (not trimmed); the first rule whose substring it
    contains gives the channel, otherwise the lower-cased source itself.  A
    NULL source is ``missing`` (organic: no paid touch).
    """
    s = F.lower(source)
    expr = None
    for pattern, label in rules:
        cond = s.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = s if expr is None else expr.otherwise(s)
    return F.coalesce(expr, F.lit(missing))


def alias_network(network: Column, aliases=DEFAULT_NETWORK_ALIASES) -> Column:
    """Exact renames of ad-network names; other names pass through unchanged."""
    expr = None
    for old, new in aliases:
        cond = network == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return network if expr is None else expr.otherwise(network)
