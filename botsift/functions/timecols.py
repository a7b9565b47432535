"""Time arithmetic as column expressions.

Everything is done on whole epoch seconds so that results do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (``unix_seconds``)."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(seconds: Column, length: int) -> Column:
    """Start of the epoch-aligned bucket of ``length`` seconds holding ``seconds``."""
    return seconds - F.pmod(seconds, F.lit(length))


def batch_time(arrival, step_s: int) -> Column:
    """Clock of the micro-batch an arrival falls into: (floor(s / step) + 1) * step."""
    s = epoch_seconds(arrival)
    return (floor_to(s, step_s) + F.lit(step_s)).cast("bigint")


def to_timestamp_s(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)
