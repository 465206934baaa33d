"""Scalar expressions whose results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    from_json,
    lit,
    raise_error,
    try_add,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def require(condition: Column, message: Column | str) -> Column:
    """Return true where ``condition`` holds, and fail the job with ``message`` on any other row.

    Use this in a filter: the optimiser would prune a check in an unused column.
    """
    return when(condition, True).otherwise(raise_error(message).cast("boolean"))


def checked_add(left: Column, right: Column) -> Column:
    """Return ``left + right``, or null if either is null. Fails the job on 64-bit overflow."""
    overflow_error = raise_error(
        format_string("Distance overflow: %d + %d", left, right)
    )
    return when(
        left.isNotNull() & right.isNotNull(),
        coalesce(try_add(left, right), overflow_error),
    )


def array_literal(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def to_utc_date(timestamp: Column) -> Column:
    """Convert ``timestamp`` to its UTC calendar date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
