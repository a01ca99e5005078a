"""Status and priority expressions for incidents, requests, rules and users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook import vocabulary as codes
from tallybook.functions.text import null_to_empty

UNKNOWN_PRIORITY = 99


def incident_is_open() -> Column:
    """Return true if the incident is not soft-deleted and is still awaiting a fix."""
    return F.col("activo") & F.col("status").isin(codes.DETECTED, codes.IN_REQUEST)


def incident_is_blocking() -> Column:
    """Return true for an open, high-severity incident, which excludes its policy from reports."""
    return incident_is_open() & (F.col("severidad") == codes.HIGH)


def incident_is_resolved() -> Column:
    """Return true if the incident was fixed. Manually closed incidents count as dismissed."""
    return F.col("status").isin(codes.ATTENDED, codes.CLOSED_BY_REPROCESS)


def incident_is_closed() -> Column:
    """Return true if the incident was resolved or dismissed."""
    return incident_is_resolved() | (F.col("status") == codes.CLOSED_MANUALLY)


def incident_priority() -> Column:
    """Map severity to a priority from 0 (highest) to 3 (warning), or 99 if unknown or null."""
    rank = F.array_position(F.lit(list(codes.SEVERITIES)), F.col("severidad")).cast(
        "int"
    )
    return F.when(rank > 0, rank - 1).otherwise(UNKNOWN_PRIORITY)


def request_is_active() -> Column:
    """Return true unless the request is finished or cancelled. A null status counts as active."""
    return ~null_to_empty("status").isin(codes.FINISHED, codes.CANCELLED)


def has_status(status: str) -> Column:
    """Return true if the record has exactly this status. The comparison is null-safe."""
    return F.col("status").eqNullSafe(status)


def status_from_flag(is_active: Column) -> Column:
    """Return the display status of a rule or user. A null flag counts as inactive."""
    return F.when(is_active, codes.ACTIVE).otherwise(codes.INACTIVE)
