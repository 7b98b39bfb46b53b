"""Predicates that compare event time with arrival time to detect late events and clock skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.functions.utc import HOUR, MINUTE, add_duration

# How far event time may lag or lead arrival time for an event to count as on time.
MAX_DELAY = 2 * HOUR
MAX_CLOCK_LEAD = 5 * MINUTE


def is_late() -> Column:
    """Return whether the event arrived more than ``MAX_DELAY`` after its event time."""
    return F.col("event_time") < add_duration("received_at", -MAX_DELAY)


def is_ahead() -> Column:
    """Return whether the client clock was more than ``MAX_CLOCK_LEAD`` ahead of the arrival time."""
    return F.col("event_time") > add_duration("received_at", MAX_CLOCK_LEAD)


def is_on_time() -> Column:
    """Return whether event time is within tolerance of arrival time. False if either timestamp is null."""
    return F.coalesce(~is_late() & ~is_ahead(), F.lit(False))
