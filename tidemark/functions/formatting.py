"""Rendering alerts and matches as text for message sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def login_alert_message(user_id: str = "user_id", first_time: str = "first_time",
                        second_time: str = "second_time") -> Column:
    """``user <id> failed to log in twice: <first> to <second>``."""
    return F.format_string(
        "user %d failed to log in twice: %d to %d", F.col(user_id), F.col(first_time), F.col(second_time)
    )


def as_json(*cols: str) -> Column:
    """The named columns as one JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
