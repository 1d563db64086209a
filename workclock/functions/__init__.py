"""Column expressions shared by the operators."""

from workclock.functions.time import (
    DAY_US, HOUR_US, MINUTE_US, epoch_us, floor_div, from_epoch_us,
    round_minutes,
)

__all__ = [
    "DAY_US", "HOUR_US", "MINUTE_US", "epoch_us", "floor_div",
    "from_epoch_us", "round_minutes",
]
