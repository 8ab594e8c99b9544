"""Gapless row numbers over a whole table, without a task that holds all rows."""

from ledgerlight.operators.windows import with_position

__all__ = ["with_position"]
