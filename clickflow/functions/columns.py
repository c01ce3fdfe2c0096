"""Column-level helpers: Java-compatible splitting, strict time parsing, epoch arithmetic.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted shape of an action time: ``yyyy-MM-dd HH:mm:ss`` with ASCII digits.
ACTION_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MILLIS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c: str | Column, sep: str) -> Column:
    """Split on the literal ``sep`` the way ``java.lang.String.split`` does.

    Leading and inner empty pieces are kept and trailing empty pieces dropped; an empty string
    gives one empty piece and a string of only separators gives none. Null stays null.
    Callers that use the pieces several times should project the array once and refer to
    it, so the split runs once per row.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(sep), -1)))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Columns ``digest_1`` and ``digest_2``, which together tell rows with different ``columns`` apart; nulls are equal.

    They hold 128 bits of hashes, so comparing them takes far less memory than comparing wide rows.
    """
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("digest_1"), F.xxhash64(*reversed(parts)).alias("digest_2")]


def is_strict_action_time(c: str | Column) -> Column:
    """True when ``c`` is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real calendar time."""
    c = _col(c)
    return F.coalesce(c.rlike(ACTION_TIME_REGEX) & parse_action_time(c).isNotNull(), F.lit(False))


def parse_action_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; anything else gives null.

    The text is read as UTC whatever the session time zone is.
    """
    c = _col(c)
    return F.when(c.rlike(ACTION_TIME_REGEX),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(ACTION_TIME_FORMAT + "X")))


def action_day(c: str | Column) -> Column:
    """The calendar day of a well-formed action time (its first ten characters)."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def epoch_millis_to_day(ms: str | Column) -> Column:
    """UTC calendar day of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def floor_timestamp(ts: str | Column, seconds: int) -> Column:
    """Round an instant down to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))
