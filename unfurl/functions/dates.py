"""Day-first date texts as the ERP export writes them.

Accepted forms, whole text only: ``d.M.yyyy``, ``d.M.yyyy H:mm``, ``d.M.yyyy H:mm:ss`` (day first, so
``05.03.2024`` is 5 March) and ISO ``yyyy-MM-dd``. Parsing is one regular-expression match and one split followed by
``try_make_timestamp_ntz``, so calendar-invalid dates (``31.04.2026``) become null, no time zone is
involved and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text with an optional time: groups day, month, year, hour, minute, second.
DMY_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"
# ISO calendar date: groups year, month, day.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nth(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).cast("int")


def _parse_dmy(text: Column) -> Column:
    # One split yields day, month, year and the optional time fields; the pattern guarantees
    # they are all digits, so only the calendar can still reject the value.
    parts = F.split(text, r"[.: ]")
    second = F.coalesce(_nth(parts, 6), F.lit(0))
    ts = F.try_make_timestamp_ntz(
        _nth(parts, 3), _nth(parts, 2), _nth(parts, 1),
        F.coalesce(_nth(parts, 4), F.lit(0)), F.coalesce(_nth(parts, 5), F.lit(0)),
        second.cast("decimal(8,6)"))
    # make_timestamp rolls second 60 over to the next minute; the export never means that.
    return F.when(text.rlike(DMY_PATTERN) & (second < 60), ts)


def _parse_iso(text: Column) -> Column:
    parts = F.split(text, "-")
    ts = F.try_make_timestamp_ntz(_nth(parts, 1), _nth(parts, 2), _nth(parts, 3),
                                  F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(ISO_PATTERN), ts)


def parse_day_first(c) -> Column:
    """Parse a day-first date text to ``timestamp_ntz``; anything unreadable gives null."""
    text = _col(c)
    return F.coalesce(_parse_dmy(text), _parse_iso(text))


def date_form_class(c) -> Column:
    """Classify a date text: dmy, dmy_time, iso, invalid, empty or null (for string input)."""
    text = _col(c)
    parsed = parse_day_first(text)
    has_time = text.contains(":")
    return (F.when(text.isNull(), F.lit("null"))
            .when(text == "", F.lit("empty"))
            .when(parsed.isNull(), F.lit("invalid"))
            .when(text.rlike(ISO_PATTERN), F.lit("iso"))
            .when(has_time, F.lit("dmy_time"))
            .otherwise(F.lit("dmy")))
