"""Wall-clock crash time from the date text and the time text of a record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A crash date starts yyyy-MM-dd and is either complete or followed by 'T'.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}(T|\z)"
# A crash time is H:mm or HH:mm and nothing else (\z: no trailing newline either).
TIME_SHAPE = r"^\d{1,2}:\d{2}\z"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(crash_date, crash_time) -> Column:
    """``TIMESTAMP_NTZ`` of the first 10 characters of the date plus the time.

    NULL when either text is NULL, does not have the expected shape, or does not
    name a real date and time (``2023-02-30``, ``24:00``, ``25:61``). Once the
    shapes are checked, ``yyyy-MM-dd H:mm`` text is cast to ``timestamp_ntz``
    with ``try_cast``: a zoneless wall-clock value, so the session time zone
    never matters and an impossible date or time gives NULL instead of failing
    the job under ANSI mode.
    """
    d = _as_column(crash_date)
    t = _as_column(crash_time)
    text = F.concat(F.substring(d, 1, 10), F.lit(" "), t)
    return F.when(d.rlike(DATE_SHAPE) & t.rlike(TIME_SHAPE), text.try_cast("timestamp_ntz"))


def message_timestamp(event_ts) -> Column:
    """The ``yyyy-MM-ddTHH:mm:00Z`` text a published message carries.

    Built from the wall-clock fields of the ``TIMESTAMP_NTZ`` value:
    ``date_format`` would pass through the session time zone and move a time
    that falls in a daylight-saving gap.
    """
    ts = _as_column(event_ts)
    return F.concat(
        F.to_date(ts).cast("string"),
        F.lit("T"),
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.lit(":00Z"),
    )


def week_start(d) -> Column:
    """The Monday on or before a date, by date arithmetic alone."""
    d = _as_column(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
