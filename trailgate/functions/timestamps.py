"""Timestamp text as the tracking database writes it, with up to seven fractional digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_TEXT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{0,7}))?\s*$"


def parse_timestamp_text(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.fffffff]' into a microsecond timestamp without zone.

    Zero to seven fractional digits are accepted; digits past the sixth are dropped, not
    rounded. Text that is not a valid date and time gives NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    whole = F.regexp_extract(t, _TIMESTAMP_TEXT, 1)
    fraction = F.substring(F.regexp_extract(t, _TIMESTAMP_TEXT, 3), 1, 6)
    normal = F.concat(
        F.regexp_replace(whole, "T", " "),
        F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )
    return F.when(t.rlike(_TIMESTAMP_TEXT), normal.try_cast("timestamp_ntz"))


def iso_text(ts: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', followed by '.ffffff' only when the microseconds are not zero."""
    t = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.date_format(t, "SSSSSS")
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(fraction != "000000", F.concat(base, F.lit("."), fraction)).otherwise(base)
