"""Release-date reading.

``release_date`` is free text. It names a day when, trimmed, it reads
``yyyy``, ``yyyy-m[m]`` or ``yyyy-m[m]-d[d]`` for a real calendar day,
optionally followed by a space or ``T`` and more text (a time). A bare year
means 1 January and a year-month the first of the month. Other spellings
(``12/06/2015``, ``2021-02-30``, ``TBD``) name no day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date part of a release date: yyyy, yyyy-m[m] or yyyy-m[m]-d[d], then
# optionally a space or 'T' and anything.
DATE_PART_PATTERN = r"^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T].*)?$"


def release_date_parts(c: Column | str) -> Column:
    """The release date as a DATE, or NULL when the text names no day.

    One regular expression takes the date part; a missing day or month is
    filled with 1 and the result parsed strictly, so impossible days such
    as 2021-02-30 give NULL.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    part = F.regexp_extract(t, DATE_PART_PATTERN, 1)
    full = F.regexp_replace(F.regexp_replace(part, r"^([0-9]{4})$", "$1-1"), r"^([0-9]{4}-[0-9]{1,2})$", "$1-1")
    return F.try_to_date(full, "yyyy-M-d")


def release_month(c: Column | str) -> Column:
    """Month number 1-12 of the release date, NULL when it names no day."""
    return F.month(release_date_parts(c))
