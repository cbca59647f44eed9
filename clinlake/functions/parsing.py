"""Parsing rules for health-record text fields.

* References (``urn:uuid:<id>``) give the text after the prefix, else null.
* Instants: ISO date-times with an offset or ``Z`` give that UTC instant; a
  bare date, ``YYYY`` or ``YYYY-MM`` give the first instant of that period in
  UTC; anything else is null.  The session time zone must be UTC
  (:func:`clinlake.session.require_utc`).
* Calendar dates keep the written day and ignore any offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}(-\d{2}(-\d{2})?)?"
_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}:?\d{2})"

REFERENCE_PREFIX = "urn:uuid:"

# First path segment shaped YYYY-MM-DD in a bundle path: the landing date.
LOAD_DATE_SEGMENT = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ref_id(reference: Column | str) -> Column:
    """Id out of a ``urn:uuid:`` reference; other reference forms give null."""
    r = _col(reference)
    return F.when(r.startswith(REFERENCE_PREFIX), F.substring(r, len(REFERENCE_PREFIX) + 1, 1 << 30))


def parse_instant(text: Column | str) -> Column:
    """ISO text to a UTC timestamp; unparseable text gives null (never raises)."""
    return _try_cast(_col(text), f"^({_DATE}|{_TIME}{_OFFSET})$", "timestamp")


def parse_calendar_date(text: Column | str) -> Column:
    """ISO text to the written calendar date; unparseable text gives null."""
    return _try_cast(_col(text), f"^({_DATE}|{_TIME}{_OFFSET}?)$", "date")


def _try_cast(c: Column, form: str, to: str) -> Column:
    # The cast alone would also take a time without a day or text after a date.
    return F.when(c.rlike(form), c).try_cast(to)


def first_of(array: Column | str) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.get(_col(array), 0)


def load_key_of_source(file_source: Column | str) -> Column:
    """Landing date (as text) of a stored row: the first YYYY-MM-DD path segment."""
    key = F.regexp_extract(_col(file_source), LOAD_DATE_SEGMENT, 1)
    return F.when(key != "", key)
