"""Parsing of audit-log time text into UTC instants.

Audit records carry their time as text. Most of it is ``YYYY-MM-DDTHH:MM:SSZ``, some carries
an explicit ``+HH:MM`` offset, and some is junk. Everything here is a Spark column expression,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, optional fraction and optional zone designator.
_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_ZONELESS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; a zone-less time is read as UTC.

    A trailing ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset is honoured. Null, empty, impossible
    dates and free text give null; nothing raises under ANSI mode.
    """
    normalized = (
        F.when(text.rlike(_ZONED), text)
        .when(text.rlike(_ZONELESS), F.concat(text, F.lit("Z")))
    )
    return F.try_to_timestamp(normalized, F.lit(_PATTERN))


def parse_iso_instant(text: Column) -> Column:
    """Like :func:`parse_event_time`, also accepting a space between date and time."""
    spaced = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:)"
    return parse_event_time(F.regexp_replace(text, spaced, "$1T$2"))
