"""Parsing of the till's invoice-time text into a zone-less timestamp.

The export writes invoice times mostly as ``M/d/yyyy H:mm`` (one- or two-digit
month, day and hour, two-digit minute) and sometimes as ISO
``yyyy-MM-dd HH:mm:ss``.  Anything else - junk text, empty text, an impossible
date such as 31 February or month 13 - becomes null.

The value is a wall-clock time with no zone.  The till format is rewritten as
ISO text by one regular-expression replacement and both forms go through
``try_cast`` to ``timestamp_ntz``: the cast checks the calendar (31 February,
hour 24 and minute 60 give null, not an error), never consults the session time
zone, and stays inside generated code, which is several times cheaper per row
than splitting the text and assembling the fields one by one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Till format: month/day/year hour:minute, e.g. 3/14/2022 9:05.
US_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
# ISO format with seconds, e.g. 2022-03-14 09:05:00.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# The till format's fields, captured for reordering into ISO order.
US_FIELDS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
US_AS_ISO = "$3-$1-$2 $4:$5"


def parse_invoice_time(text: Column | str) -> Column:
    """``timestamp_ntz`` from invoice-time text; null when it is not a valid time."""
    text = F.col(text) if isinstance(text, str) else text
    from_us = F.regexp_replace(text, US_FIELDS, US_AS_ISO).try_cast("timestamp_ntz")
    from_iso = text.try_cast("timestamp_ntz")
    return (F.when(text.rlike(US_PATTERN), from_us)
             .when(text.rlike(ISO_PATTERN), from_iso))
