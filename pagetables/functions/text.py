"""Text and time column expressions used by cleaning and reporting.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scrape time as the scraper writes it: ISO-8601 local time, fraction of 1 to 6 digits optional.
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# How scrape times are written when taken from a page's fetch time: always six fraction digits.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs, newlines and no-break spaces stay."""
    return F.trim(_col(c))


def text_length(c) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(c)).cast("int")


def word_count(c) -> Column:
    """Number of U+0020 characters plus one: pieces between single spaces, empty ones included."""
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def default_empty_array(c) -> Column:
    """Replace a NULL array of strings with ``[]``."""
    return F.coalesce(_col(c), F.array().cast("array<string>"))


def distinct_array(c) -> Column:
    """Remove repeated elements, keeping first occurrences; one NULL and one '' may remain."""
    return F.array_distinct(_col(c))


def clean_tags(c) -> Column:
    """The cleaned form of a tag array: NULL becomes ``[]``, then repeats are removed."""
    return distinct_array(default_empty_array(c))


def digest(c) -> Column:
    """16 bytes that stand for a longer text where it is only compared."""
    return F.unhex(F.md5(_col(c)))


def is_iso_local_time(c) -> Column:
    """True when the string is ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` and names a real date and time."""
    c = _col(c)
    return F.coalesce(c.rlike(ISO_LOCAL_TIME) & parse_iso_local_time(c).isNotNull(), F.lit(False))


def parse_iso_local_time(c) -> Column:
    """Zone-less timestamp of an ISO local time string; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_TIME), c.try_cast("timestamp_ntz"))


def iso_micros(ts) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return F.date_format(_col(ts), ISO_MICROS_FORMAT)
