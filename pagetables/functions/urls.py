"""URL column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def origin(url) -> Column:
    """Scheme and host of an absolute URL, without a trailing slash."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def absolute_url(page_url, href) -> Column:
    """Resolve a link found on ``page_url``.

    An href starting with ``http://`` or ``https://`` is kept; any other href is appended to
    the page's origin. NULL stays NULL.
    """
    href = _col(href)
    return (F.when(href.isNull(), F.lit(None).cast("string"))
            .when(href.startswith("http://") | href.startswith("https://"), href)
            .otherwise(F.concat(origin(page_url), href)))
