"""URL path extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional "scheme://" (or a bare "//"), then the host, then the path up to
# the first '?' or '#'. Nothing is decoded and case is kept; a URL with no
# path, or an empty one, gives ''.
URL_PATH_PATTERN = r"^(?:[^/?#]*//)?[^/?#]*(/[^?#]*)?"


def url_path(url: Column | str) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, URL_PATH_PATTERN, 1)
