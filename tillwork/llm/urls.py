"""URL host and path extraction, without decoding or validation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)
