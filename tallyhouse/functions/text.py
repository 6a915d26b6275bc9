"""Locale-independent text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, length, lower, octet_length, trim, when


def lower_case(text: Column | str) -> Column:
    """Lowercase text using the default Unicode case mapping.

    The built-in ``lower`` uses the JVM locale for non-ASCII text, so an executor with a Turkish
    locale would produce different results. ASCII text still uses the much faster built-in.
    """
    unicode_lower = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        unicode_lower
    )


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase the text."""
    return lower_case(trim(text))
