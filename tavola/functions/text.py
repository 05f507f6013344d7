"""Text normalisation for grouping labels that vary in case and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def label_key(text: Column) -> Column:
    """Trimmed, lower-cased text, so 'Mains ' and 'MAINS' group as 'mains'."""
    return F.lower(trim_space(text))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | (trim_space(text) == "")
