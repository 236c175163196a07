"""Text normalisation used to find repeated names and accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Employee codes are 'EMP_C' followed by one or more ASCII digits, matched in full.
EMPLOYEE_CODE_PATTERN = r"^EMP_C[0-9]+\z"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_email(c: Column) -> Column:
    """Surrounding white space removed, lower case; inner spaces are kept."""
    return F.lower(strip_space(c))


def normalise_name(c: Column) -> Column:
    """Surrounding white space removed, inner runs of white space made one space, lower case;
    accents are kept."""
    return F.lower(F.regexp_replace(strip_space(c), r"\s+", " "))


def without_space(c: Column) -> Column:
    """Every white-space character removed."""
    return F.regexp_replace(c, r"\s", "")


def digits_only(c: Column) -> Column:
    """Only the ASCII digits of a text."""
    return F.regexp_replace(c, r"[^0-9]", "")
