"""Column masking functions for PII."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(address: Column) -> Column:
    """Mask an email address as its first two characters, followed by `***@` and the domain.

    The domain is empty if the address has no `@`. Nulls are preserved.
    """
    return F.concat(
        F.substring(address, 1, 2),
        F.lit("***@"),
        F.regexp_extract(address, "@([^@]*)", 1),
    )


def withhold(value: Column) -> Column:
    """Replace `value` with a null of the same type."""
    return F.when(F.lit(False), value)
