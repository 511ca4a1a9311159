"""Pseudonymisation of personal data before it leaves the operational tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_HASH_CHARS = 16


def mask_email(col: Column | str) -> Column:
    """First 16 lower-case hex characters of the unsalted SHA-256 of the UTF-8 text.

    The value is hashed exactly as stored (no trimming or case folding); NULL stays
    NULL and '' stays ''. This is pseudonymisation: equal emails give equal hashes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", c).otherwise(F.substring(F.sha2(c, 256), 1, EMAIL_HASH_CHARS))


def mask_name(col: Column | str) -> Column:
    """Keeps the first character and replaces every further character with '*'.

    Characters are Unicode code points; a one-character name becomes '***', '' stays
    '' and NULL stays NULL. White space counts and is not trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    return (F.when(c.isNull() | (n == 0), c)
            .when(n == 1, F.lit("***"))
            .otherwise(F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), n - 1))))
