"""Report columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_STAR = "★"
HALF_STAR = "½"
EMPTY_STAR = "☆"
BAR_LENGTH = 5


def star_rating(col: Column | str, scale: float = 5.0) -> Column:
    """Five-character star bar of a score on a ``scale``-point scale.

    The score is brought to five points first (a 10-point score is halved); the bar is
    ``floor(x)`` full stars, a half star if the remainder is at least 0.5, then empty
    stars up to five characters. NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    x = c.cast("double") * F.lit(BAR_LENGTH / float(scale))
    x = F.least(F.greatest(x, F.lit(0.0)), F.lit(float(BAR_LENGTH)))
    full = F.floor(x).cast("int")
    half = ((x - full) >= 0.5).cast("int")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.repeat(F.lit(FULL_STAR), full),
                 F.repeat(F.lit(HALF_STAR), half),
                 F.repeat(F.lit(EMPTY_STAR), F.lit(BAR_LENGTH) - full - half)))
