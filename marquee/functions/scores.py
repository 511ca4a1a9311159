"""Interaction scores and factor products."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_WEIGHT = 0.7
LIKED_WEIGHT = 0.3


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def interaction_score(rating: Column | str, liked: Column | str,
                      rating_weight: float = RATING_WEIGHT,
                      liked_weight: float = LIKED_WEIGHT,
                      nulls_as_zero: bool = True) -> Column:
    """``rating_weight * rating + liked_weight * liked`` in double arithmetic.

    ``liked`` may be boolean or 0/1. With ``nulls_as_zero`` a NULL rating or flag counts
    as 0; otherwise the score is NULL when either input is NULL.
    """
    r = _col(rating).cast("double")
    lk = _col(liked).cast("int").cast("double")
    if nulls_as_zero:
        r = F.coalesce(r, F.lit(0.0))
        lk = F.coalesce(lk, F.lit(0.0))
    return F.lit(float(rating_weight)) * r + F.lit(float(liked_weight)) * lk


def dot(left: Column | str, right: Column | str) -> Column:
    """Dot product of two equal-length double arrays, summed left to right."""
    products = F.zip_with(_col(left), _col(right), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
