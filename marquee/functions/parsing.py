"""Typing of values as they arrive: timestamps, ages as text, ratings as doubles."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(col: Column | str) -> Column:
    """Truncates a ``timestamp_ntz`` to whole seconds without going through a time zone."""
    c = _col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c),
                                F.hour(c), F.minute(c), F.second(c))


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, built from the
    character database rather than listed by hand."""
    source, target = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def parse_age(col: Column | str, default: int = 0) -> Column:
    """Age sent as text: its integer value when it is non-empty and made only of decimal
    digits of any script, else ``default`` (also for NULL and for values beyond int)."""
    ascii_digits = F.translate(_col(col), _DIGITS_FROM, _DIGITS_TO)
    value = F.when(ascii_digits.rlike(r"\A[0-9]+\z"), ascii_digits.try_cast("int"))
    return F.coalesce(value, F.lit(default))


def store_rating(col: Column | str) -> Column:
    """A rating as sent (double) stored with one decimal, halves away from zero, rounding
    the shortest decimal form of the double (3.96 -> 4.0, 4.25 -> 4.3). NULL when it
    does not fit ``decimal(2,1)``."""
    return _col(col).try_cast("decimal(2,1)")
