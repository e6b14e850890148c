"""Normalisation of flags, ZIP codes and other dirty text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(text: Column | str) -> Column:
    """Trimmed text read as a whole integer when it is all digits, else NULL ('02139' -> 2139)."""
    t = F.trim(_c(text))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def tf_flag(text: Column | str) -> Column:
    """'t' / 'f' text (any case, padded) as 1 / 0; anything else NULL."""
    t = F.lower(F.trim(_c(text)))
    return F.when(t == "t", 1).when(t == "f", 0).cast("int")


def tf_or_word_flag(text: Column | str) -> Column:
    """Like :func:`tf_flag` but also accepts 'true' / 'false'."""
    t = F.lower(F.trim(_c(text)))
    return F.when(t.isin("t", "true"), 1).when(t.isin("f", "false"), 0).cast("int")


def finite_number(text: Column | str) -> Column:
    """Trimmed text as a number; text that is none, NaN and infinity are NULL."""
    x = F.trim(_c(text)).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_true(c: Column | str) -> Column:
    """NULL-tolerant truth test: NULL counts as false."""
    return F.coalesce(_c(c), F.lit(False))


def nonblank(c: Column | str) -> Column:
    c = _c(c)
    return c.isNotNull() & (c != "")
