"""The modeling universe: donors eligible for a snapshot at T."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.timecols import lit_date, utc_date


def eligible_universe(gifts: DataFrame, subscriptions: DataFrame, as_of: dt.date,
                      eligibility_months: int | None = 24) -> DataFrame:
    """Donors who gave in ``[T - E months, T)`` or were on the monthly program then.

    A subscription qualifies when it was joined (UTC date) before T and was
    not retired before ``T - E months``. With ``eligibility_months=None``
    every donor in either table is included.
    """
    t = lit_date(as_of)
    if eligibility_months is None:
        givers = gifts.select("donor_id")
        members = subscriptions.select("donor_id")
    else:
        start = F.add_months(t, -eligibility_months)
        d = F.col("payment_date")
        givers = gifts.where((d >= start) & (d < t)).select("donor_id")
        retired = utc_date("retired_at")
        members = subscriptions.where(
            (utc_date("joined_at") < t) & (F.col("retired_at").isNull() | (retired >= start))
        ).select("donor_id")
    spine = givers.unionByName(members).where(F.col("donor_id").isNotNull()).distinct()
    return spine.withColumn("as_of", t)
