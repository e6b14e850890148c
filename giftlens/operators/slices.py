"""Small end-to-end slices over gifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.timecols import lit_date


def rfm_next90(gifts: DataFrame, as_of: dt.date, active_months: int = 24, horizon_days: int = 90) -> DataFrame:
    """Recency, frequency and value at T with a next-``horizon_days`` giving label.

    One row per donor who gave in ``[T - active_months, T)``; one aggregation
    over gifts before ``T + horizon_days``.
    """
    t = lit_date(as_of)
    d, amt = F.col("payment_date"), F.col("payment_amount")
    h = d < t
    rows = gifts.where(d < F.date_add(t, horizon_days))
    agg = rows.groupBy("donor_id").agg(
        F.count(F.when((d >= F.add_months(t, -active_months)) & h, 1)).alias("_active"),
        F.max(F.when(h, d)).alias("_last"),
        F.count(F.when(h, 1)).alias("lifetime_gift_count"),
        F.sum(F.when(h, amt)).alias("lifetime_amount"),
        F.coalesce(F.sum(F.when(h & (d >= F.add_months(t, -12)), amt)), F.lit(0.0)).alias("gift_amount_12m"),
        F.max(F.when(d >= t, 1).otherwise(0)).alias("label_will_give_next_90d"),
    )
    return agg.where(F.col("_active") > 0).select(
        "donor_id",
        F.datediff(t, F.col("_last")).cast("int").alias("days_since_last_gift"),
        F.col("lifetime_gift_count").cast("bigint"),
        F.col("lifetime_amount").cast("double"),
        F.col("gift_amount_12m").cast("double"),
        F.col("label_will_give_next_90d").cast("int"),
    )
