"""Giving history as of a date in each row, instead of one date for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.functions.timecols import local_date

c = F.col

#: Sums of money are exact, so that the difference of two running totals is the sum between them.
_MONEY = "decimal(38,8)"


def totals_before(gifts: DataFrame, questions: DataFrame, day: str = "day") -> DataFrame:
    """Gifts of each questioned donor strictly before each questioned day: ``n``, ``amount`` and ``last_gift``.

    ``questions`` has ``donor_id`` and ``day``. Gifts and questions are first reduced to one row per donor and day and
    then merged in time order, so a donor has at most two rows a day however many gifts and questions there are.
    """
    given = gifts.groupBy("donor_id", c("payment_date").alias(day)).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(c("payment_amount").cast(_MONEY)).cast(_MONEY).alias("_amount"))
    asked = questions.select("donor_id", day).distinct()
    both = given.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("donor_id").orderBy(F.unix_date(day)).rangeBetween(Window.unboundedPreceding, -1)
    return both.select(
        "donor_id", day, "_asked", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n"),
        F.coalesce(F.sum("_amount").over(before), F.lit(0)).cast(_MONEY).alias("amount"),
        F.max(F.when(c("_n") > 0, c(day))).over(before).alias("last_gift"),
    ).where("_asked").drop("_asked")


def campaign_email_response(email_events: DataFrame, gifts: DataFrame, response_days: int = 30) -> DataFrame:
    """For every campaign email, the donor's giving before its New York day, and what the donor did with it.

    Repeated rows of an email count once. History columns are NULL, not 0, where the donor has no gift in their window.
    """
    emails = email_events.where(F.coalesce(c("is_campaign_email"), F.lit(False)) & c("donor_id").isNotNull()) \
        .dropDuplicates(["email_id"]).select(
            "email_id", "donor_id", local_date("sent_at").alias("as_of"),
            F.when(c("last_opened_at").isNotNull(), 1).otherwise(0).alias("opened"),
            F.when(c("last_clicked_at").isNotNull(), 1).otherwise(0).alias("clicked"))
    days = emails.select("donor_id", "as_of").distinct().select("donor_id", "as_of", F.explode(F.array(
        F.struct(F.lit("now").alias("role"), c("as_of").alias("day")),
        F.struct(F.lit("year_ago").alias("role"), F.add_months("as_of", -12).alias("day")),
        F.struct(F.lit("later").alias("role"), F.date_add("as_of", response_days).alias("day")))).alias("q")).select("donor_id", "as_of", "q.*")
    known = days.join(totals_before(gifts, days), ["donor_id", "day"])
    at = lambda role, column: F.max(F.when(c("role") == role, c(column)))
    history = known.groupBy("donor_id", "as_of").agg(
        *[at(role, column).alias(f"{role}_{column}") for role in ("now", "year_ago", "later") for column in ("n", "amount")],
        at("now", "last_gift").alias("last_gift"))
    recent = c("now_n") - c("year_ago_n")
    return emails.join(history, ["donor_id", "as_of"]).select(
        "email_id", "donor_id", "as_of",
        F.when(c("now_n") > 0, c("now_n")).alias("lifetime_gift_count"),
        F.when(c("now_n") > 0, c("now_amount")).cast("double").alias("lifetime_amount"),
        F.when(recent > 0, recent).alias("gift_count_12m"),
        F.when(recent > 0, c("now_amount") - c("year_ago_amount")).cast("double").alias("gift_amount_12m"),
        F.datediff("as_of", "last_gift").alias("days_since_last_gift"), "opened", "clicked",
        F.when(c("later_n") > c("now_n"), 1).otherwise(0).alias("will_give_next_30d"))
