"""Donor identity, home-ZIP demographics, future opportunity and latest-gift referral."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.text import is_true, zip5
from giftlens.functions.timecols import lit_date, local_date, local_month_start, utc_date
from giftlens.operators.gift_history import (
    donor_history,
    earliest_zip_group,
    entity_features,
    gift_entities,
    identity_gift_group,
    latest_referral_group,
)

c = F.col

ZIP_ATTRIBUTES = [
    "pct_households_with_children", "pct_in_labor_force", "unemployment_rate", "pct_single_parent",
    "pct_minority", "avg_household_size", "median_age", "median_home_value",
]

# Fiscal 2022 starts on 2021-07-01: projects posted earlier are out of scope.
PROJECT_POSTED_SINCE = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)


def members_before(subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct donors with a subscription joined (UTC date) before T."""
    return (
        subscriptions.where((utc_date("joined_at") < lit_date(as_of)) & c("donor_id").isNotNull())
        .select("donor_id").distinct()
    )


def donor_identity_flags(gifts: DataFrame, subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """History flags and donor type for donors with gifts or a subscription before T."""
    hist = donor_history(gifts, as_of, [identity_gift_group()]).withColumn("_g", F.lit(1))
    members = members_before(subscriptions, as_of).withColumn("_m", F.lit(1))
    j = hist.join(members, "donor_id", "full")
    g, m = F.coalesce(c("_g"), F.lit(0)), F.coalesce(c("_m"), F.lit(0))
    return j.select(
        "donor_id",
        g.cast("int").alias("has_project_history"),
        m.cast("int").alias("has_monthly_history"),
        F.when((m == 1) & (g == 0), 1).otherwise(0).alias("is_monthly_only_donor"),
        F.when((m == 0) & (g == 1), 1).otherwise(0).alias("is_project_only_donor"),
        F.when((m == 1) & (g == 1), 1).otherwise(0).alias("is_hybrid_donor"),
        "is_teacher", "is_teacher_referred", "is_marketing_subscribed", "is_major_gift_donor",
        "ever_used_account_credit", "current_account_credit_balance",
    )


def zip_attributes(zip_census: DataFrame, prefix: str = "zip_") -> DataFrame:
    """Census attributes keyed by ZIP5; a bounded table (one row per US ZIP)."""
    return zip_census.select(
        c("zip5"),
        *[c(a).cast("double").alias(prefix + a) for a in ZIP_ATTRIBUTES],
        F.log1p(c("total_population").cast("double")).alias(prefix + "log_total_population"),
    )


def donor_zip_demographics(gifts: DataFrame, subscriptions: DataFrame, zip_census: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Census attributes of the donor's earliest known gift ZIP, else the subscription ZIP."""
    gift_zip = donor_history(gifts, as_of, [earliest_zip_group()])
    sub_zip = (
        subscriptions.where(c("donor_zip").isNotNull() & c("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(F.min_by("donor_zip", F.struct("joined_at", "subscription_id")).alias("_sub_zip"))
    )
    spine = gift_zip.select("donor_id").unionByName(members_before(subscriptions, as_of)).distinct()
    j = spine.join(gift_zip, "donor_id", "left").join(sub_zip, "donor_id", "left")
    j = j.select("donor_id", zip5(F.coalesce(c("_gift_zip"), c("_sub_zip"))).alias("donor_zip5"))
    attrs = zip_attributes(zip_census)
    out = j.join(F.broadcast(attrs), j.donor_zip5 == attrs.zip5, "left").drop("zip5")
    return out


def open_projects(projects: DataFrame, as_of: dt.date, horizon_days: int = 365) -> DataFrame:
    """Projects in scope that are open at some point in ``[T, T + horizon]``.

    Open: posted (New York date) on or before ``T + horizon`` and the earlier
    of funded / expired dates on or after T; no end date means not open.
    """
    t = lit_date(as_of)
    scoped = project_scope(projects)
    end = F.least(local_date("funded_at"), local_date("expired_at"))
    return scoped.where((local_date("posted_at") <= F.date_add(t, horizon_days)) & (end >= t))


def project_scope(projects: DataFrame) -> DataFrame:
    """Projects posted since fiscal 2022, excluding essentials lists, Puerto Rico and placeholder ids."""
    return projects.where(
        (c("posted_at") >= F.lit(PROJECT_POSTED_SINCE))
        & (c("project_id") > 0)
        & ~is_true("is_essentials_list")
        & ~F.coalesce(F.upper(c("school_state")) == "PR", F.lit(False))
    )


def future_opportunity(gifts: DataFrame, projects: DataFrame, as_of: dt.date, horizon_days: int = 365) -> DataFrame:
    """Whether the donor's most-funded teacher and school have a project open in the next year."""
    tops = entity_features(gift_entities(gifts, as_of)).select("donor_id", "top_teacher_id", "top_school_id")
    opened = open_projects(projects, as_of, horizon_days)
    teachers = opened.select(c("teacher_id").alias("top_teacher_id")).where(c("top_teacher_id").isNotNull()).distinct().withColumn("_t", F.lit(1))
    schools = opened.select(c("school_id").alias("top_school_id")).where(c("top_school_id").isNotNull()).distinct().withColumn("_s", F.lit(1))
    j = tops.join(teachers, "top_teacher_id", "left").join(schools, "top_school_id", "left")
    return j.select(
        "donor_id",
        F.coalesce(c("_t"), F.lit(0)).cast("int").alias("teacher_still_available_during_range"),
        F.coalesce(c("_s"), F.lit(0)).cast("int").alias("school_still_available_during_range"),
    )


def share_months(share_actions: DataFrame) -> DataFrame:
    """Distinct (donor, New York month start) with a tracked share event."""
    return (
        share_actions.where(c("donor_id").isNotNull() & c("event_id").isNotNull())
        .select("donor_id", local_month_start("event_at").alias("_share_month"))
        .distinct()
    )


def latest_referral_and_sharing(gifts: DataFrame, share_actions: DataFrame, as_of: dt.date) -> DataFrame:
    """Referral channel of the latest gift before T and whether the donor shared in that month."""
    latest = donor_history(gifts, as_of, [latest_referral_group()])
    shares = share_months(share_actions).withColumn("_shared", F.lit(1))
    j = latest.join(
        shares,
        (latest.donor_id == shares.donor_id) & (latest._latest_gift_month == shares._share_month),
        "left",
    )
    return j.select(
        latest.donor_id,
        c("latest_referral_channel"),
        F.coalesce(c("_shared"), F.lit(0)).cast("int").alias("latest_shared_any"),
    )
