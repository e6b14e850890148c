"""Warehouse extracts: raw payment, project, email, web and subscription facts to flat tables.

Money is summed once per payment (or charge) id. Payment filters are semi
and anti joins, which never fan rows out, and attribute joins are on
unique dimension keys. The gift extract itself is in ``warehouse``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.functions.text import finite_number, is_true, nonblank, zip5
from giftlens.functions.timecols import lit_date, local_date, local_month_text, parse_utc_text, utc_date
from giftlens.operators.donor_profile import project_scope

c = F.col

# Payment-method recodes of the extract.
CREDIT_CARD_TYPES = ["cc-amex", "cc-visa", "cc-mastercard", "cc-discover", "cc-google", "cc-diners", "cc-jcb", "cc-unionpay", "cc-legacy"]
PASS_THROUGH_TYPES = ["amazon", "paypal", "check"]
# Check types that mark a donor-advised-fund payment.
DAF_CHECK_TYPES = ["DONOR_ADVISED_FUND", "IRA", "CHARIOT_DAF"]
# Green-giving tiers: (minimum distinct gifts, minimum green amount) over three years.
GREEN_TIERS = [(8, 100), (4, 200), (2, 500), (1, 1000)]
# Grade bands kept as themselves; NULL becomes '' and anything else 'unknown'.
GRADE_BANDS = ["Grades PreK-2", "Grades 3-5", "Grades 6-8", "Grades 9-12"]

EMAIL_SINCE = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
SITE_SINCE = dt.date(2024, 7, 1)


def _utc_midnight(d: dt.date) -> Column:
    return F.lit(dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc))


def payment_type_recode(col: str = "payment_type_detailed") -> Column:
    x = c(col)
    return (
        F.when(x.isin(CREDIT_CARD_TYPES), F.lit("credit"))
        .when(x == "debit", F.lit("giftcard"))
        .when(x.isin(PASS_THROUGH_TYPES), x)
        .otherwise(F.lit("OTHER"))
    )


def payment_recodes(payments: DataFrame) -> DataFrame:
    """Payment type, DAF, gift-card and green flags of each raw payment."""
    return payments.select(
        "payment_id",
        payment_type_recode().alias("payment_type"),
        F.when(c("received_check_type").isin(DAF_CHECK_TYPES), 1).otherwise(0).alias("daf_payment"),
        F.when(F.coalesce(c("donation_type") != "donation", F.lit(False)), 1).otherwise(0).alias("gift_card_purchase"),
        c("is_green").cast("int").alias("is_green_payment"),
    )


def _gift_key() -> Column:
    return F.coalesce(c("donation_id"), c("gift_purchase_id"))


def green_payments(payments: DataFrame, donor_accounts: DataFrame, projects: DataFrame, since: Column, until: Column,
                   exclude_pr: bool, local_dates: bool) -> DataFrame:
    """Green payments in a period from non-grant donors, without government-sponsored (and PR) projects."""
    when = local_date("received_at") if local_dates else c("received_at")
    p = payments.where(is_true("is_green") & (when >= since) & (when < until))
    donors = donor_accounts.where(~is_true("grant_account")).select("donor_id")
    p = p.join(donors, "donor_id", "left_semi")
    excluded = is_true("sponsor_is_government")
    if exclude_pr:
        excluded = excluded | F.coalesce(F.upper(c("school_state")) == "PR", F.lit(False))
    bad_projects = projects.where(excluded).select("project_id")
    return p.join(bad_projects, "project_id", "left_anti")


def eligible_donors(payments: DataFrame, donor_accounts: DataFrame, projects: DataFrame, as_of: dt.date,
                    lookback_years: int = 3) -> DataFrame:
    """Donors qualifying by three-year green giving tiers as of T (instant T 00:00 UTC)."""
    since = _utc_midnight(as_of.replace(year=as_of.year - lookback_years))
    p = green_payments(payments, donor_accounts, projects, since, _utc_midnight(as_of), exclude_pr=True, local_dates=False)
    agg = p.groupBy("donor_id").agg(
        F.count_distinct(_gift_key()).alias("green_count_3y"),
        F.sum("amount").cast("decimal(38,2)").alias("green_amount_3y"),
    )
    tier = None
    for n, amount in GREEN_TIERS:
        cond = (c("green_count_3y") >= n) & (c("green_amount_3y") >= amount)
        tier = cond if tier is None else tier | cond
    return agg.where(tier).select("donor_id", c("green_count_3y").cast("bigint"), "green_amount_3y")


def donor_summary(payments: DataFrame, donor_accounts: DataFrame, projects: DataFrame, subscriptions: DataFrame,
                  recurring_charges: DataFrame, as_of: dt.date, lookback_years: int = 3) -> DataFrame:
    """Three-year green giving, teacher and referral flags and all-time monthly charges per donor."""
    since = lit_date(as_of.replace(year=as_of.year - lookback_years))
    p = green_payments(payments, donor_accounts, projects, since, lit_date(as_of), exclude_pr=False, local_dates=True)
    green = p.groupBy("donor_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("payment_green_amount"),
        F.count_distinct(_gift_key()).alias("payment_green_count"),
    )
    charges = recurring_charges.where(c("event_type").isin(0, 1)).select("charge_id", "subscription_id", "amount")
    recurring = charges.join(subscriptions.select("subscription_id", "donor_id"), "subscription_id").groupBy("donor_id").agg(
        F.sum("amount").alias("_recurring"))
    accounts = donor_accounts.select(
        "donor_id",
        F.when(is_true("first_cart_is_teacher_referred"), "Yes").otherwise("No").alias("teacher_referred"),
        F.when(F.coalesce(F.lower(F.trim(c("is_teacher"))) == "yes", F.lit(False)), "Yes").otherwise("No").alias("is_teacher"),
    )
    j = green.join(accounts, "donor_id", "left").join(recurring, "donor_id", "left")
    return j.select(
        "donor_id", "teacher_referred", "is_teacher", "payment_green_amount", c("payment_green_count").cast("bigint"),
        F.coalesce(c("_recurring"), F.lit(0)).cast("decimal(38,2)").alias("recurring_total"),
    )


def donor_zip_geocode(donor_accounts: DataFrame, zip_census: DataFrame) -> DataFrame:
    """ZIP5 and census centroid of each donor account."""
    z = zip_census.select("zip5", c("centroid_lat").alias("lat"), c("centroid_lon").alias("lon"))
    d = donor_accounts.select("donor_id", zip5("donor_zip").alias("zip5"))
    return d.join(F.broadcast(z), "zip5", "left").select("donor_id", "zip5", "lat", "lon")


def email_monthly(email_events: DataFrame, donor_accounts: DataFrame, since: dt.datetime = EMAIL_SINCE) -> DataFrame:
    """Distinct sent / opened / clicked emails per donor, type and New York send month."""
    e = email_events.where(c("sent_at") >= F.lit(since))
    return email_monthly_counts(e, donor_accounts)


def email_monthly_counts(e: DataFrame, donor_accounts: DataFrame) -> DataFrame:
    known = donor_accounts.select("donor_id").distinct().withColumn("_known", F.lit(True))
    e = e.join(known, "donor_id", "left").withColumn("donor_id", F.when(c("_known"), c("donor_id")))
    per_email = e.groupBy("donor_id", "email_type", local_month_text("sent_at").alias("email_sent_month"), "email_id").agg(
        F.max(c("last_opened_at").isNotNull().cast("int")).alias("o"),
        F.max(c("last_clicked_at").isNotNull().cast("int")).alias("k"),
    )
    return per_email.groupBy("donor_id", "email_type", "email_sent_month").agg(
        F.count("email_id").alias("email_sent_count"),
        F.sum("o").cast("bigint").alias("email_open_count"),
        F.sum("k").cast("bigint").alias("email_click_count"),
    )


def monthly_charges(subscriptions: DataFrame, recurring_charges: DataFrame) -> DataFrame:
    """Positive charge totals per donor and UTC charge day with subscription status columns."""
    subs = subscriptions.select("subscription_id", "donor_id", "is_active")
    ch = recurring_charges.where(c("event_type").isin(0, 1)).join(subs, "subscription_id")
    daily = ch.groupBy("donor_id", utc_date("created_at").alias("charge_date")).agg(
        F.sum("amount").alias("monthly_subscription_payment_amount"),
        F.max(F.when(is_true("is_active"), 1).otherwise(0)).alias("monthly_subscription_active"),
    ).where(c("monthly_subscription_payment_amount") > 0)
    per_donor = subscriptions.groupBy("donor_id").agg(
        F.max("longest_month_streak").alias("monthly_subscription_longest_streak"),
        local_date(F.min("joined_at")).alias("monthly_subscription_joined_date"),
        local_date(F.max("retired_at")).alias("monthly_subscription_retired_date"),
    )
    j = daily.join(per_donor, "donor_id", "left")
    return j.select(
        "donor_id", "charge_date", c("monthly_subscription_active").cast("int"),
        c("monthly_subscription_longest_streak").cast("bigint"),
        "monthly_subscription_joined_date", "monthly_subscription_retired_date",
        c("monthly_subscription_payment_amount").cast("decimal(38,2)"),
    )


def project_dates(projects: DataFrame) -> DataFrame:
    """New York posted, funded and expiry dates of in-scope projects."""
    return project_scope(projects).select(
        "school_id", "teacher_id", "project_id",
        local_date("posted_at").alias("project_last_posted_date"),
        local_date("funded_at").alias("project_funded_date"),
        local_date("expired_at").alias("project_expiration_date"),
    )


def share_monthly(share_actions: DataFrame) -> DataFrame:
    """Tracked share events per donor and New York month (every row with an event id counts)."""
    return share_actions.groupBy("donor_id", local_month_text("event_at").alias("share_sent_month")).agg(
        F.count("event_id").alias("share_event_count"))


# ---------------------------------------------------------------- web sessions

def parsed_sessions(site_sessions: DataFrame, tracking_users: DataFrame) -> DataFrame:
    """Session rows of identified donors with a parsed start instant (unparseable rows drop)."""
    users = tracking_users.where(c("donor_id").isNotNull()).select("tracking_user_id", "donor_id", "joined_at")
    rows = site_sessions.withColumn("start_ts", parse_utc_text("start_time")).where(c("start_ts").isNotNull())
    return rows.join(users, "tracking_user_id")


def _session_channel() -> list[Column]:
    src, med = c("utm_source"), c("utm_medium")
    return [
        F.max(F.when(nonblank(src), 1).otherwise(0)).alias("_has_src"),
        F.max(F.when(F.lower(src) == "dc", 1).otherwise(0)).alias("_dc"),
        F.max(F.when(F.lower(med) == "email", 1).otherwise(0)).alias("_email"),
        F.max(F.when(F.lower(med) == "ad", 1).otherwise(0)).alias("_ad"),
        F.max(F.when(c("device_type") == "Mobile", 1).otherwise(0)).alias("_mobile"),
        F.max(F.when(c("device_type") == "Desktop", 1).otherwise(0)).alias("_desktop"),
        F.max(F.when(c("device_type") == "Tablet", 1).otherwise(0)).alias("_tablet"),
    ]


def _classified(df: DataFrame) -> DataFrame:
    channel = (
        F.when(c("_has_src") == 0, "unattributed").when(c("_dc") == 1, "sharetools")
        .when(c("_email") == 1, "email").when(c("_ad") == 1, "ad").otherwise("other")
    )
    device = F.when(c("_mobile") == 1, "Mobile").when(c("_desktop") == 1, "Desktop").when(c("_tablet") == 1, "Tablet")
    return df.withColumn("session_channel", channel).withColumn("session_device_type", device)


def session_channel_device(site_sessions: DataFrame, tracking_users: DataFrame) -> DataFrame:
    """One acquisition channel and one device per identified session-day, by priority."""
    rows = parsed_sessions(site_sessions, tracking_users).withColumn("activity_date", utc_date("start_ts"))
    per = rows.groupBy("donor_id", "activity_date", "session_id").agg(*_session_channel())
    return _classified(per).select("donor_id", "activity_date", "session_id", "session_channel", "session_device_type")


def _latest_nonblank(col: str) -> Column:
    return F.max_by(c(col), F.when(nonblank(col), F.struct(c("start_ts"), c(col))))


def site_day_location(site_sessions: DataFrame, tracking_users: DataFrame) -> DataFrame:
    """Latest non-blank region and city per identified donor and UTC day, chosen independently."""
    rows = parsed_sessions(site_sessions, tracking_users).withColumn("activity_date", utc_date("start_ts"))
    return rows.groupBy("donor_id", "activity_date").agg(
        _latest_nonblank("region").alias("region"), _latest_nonblank("city").alias("city"))


def site_daily(site_sessions: DataFrame, tracking_users: DataFrame, since: dt.date = SITE_SINCE) -> DataFrame:
    """Daily web activity per identified donor and New York day from ``since``.

    Sessions, duration and checkout sums, per-session channel shares, modal
    device (ties and all-unknown go to Mobile), landing-page counts, a
    campaign flag and the day's latest non-blank region and city.
    """
    rows = parsed_sessions(site_sessions, tracking_users).withColumn("activity_date", local_date("start_ts"))
    rows = rows.where(c("activity_date") >= lit_date(since))
    keys = ["donor_id", "activity_date"]
    sessions = _classified(rows.groupBy(*keys, "session_id").agg(*_session_channel()))
    n = F.count(F.lit(1))
    mix = sessions.groupBy(*keys).agg(
        *[(F.count(F.when(c("session_channel") == ch, 1)) / n).alias(f"share_{ch}")
          for ch in ("unattributed", "sharetools", "email", "ad", "other")],
        *[F.count(F.when(c("session_device_type") == d, 1)).alias(f"_{d.lower()}_ct") for d in ("Mobile", "Desktop", "Tablet")],
    )
    page = F.lower(F.coalesce(c("landing_page"), F.lit("")))
    day = rows.groupBy(*keys).agg(
        F.datediff(c("activity_date"), local_date(F.min("joined_at"))).alias("tenure_days"),
        _latest_nonblank("region").alias("region"),
        _latest_nonblank("city").alias("city"),
        F.count_distinct("session_id").alias("sessions_day"),
        F.sum(F.coalesce(finite_number("duration_in_minutes"), F.lit(0.0))).alias("duration_sum_min"),
        F.sum(F.coalesce(finite_number("time_to_checkout_in_minutes"), F.lit(0.0))).alias("time_to_checkout_sum_min"),
        F.count(F.when(page.contains("/project/"), 1)).alias("project_page_visits_day"),
        F.count(F.when(page.contains("/classroom/"), 1)).alias("teacher_page_visits_day"),
        F.count(F.when(page.contains("/donors/search.html"), 1)).alias("search_visits_day"),
        F.count(F.when(page.contains("/donors/givingcart.html"), 1)).alias("cart_visits_day"),
        F.max(F.when(nonblank("utm_campaign"), 1).otherwise(0)).alias("came_from_campaign"),
    )
    j = day.join(mix, keys)
    m, d, t = c("_mobile_ct"), c("_desktop_ct"), c("_tablet_ct")
    device = F.when((m >= d) & (m >= t), "Mobile").when(d >= t, "Desktop").otherwise("Tablet")
    return j.select(
        *keys, "tenure_days", "region", "city", c("sessions_day").cast("bigint"), "duration_sum_min", "time_to_checkout_sum_min",
        *[f"share_{ch}" for ch in ("unattributed", "sharetools", "email", "ad", "other")],
        device.alias("device_type"),
        c("project_page_visits_day").cast("bigint"), c("teacher_page_visits_day").cast("bigint"),
        c("search_visits_day").cast("bigint"), c("cart_visits_day").cast("bigint"), c("came_from_campaign").cast("int"),
    )
