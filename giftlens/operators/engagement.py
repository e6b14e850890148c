"""Email, web-site and sharing features and labels as of T.

Each source is reduced to one row set (one row per donor and email, or one
distinct web row), and every feature and label over it is an aggregate
group, so a snapshot scans and shuffles each source once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.functions.stats import EPS
from giftlens.functions.text import finite_number
from giftlens.functions.timecols import lit_date, local_month_start, parse_utc_text, utc_date, whole_months_between
from giftlens.operators.aggregation import Group, run_groups

c = F.col

CART_PAGE = "/donors/givingcart.html"
PAGE_KINDS = {"project": "/project/", "teacher": "/classroom/", "search": "/donors/search.html"}
DEVICES = ("mobile", "desktop", "tablet")


def _utc_midnight(d: dt.date) -> Column:
    return F.lit(dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc))


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


# ---------------------------------------------------------------- email

def email_by_id(email_events: DataFrame) -> DataFrame:
    """One row per (donor, email): replays collapse; opens, clicks and unsubscribes become flags."""
    return (
        email_events.where(c("donor_id").isNotNull())
        .groupBy("donor_id", "email_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.min(local_month_start("sent_at")).alias("m"),
            F.max(c("last_opened_at").isNotNull().cast("int")).alias("opened"),
            F.max(c("last_clicked_at").isNotNull().cast("int")).alias("clicked"),
            F.max(F.coalesce(c("is_campaign_email"), F.lit(False)).cast("int")).alias("campaign"),
            F.max(F.coalesce(c("event_type") == "unsubscribe", F.lit(False)).cast("int")).alias("unsub_event"),
            F.max("unsubscribed_at").alias("unsub_at"),
        )
    )


EMAIL_FEATURE_COLUMNS = [
    "emails_sent_3m", "emails_opened_3m", "emails_clicked_3m", "email_open_rate_3m", "email_click_rate_3m",
    "emails_sent_12m", "emails_opened_12m", "emails_clicked_12m", "email_open_rate_12m", "email_click_rate_12m",
    "email_open_rate_velocity_3m_vs_12m", "days_since_last_email_sent",
]


def email_feature_group(as_of: dt.date) -> Group:
    """Volume, open and click rates over completed months before T, rate trend and recency."""
    t = lit_date(as_of)
    past = F.add_months("m", 1) <= t
    aggs = [F.count(F.when(past, 1)).alias("_em_hist"), F.max(F.when(past, c("m"))).alias("em_last")]
    finals = []
    for w in (3, 12):
        inw = past & (c("m") >= F.add_months(t, -w))
        aggs += [
            F.sum(F.when(inw, 1)).alias(f"em_s{w}"),
            F.sum(F.when(inw, c("opened"))).alias(f"em_o{w}"),
            F.sum(F.when(inw, c("clicked"))).alias(f"em_k{w}"),
        ]
        sent = c(f"em_s{w}") + F.lit(EPS)
        finals += [
            (f"emails_sent_{w}m", c(f"em_s{w}"), "bigint"),
            (f"emails_opened_{w}m", c(f"em_o{w}"), "bigint"),
            (f"emails_clicked_{w}m", c(f"em_k{w}"), "bigint"),
            (f"email_open_rate_{w}m", c(f"em_o{w}") / sent, "double"),
            (f"email_click_rate_{w}m", c(f"em_k{w}") / sent, "double"),
        ]
    rate3 = c("em_o3") / (c("em_s3") + F.lit(EPS))
    rate12 = c("em_o12") / (c("em_s12") + F.lit(EPS))
    finals += [
        ("email_open_rate_velocity_3m_vs_12m", rate3 - rate12, "double"),
        ("days_since_last_email_sent", F.datediff(t, c("em_last")), "int"),
    ]
    return Group("email_features", aggs, finals, gate="_em_hist")


EMAIL_LABEL_COLUMNS = [
    "label_email_open_rate_next_90d", "label_email_click_rate_next_90d", "label_will_open_next_campaign_email",
    "label_will_click_next_campaign_email", "label_will_unsubscribe_next_90d",
]


def email_label_group(as_of: dt.date, window_days: int = 90) -> Group:
    """Open / click rates over the next 90 days, response to the next campaign email, unsubscribing."""
    start, end = _utc_midnight(as_of), _utc_midnight(as_of + dt.timedelta(days=window_days))
    in_w = (c("sent_at") >= start) & (c("sent_at") < end)
    unsub = (in_w & (c("unsub_event") == 1)) | ((c("unsub_at") >= start) & (c("unsub_at") < end))
    nxt = F.min_by(F.struct("opened", "clicked"),
                   F.when((c("campaign") == 1) & (c("sent_at") > start), F.struct("sent_at", "email_id")))
    return Group(
        "email_labels",
        [
            F.count(F.when(in_w, 1)).alias("el_sent"),
            F.sum(F.when(in_w, c("opened"))).alias("el_opened"),
            F.sum(F.when(in_w, c("clicked"))).alias("el_clicked"),
            nxt.alias("el_next"),
            _flag(unsub).alias("el_unsub"),
        ],
        [
            ("label_email_open_rate_next_90d", F.when(c("el_sent") > 0, c("el_opened") / c("el_sent")), "double"),
            ("label_email_click_rate_next_90d", F.when(c("el_sent") > 0, c("el_clicked") / c("el_sent")), "double"),
            ("label_will_open_next_campaign_email", c("el_next.opened"), "int"),
            ("label_will_click_next_campaign_email", c("el_next.clicked"), "int"),
            ("label_will_unsubscribe_next_90d", c("el_unsub"), "int"),
        ],
    )


def email_engagement_features(email_events: DataFrame, as_of: dt.date) -> DataFrame:
    rows = email_by_id(email_events)
    return run_groups(rows, [email_feature_group(as_of)], having=c("_em_hist") > 0)


def email_label_table(email_events: DataFrame, as_of: dt.date) -> DataFrame:
    return run_groups(email_by_id(email_events), [email_label_group(as_of)])


# ---------------------------------------------------------------- site

def identified_site_rows(site_sessions: DataFrame, tracking_users: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Web-session rows of identified donors with a parsed UTC start time and day.

    Exact replays are removed first; rows whose start time does not parse drop.
    """
    rows = site_sessions.dropDuplicates() if distinct_rows else site_sessions
    users = tracking_users.where(c("donor_id").isNotNull()).select("tracking_user_id", "donor_id")
    rows = rows.withColumn("start_ts", parse_utc_text("start_time")).where(c("start_ts").isNotNull())
    return rows.join(users, "tracking_user_id").withColumn("day", utc_date("start_ts"))


def _contains(col: str, needle: str) -> Column:
    return F.coalesce(F.lower(c(col)).contains(needle.lower()), F.lit(False))


SITE_ACTIVITY_COLUMNS = [
    "days_with_any_site_activity_3m", "avg_sessions_per_active_day_3m", "avg_session_duration_min_3m",
    "checkout_intent_min_per_session_3m", "campaign_session_share_3m", "days_since_last_cart_visit",
]
SITE_MIX_COLUMNS = [
    "share_project_page_session_pct_3m", "share_teacher_page_session_pct_3m", "share_search_page_session_pct_3m",
    "device_share_mobile_3m", "device_share_desktop_3m", "device_share_tablet_3m",
]


def _site_window(as_of: dt.date) -> Column:
    t = lit_date(as_of)
    return (c("day") < t) & (c("day") >= F.add_months(t, -3))


def site_activity_group(as_of: dt.date) -> Group:
    """Active days, sessions per day, duration, cart intent, campaign share and cart recency."""
    t = lit_date(as_of)
    inw = _site_window(as_of)
    cart = _contains("landing_page", CART_PAGE)
    duration = F.coalesce(finite_number("duration_in_minutes"), F.lit(0.0))
    campaign = c("utm_campaign").isNotNull() & (c("utm_campaign") != "")
    days = c("sa_days")
    return Group(
        "site_activity",
        [
            F.count_distinct(F.when(inw, c("day"))).alias("sa_days"),
            F.count_distinct(F.when(inw, c("session_id"))).alias("sa_sessions"),
            F.sum(F.when(inw, duration)).alias("sa_dur"),
            F.count(F.when(inw & cart, 1)).alias("sa_cart"),
            F.count_distinct(F.when(inw & campaign, c("day"))).alias("sa_campaign_days"),
            F.max(F.when(cart & (c("day") < t), c("day"))).alias("sa_last_cart"),
        ],
        [
            ("days_with_any_site_activity_3m", days, "bigint"),
            ("avg_sessions_per_active_day_3m", c("sa_sessions") / days, "double"),
            ("avg_session_duration_min_3m", c("sa_dur") / c("sa_sessions"), "double"),
            ("checkout_intent_min_per_session_3m", c("sa_cart") / (days + F.lit(EPS)), "double"),
            ("campaign_session_share_3m", c("sa_campaign_days") / (days + F.lit(EPS)), "double"),
            ("days_since_last_cart_visit", F.datediff(t, c("sa_last_cart")), "int"),
        ],
        gate="sa_days",
    )


def site_mix_group(as_of: dt.date) -> Group:
    """Page-kind and device mix over the three months before T."""
    inw = _site_window(as_of)
    device = F.lower(F.trim(c("device_type")))
    aggs = [F.count(F.when(inw, 1)).alias("sm_rows")]
    aggs += [F.count(F.when(inw & _contains("landing_page", needle), 1)).alias(f"sm_{k}") for k, needle in PAGE_KINDS.items()]
    aggs += [F.count(F.when(inw & (device == d), 1)).alias(f"sm_dev_{d}") for d in DEVICES]
    pages = c("sm_project") + c("sm_teacher") + c("sm_search") + F.lit(EPS)
    finals = [(f"share_{k}_page_session_pct_3m", c(f"sm_{k}") / pages, "double") for k in PAGE_KINDS]
    finals += [(f"device_share_{d}_3m", c(f"sm_dev_{d}") / (c("sm_rows") + F.lit(EPS)), "double") for d in DEVICES]
    return Group("site_mix", aggs, finals, gate="sm_rows")


SITE_LABEL_COLUMNS = ["label_will_visit_site_next_30d", "label_num_sessions_next_90d", "label_project_page_views_next_90d"]


def site_label_group(as_of: dt.date) -> Group:
    """Visits within 30 days, distinct sessions and project page views within 90 days."""
    t = lit_date(as_of)
    in90 = (c("day") >= t) & (c("day") < F.date_add(t, 90))
    in30 = (c("day") >= t) & (c("day") < F.date_add(t, 30))
    return Group(
        "site_labels",
        [
            _flag(in30).alias("sl_visit"),
            F.count_distinct(F.when(in90, c("session_id"))).alias("sl_sessions"),
            F.count(F.when(in90 & _contains("landing_page", "/project/"), 1)).alias("sl_pages"),
        ],
        [
            ("label_will_visit_site_next_30d", c("sl_visit"), "int"),
            ("label_num_sessions_next_90d", c("sl_sessions"), "bigint"),
            ("label_project_page_views_next_90d", c("sl_pages"), "bigint"),
        ],
    )


def site_activity_features(site_sessions: DataFrame, tracking_users: DataFrame, as_of: dt.date) -> DataFrame:
    rows = identified_site_rows(site_sessions, tracking_users).where(c("day") < lit_date(as_of))
    return run_groups(rows, [site_activity_group(as_of)], having=c("sa_days") > 0)


def site_mix_features(site_sessions: DataFrame, tracking_users: DataFrame, as_of: dt.date) -> DataFrame:
    rows = identified_site_rows(site_sessions, tracking_users).where(_site_window(as_of))
    return run_groups(rows, [site_mix_group(as_of)])


def site_label_table(site_sessions: DataFrame, tracking_users: DataFrame, as_of: dt.date) -> DataFrame:
    t = lit_date(as_of)
    rows = identified_site_rows(site_sessions, tracking_users).where((c("day") >= t) & (c("day") < F.date_add(t, 90)))
    return run_groups(rows, [site_label_group(as_of)])


# ---------------------------------------------------------------- sharing

SHARING_COLUMNS = ["share_events_lifetime", "share_events_12m", "share_active_months_12m", "share_gap_mean_days",
                   "share_gap_cv_days", "share_month_coverage_ratio"]


def share_month_counts(share_actions: DataFrame) -> DataFrame:
    """Tracked share events per (donor, New York month start); repeats each count."""
    return (
        share_actions.where(c("donor_id").isNotNull() & c("event_id").isNotNull())
        .groupBy("donor_id", local_month_start("event_at").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sharing_features(share_actions: DataFrame, as_of: dt.date) -> DataFrame:
    """Sharing volume, active months, rhythm between share months and coverage before T.

    Per-donor windows run over month rows, so their size is bounded by the
    calendar rather than by event counts.
    """
    t = lit_date(as_of)
    months = share_month_counts(share_actions).where(F.add_months("m", 1) <= t)
    w = Window.partitionBy("donor_id").orderBy("m")
    months = months.withColumn("gap", F.datediff(c("m"), F.lag("m").over(w)).cast("double"))
    in12 = c("m") >= F.add_months(t, -12)
    agg = months.groupBy("donor_id").agg(
        F.sum("n").alias("share_events_lifetime"),
        F.sum(F.when(in12, c("n"))).alias("share_events_12m"),
        F.sum(F.when(in12, 1)).alias("share_active_months_12m"),
        F.avg("gap").alias("_gap_mean"),
        F.stddev_samp("gap").alias("_gap_std"),
        F.min("m").alias("_first"),
        F.max("m").alias("_last"),
    )
    span = F.greatest(F.lit(1), whole_months_between(c("_first"), c("_last")))
    return agg.select(
        "donor_id",
        c("share_events_lifetime").cast("bigint"),
        c("share_events_12m").cast("bigint"),
        c("share_active_months_12m").cast("bigint"),
        c("_gap_mean").alias("share_gap_mean_days"),
        (c("_gap_std") / (c("_gap_mean") + F.lit(EPS))).alias("share_gap_cv_days"),
        (F.coalesce(c("share_active_months_12m"), F.lit(0)) / (span + F.lit(EPS))).alias("share_month_coverage_ratio"),
    )
