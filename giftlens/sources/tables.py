"""Declared schemas of the source tables and a reader that never infers types.

Every source is a flat Parquet table named ``<name>.parquet`` under one
folder. Reading with a declared schema keeps the plan stable across files
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GIFT_RECORDS = _schema(
    ("gift_id", L), ("donor_id", L), ("payment_date", DT), ("donation_n", L),
    ("payment_amount", D), ("green_payment_amount", D), ("is_green_payment", S),
    ("account_credit_balance", D), ("account_credit_amount", D),
    ("payment_on_big_event", I), ("subscribed_to_marketing_emails", I), ("is_teacher_referred", I),
    ("is_teacher", I), ("is_monthly_donor", I), ("major_gift_donor", I), ("daf_payment", I),
    ("teacher_id", L), ("school_id", L), ("school_zip", S), ("school_lat_long", S),
    ("donor_zip", S), ("donor_lat_long", S), ("project_category", S), ("project_grade", S),
    ("gift_is_projects_first", I), ("gift_is_projects_last", I), ("gift_card_purchase", I),
    ("sty_status", S), ("optional_donation_rate", D), ("match_xyi_multiplier", D),
    ("referral_source", S), ("referral_medium", S),
    ("teacher_lifetime_projects_fully_funded", L), ("teacher_lifetime_donations", L),
    ("project_got_fully_funded", I), ("project_total_cost", D),
    ("is_classroom_essentials_list", I), ("donation_is_anonymous", I), ("payment_type", S),
)

PAYMENTS = _schema(
    ("payment_id", L), ("donor_id", L), ("donation_id", L), ("gift_purchase_id", L),
    ("project_id", L), ("giving_cart_id", L), ("check_pledge_id", L), ("received_at", TS),
    ("amount", T.DecimalType(12, 2)), ("is_green", B), ("donation_type", S),
    ("payment_type_detailed", S), ("received_check_type", S),
)

PROJECTS = _schema(
    ("project_id", L), ("teacher_id", L), ("school_id", L), ("essentials_list_id", L),
    ("posted_at", TS), ("funded_at", TS), ("expired_at", TS), ("total_cost", D),
    ("is_essentials_list", B), ("sponsor_is_government", B), ("school_state", S),
    ("school_zip", S), ("category", S), ("grade", S),
)

DONOR_ACCOUNTS = _schema(
    ("donor_id", L), ("created_at", TS), ("grant_account", B), ("first_cart_is_teacher_referred", B),
    ("is_teacher", S), ("subscribed_to_marketing_emails", I), ("do_not_contact", S),
    ("major_gift_status", S), ("has_recurring_donation", B), ("donor_zip", S), ("donor_state", S),
)

EMAIL_EVENTS = _schema(
    ("email_id", L), ("donor_id", L), ("email_type", S), ("sent_at", TS), ("last_opened_at", TS),
    ("last_clicked_at", TS), ("unsubscribed_at", TS), ("is_campaign_email", B), ("event_type", S),
    ("ingested_at", TS),
)

SITE_SESSIONS = _schema(
    ("session_id", S), ("tracking_user_id", L), ("start_time", S), ("duration_in_minutes", S),
    ("time_to_checkout_in_minutes", S), ("utm_medium", S), ("utm_source", S), ("utm_campaign", S),
    ("referrer", S), ("landing_page", S), ("device_type", S), ("region", S), ("city", S),
    ("ingested_at", TS),
)

TRACKING_USERS = _schema(("tracking_user_id", L), ("donor_id", L), ("joined_at", TS))

SUBSCRIPTIONS = _schema(
    ("subscription_id", L), ("donor_id", L), ("is_active", B), ("joined_at", TS), ("retired_at", TS),
    ("longest_month_streak", L), ("monthly_amount", D), ("donor_zip", S),
)

RECURRING_CHARGES = _schema(
    ("charge_id", L), ("subscription_id", L), ("event_type", I), ("created_at", TS),
    ("amount", T.DecimalType(10, 2)),
)

SHARE_ACTIONS = _schema(
    ("event_id", L), ("donor_id", L), ("project_id", L), ("event_at", TS), ("share_channel", S),
    ("ingested_at", TS),
)

ZIP_CENSUS = _schema(
    ("zip5", I), ("centroid_lat", D), ("centroid_lon", D), ("total_population", L),
    ("pct_households_with_children", D), ("pct_in_labor_force", D), ("unemployment_rate", D),
    ("pct_single_parent", D), ("pct_minority", D), ("avg_household_size", D), ("median_age", D),
    ("median_home_value", D),
)

BIG_EVENT_DAYS = _schema(("event_date", DT), ("event_name", S), ("is_big_event", B))

DONATIONS = _schema(
    ("donation_id", L), ("feedback_required", S), ("is_sty_offered", B), ("is_sty_eligible", B),
    ("optional_donation_rate", D), ("match_xyi_multiplier", D), ("is_anonymous", B),
)

PAYMENT_ORIGINS = _schema(
    ("payment_id", L), ("source", S), ("medium", S), ("intended_project_id", L), ("batch_name", S),
)

DONOR_CREDITS = _schema(("donor_id", L), ("available_balance", T.DecimalType(12, 2)))

ESSENTIALS_LISTS = _schema(("essentials_list_id", L), ("teacher_id", L))

SCHEMAS: dict[str, T.StructType] = {
    "gift_records": GIFT_RECORDS,
    "payments": PAYMENTS,
    "projects": PROJECTS,
    "donor_accounts": DONOR_ACCOUNTS,
    "email_events": EMAIL_EVENTS,
    "site_sessions": SITE_SESSIONS,
    "tracking_users": TRACKING_USERS,
    "subscriptions": SUBSCRIPTIONS,
    "recurring_charges": RECURRING_CHARGES,
    "share_actions": SHARE_ACTIONS,
    "zip_census": ZIP_CENSUS,
    "big_event_days": BIG_EVENT_DAYS,
    "donations": DONATIONS,
    "payment_origins": PAYMENT_ORIGINS,
    "donor_credits": DONOR_CREDITS,
    "essentials_lists": ESSENTIALS_LISTS,
}

def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    file = f"{name}.{fmt}"
    return os.path.join(root, file) if "://" not in root else f"{root.rstrip('/')}/{file}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table under its declared schema (Parquet, or CSV with a header row)."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(table_path(root, name, "csv"))
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the source tables under one folder: ``Tables(spark, root).gift_records``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables, but for those given."""
        other = Tables(self.spark, self.root, self.fmt)
        vars(other).update(frames)
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)
