"""Jobs over a folder of source tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler runs. They fix the as-of dates and
horizons the analytics use by default; the operators they call take every
parameter explicitly.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.operators import donor_profile as dp
from giftlens.operators import engagement as en
from giftlens.operators import extracts as ex
from giftlens.operators import gift_history as gh
from giftlens.operators import history_at as ha
from giftlens.operators import labels as lb
from giftlens.operators import monthly as mo
from giftlens.operators import warehouse as wh
from giftlens.operators.slices import rfm_next90
from giftlens.operators import cohorts as co
from giftlens.operators import universe as un
from giftlens.models import feature_stats as fs
from giftlens.models import tasks
from giftlens.plans import snapshot as sn
from giftlens.session import scratch_path
from giftlens.sources import Tables, ingest
from giftlens.sources.tables import GIFT_RECORDS, table_path
from giftlens.streaming import monthly_streams as streams

c = F.col

AS_OF = dt.date(2025, 1, 1)
TRAIN_AS_OF = dt.date(2024, 1, 1)
OOT_AS_OF = dt.date(2024, 12, 31)
ELIGIBILITY_MONTHS = 24


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _spine(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    return un.eligible_universe(t.gift_records, t.subscriptions, as_of, ELIGIBILITY_MONTHS)


# ---------------------------------------------------------------- entry slice

def rfm_next90_slice(spark: SparkSession, root: str) -> DataFrame:
    return rfm_next90(_t(spark, root).gift_records, AS_OF)


# ---------------------------------------------------------------- extracts

def eligible_donors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.eligible_donors(t.payments, t.donor_accounts, t.projects, AS_OF)


def donor_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.donor_summary(t.payments, t.donor_accounts, t.projects, t.subscriptions, t.recurring_charges, AS_OF)


def gift_extract(spark: SparkSession, root: str) -> DataFrame:
    """All gifts of the donors that qualify, from the raw warehouse tables."""
    t = _t(spark, root)
    return wh.gift_extract(t.payments, t.donor_accounts, t.donor_credits, t.projects, t.essentials_lists, t.payment_origins,
                           t.donations, t.zip_census, t.big_event_days, AS_OF)


def donor_status_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wh.donor_status_flags(t.donor_accounts, t.donor_credits)


def payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wh.payment_attribution(t.payments, t.projects, t.essentials_lists, t.payment_origins)


def payment_gift_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wh.payment_gift_facts(t.payments, t.projects, t.essentials_lists, t.payment_origins, t.donations)


def campaign_email_response(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ha.campaign_email_response(t.email_events, t.gift_records)


def payment_recodes(spark: SparkSession, root: str) -> DataFrame:
    return ex.payment_recodes(_t(spark, root).payments)


def donor_zip_geocode(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.donor_zip_geocode(t.donor_accounts, t.zip_census)


def email_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.email_monthly(t.email_events, t.donor_accounts)


def monthly_charges(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.monthly_charges(t.subscriptions, t.recurring_charges)


def project_dates(spark: SparkSession, root: str) -> DataFrame:
    return ex.project_dates(_t(spark, root).projects)


def share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ex.share_monthly(_t(spark, root).share_actions)


def session_channel_device(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.session_channel_device(t.site_sessions, t.tracking_users)


def site_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.site_daily(t.site_sessions, t.tracking_users)


def site_day_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ex.site_day_location(t.site_sessions, t.tracking_users)


# ---------------------------------------------------------------- features

def donor_identity_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dp.donor_identity_flags(t.gift_records, t.subscriptions, AS_OF)


def donor_zip_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dp.donor_zip_demographics(t.gift_records, t.subscriptions, t.zip_census, AS_OF)


def lifetime_giving(spark: SparkSession, root: str) -> DataFrame:
    return gh.lifetime_giving(_t(spark, root).gift_records, AS_OF)


def giving_rhythm(spark: SparkSession, root: str) -> DataFrame:
    return gh.giving_rhythm(_t(spark, root).gift_records, AS_OF)


def windowed_giving(spark: SparkSession, root: str) -> DataFrame:
    return gh.windowed_giving(_t(spark, root).gift_records, AS_OF)


def giving_recency(spark: SparkSession, root: str) -> DataFrame:
    return gh.giving_recency(_t(spark, root).gift_records, AS_OF)


def giving_velocity(spark: SparkSession, root: str) -> DataFrame:
    return gh.giving_velocity(_t(spark, root).gift_records, AS_OF)


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return gh.channel_mix(_t(spark, root).gift_records, AS_OF)


def monthly_value_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return mo.monthly_value_features(t.subscriptions, t.recurring_charges, t.gift_records, AS_OF)


def monthly_lifecycle_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return mo.monthly_lifecycle_features(t.subscriptions, t.recurring_charges, t.gift_records, AS_OF)


def teacher_school_breadth(spark: SparkSession, root: str) -> DataFrame:
    return gh.teacher_school_breadth(_t(spark, root).gift_records, AS_OF)


def giving_diversity_entropy(spark: SparkSession, root: str) -> DataFrame:
    return gh.giving_diversity_entropy(_t(spark, root).gift_records, AS_OF)


def top_entity_loyalty(spark: SparkSession, root: str) -> DataFrame:
    return gh.top_entity_loyalty(_t(spark, root).gift_records, AS_OF)


def project_quality_position(spark: SparkSession, root: str) -> DataFrame:
    return gh.project_quality_position(_t(spark, root).gift_records, AS_OF)


def first_gift_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return gh.first_gift_seasonality(_t(spark, root).gift_records, AS_OF)


def seasonal_giving_shares(spark: SparkSession, root: str) -> DataFrame:
    return gh.seasonal_giving_shares(_t(spark, root).gift_records, AS_OF)


def peak_period_shares(spark: SparkSession, root: str) -> DataFrame:
    return gh.peak_period_shares(_t(spark, root).gift_records, AS_OF)


def giving_day_history(spark: SparkSession, root: str) -> DataFrame:
    return gh.giving_day_history(_t(spark, root).gift_records, AS_OF)


def email_engagement_features(spark: SparkSession, root: str) -> DataFrame:
    return en.email_engagement_features(_t(spark, root).email_events, AS_OF)


def site_activity_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.site_activity_features(t.site_sessions, t.tracking_users, AS_OF)


def site_mix_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return en.site_mix_features(t.site_sessions, t.tracking_users, AS_OF)


def sharing_features(spark: SparkSession, root: str) -> DataFrame:
    return en.sharing_features(_t(spark, root).share_actions, AS_OF)


def future_opportunity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dp.future_opportunity(t.gift_records, t.projects, AS_OF)


def project_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return gh.project_outcomes(_t(spark, root).gift_records, AS_OF)


def donor_locality(spark: SparkSession, root: str) -> DataFrame:
    return gh.donor_locality(_t(spark, root).gift_records, AS_OF)


def latest_gift_attributes(spark: SparkSession, root: str) -> DataFrame:
    return gh.latest_gift_attributes(_t(spark, root).gift_records, AS_OF)


def latest_referral_and_sharing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dp.latest_referral_and_sharing(t.gift_records, t.share_actions, AS_OF)


def quarterly_giving_pivot(spark: SparkSession, root: str) -> DataFrame:
    return gh.quarterly_giving_pivot(_t(spark, root).gift_records)


# ---------------------------------------------------------------- universe and labels

def eligible_universe(spark: SparkSession, root: str) -> DataFrame:
    return _spine(_t(spark, root))


def giving_propensity_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.giving_propensity_labels(t.gift_records, _spine(t), AS_OF)


def revenue_value_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.revenue_value_labels(t.gift_records, t.subscriptions, t.recurring_charges, _spine(t), AS_OF)


def monthly_program_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.monthly_program_labels(t.subscriptions, t.recurring_charges, _spine(t), AS_OF)


def daf_and_large_gift_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.daf_and_large_gift_labels(t.gift_records, _spine(t), AS_OF)


def email_engagement_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.email_engagement_labels(t.email_events, _spine(t), AS_OF)


def site_behavior_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.site_behavior_labels(t.site_sessions, t.tracking_users, _spine(t), AS_OF)


def next_gift_preference_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.next_gift_preference_labels(t.gift_records, _spine(t), AS_OF)


def loyalty_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.loyalty_labels(t.gift_records, _spine(t), AS_OF)


def seasonal_event_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.seasonal_event_labels(t.gift_records, _spine(t), AS_OF)


def operational_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.operational_labels(t.gift_records, _spine(t), AS_OF)


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lb.horizon_labels(t.gift_records, _spine(t), AS_OF, horizon_days=7)


# ---------------------------------------------------------------- snapshots, cohorts and label profiles

def snapshot_at_date(spark: SparkSession, root: str) -> DataFrame:
    return sn.build_snapshot(_t(spark, root), AS_OF, ELIGIBILITY_MONTHS)


def _written(spark: SparkSession, snapshots: DataFrame) -> str:
    """Write snapshots to a new folder, one subfolder for each date."""
    path = scratch_path(spark, f"snapshots-{uuid.uuid4().hex}")
    sn.write_snapshots(snapshots, path)
    return path


def train_oot_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The training and the out-of-time snapshot, written together and read back."""
    both = sn.train_oot_snapshots(_t(spark, root), TRAIN_AS_OF, OOT_AS_OF, ELIGIBILITY_MONTHS)
    return sn.read_snapshots(spark, _written(spark, both))


def snapshot_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the written snapshot with its column's name and type, so that whole snapshots can be compared."""
    path = _written(spark, sn.build_snapshot(_t(spark, root), AS_OF, ELIGIBILITY_MONTHS))
    return sn.snapshot_values(sn.read_snapshots(spark, path, AS_OF))


def warehouse_to_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The whole way from raw tables to snapshot: gifts come from the extract, which is written first."""
    path = scratch_path(spark, f"gift-extract-{uuid.uuid4().hex}")
    gift_extract(spark, root).write.parquet(path)
    extract = spark.read.parquet(path)
    missing = {f.name for f in GIFT_RECORDS} - set(extract.columns) - {"account_credit_amount"}
    if missing:
        raise ValueError(f"the gift extract lacks columns that snapshots need: {sorted(missing)}")
    gifts = extract.select(*[(c(f.name) if f.name in extract.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in GIFT_RECORDS])
    tables = _t(spark, root).replaced(gift_records=gifts)
    return sn.snapshot_values(sn.read_snapshots(spark, _written(spark, sn.build_snapshot(tables, AS_OF, ELIGIBILITY_MONTHS)), AS_OF))


def model_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    snap = sn.build_snapshot(_t(spark, root), AS_OF, ELIGIBILITY_MONTHS)
    return spark.createDataFrame(sn.feature_columns(snap), "feature string, kind string")


def label_task_types(spark: SparkSession, root: str) -> DataFrame:
    snap = sn.build_snapshot(_t(spark, root), AS_OF, ELIGIBILITY_MONTHS)
    return tasks.label_task_types(snap, sn.label_columns(snap))


def grid_profile_selection(spark: SparkSession, root: str) -> DataFrame:
    snap = sn.build_snapshot(_t(spark, root), AS_OF, ELIGIBILITY_MONTHS)
    types = tasks.label_task_types(snap, sn.label_columns(snap))
    return tasks.grid_profiles(snap, types)


def cohort_base(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-donor columns the default cohorts test: identity flags and lifetime giving."""
    ident = dp.donor_identity_flags(t.gift_records, t.subscriptions, as_of)
    life = gh.lifetime_giving(t.gift_records, as_of).select("donor_id", "lifetime_gift_count", "lifetime_amount", "tenure_years")
    return ident.join(life, "donor_id", "left")


def cohort_membership(spark: SparkSession, root: str) -> DataFrame:
    return co.cohort_membership(cohort_base(_t(spark, root)), co.DEFAULT_COHORTS)


# ---------------------------------------------------------------- feature statistics over gifts

GIFT_CATEGORICALS = ["project_category", "project_grade", "sty_status", "referral_source", "referral_medium",
                     "payment_type", "is_green_payment"]


def _gift_numeric(t: Tables) -> tuple[DataFrame, list[str]]:
    g = t.gift_records
    return g, fs.numeric_features(g)


def low_variance_features(spark: SparkSession, root: str) -> DataFrame:
    g, names = _gift_numeric(_t(spark, root))
    return fs.low_variance_features(g, names)


def correlated_feature_removal(spark: SparkSession, root: str) -> DataFrame:
    g, names = _gift_numeric(_t(spark, root))
    return fs.correlated_feature_removal(g, names)


def feature_preprocessing_stats(spark: SparkSession, root: str) -> DataFrame:
    g, names = _gift_numeric(_t(spark, root))
    return fs.preprocessing_stats(g, names)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    return fs.category_levels(_t(spark, root).gift_records, GIFT_CATEGORICALS)


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    g, names = _gift_numeric(_t(spark, root))
    return fs.approx_feature_medians(g, names)


# ---------------------------------------------------------------- ingest and streams

def _scratch(spark: SparkSession, root: str, name: str) -> str:
    tag = os.path.basename(os.path.abspath(root))
    return scratch_path(spark, os.path.join("runs", tag, name))


def validated_gift_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_gifts(spark, table_path(root, "gift_records"), _scratch(spark, root, "gift_ingest"))


def typed_session_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_sessions(spark, table_path(root, "site_sessions"), _scratch(spark, root, "session_ingest"))


def _stream_path(root: str, name: str) -> str:
    """The table's path as a pattern, which a file stream takes for a single file and for a folder of them."""
    return table_path(root, name) + "*"


def _run_stream(spark: SparkSession, root: str, name: str, frame: DataFrame, mode: str) -> DataFrame:
    base = _scratch(spark, root, name + "_" + uuid.uuid4().hex[:8])
    q = streams.run_to_sink(frame, f"{base}/result", f"{base}/checkpoint", mode)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/result")


def streaming_email_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    frame = streams.email_monthly_counts_stream(streams.email_stream_source(spark, _stream_path(root, "email_events")),
                                                t.donor_accounts)
    return _run_stream(spark, root, "email_monthly_stream", frame, "complete")


def streaming_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    frame = streams.share_monthly_counts_stream(streams.share_stream_source(spark, _stream_path(root, "share_actions")))
    return _run_stream(spark, root, "share_monthly_stream", frame, "complete")


def streaming_site_day_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    frame = streams.site_session_day_stream(streams.site_stream_source(spark, _stream_path(root, "site_sessions")),
                                            t.tracking_users)
    return streams.site_day_sessions(_run_stream(spark, root, "site_session_day_stream", frame, "complete"))
