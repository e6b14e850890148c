"""The full snapshot agrees with the standalone feature and label jobs, which are checked against SQL."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import data_dir, duck
from giftlens.functions.timecols import local_date
from giftlens.plans import jobs
from giftlens.plans import snapshot as sn
from giftlens.sources import Tables
from giftlens.sources.tables import SCHEMAS

PARTS = [
    "lifetime_giving", "windowed_giving", "giving_recency", "giving_rhythm", "giving_velocity", "channel_mix",
    "teacher_school_breadth", "giving_diversity_entropy", "top_entity_loyalty", "project_quality_position",
    "first_gift_seasonality", "seasonal_giving_shares", "peak_period_shares", "giving_day_history",
    "project_outcomes", "donor_locality", "latest_gift_attributes", "latest_referral_and_sharing",
    "future_opportunity", "monthly_value_features", "monthly_lifecycle_features", "email_engagement_features",
    "site_activity_features", "site_mix_features", "sharing_features", "donor_identity_flags",
    "giving_propensity_labels", "revenue_value_labels", "monthly_program_labels", "daf_and_large_gift_labels",
    "email_engagement_labels", "site_behavior_labels", "next_gift_preference_labels", "loyalty_labels",
    "seasonal_event_labels", "operational_labels",
]


@pytest.fixture(scope="module")
def snapshot(spark):
    root = data_dir("sf0.01")
    snap = jobs.snapshot_at_date(spark, root).toPandas().set_index("donor_id")
    return root, snap


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", PARTS)
def test_snapshot_matches_standalone_job(spark, snapshot, name):
    root, snap = snapshot
    part = getattr(jobs, name)(spark, root).toPandas().set_index("donor_id")
    universe = set(snap.index)
    bad = []
    for col in part.columns:
        for donor, value in part[col].items():
            if donor not in universe:
                continue
            got = snap.at[donor, col]
            got = None if got is None or (isinstance(got, float) and math.isnan(got)) else (got.item() if hasattr(got, "item") else got)
            value = None if value is None or (isinstance(value, float) and math.isnan(value)) else (value.item() if hasattr(value, "item") else value)
            if not _same(value, got):
                bad.append((col, donor, value, got))
    assert not bad, bad[:5]


def test_snapshot_rows_are_the_universe(spark, snapshot):
    root, snap = snapshot
    spine = {r.donor_id for r in jobs.eligible_universe(spark, root).collect()}
    assert set(snap.index) == spine and snap.index.is_unique


def test_gift_extract_conserves_money(spark):
    root = data_dir("sf0.01")
    got = jobs.gift_extract(spark, root).agg({"payment_amount": "sum"}).first()[0]
    con = duck(root)
    eligible = [r.donor_id for r in jobs.eligible_donors(spark, root).collect()]
    con.execute("CREATE TEMP TABLE e(donor_id BIGINT)")
    con.executemany("INSERT INTO e VALUES (?)", [(d,) for d in eligible])
    want = con.execute("""
        SELECT sum(amount) FROM payments p WHERE donor_id IN (SELECT donor_id FROM e)
          AND donor_id NOT IN (SELECT donor_id FROM donor_accounts WHERE grant_account)
          AND coalesce(project_id, (SELECT intended_project_id FROM payment_origins o WHERE o.payment_id = p.payment_id), -1)
            NOT IN (SELECT project_id FROM projects WHERE sponsor_is_government)
    """).fetchone()[0]
    assert math.isclose(got, float(want), rel_tol=1e-12)


def test_site_daily_sessions_match_sql(spark):
    root = data_dir("sf0.01")
    got = {(r.donor_id, str(r.activity_date)): (r.sessions_day, r.cart_visits_day) for r in jobs.site_daily(spark, root).collect()}
    want = duck(root).execute("""
        WITH p AS (
          SELECT s.*, u.donor_id,
            CASE WHEN regexp_full_match(start_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                   THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
                 WHEN regexp_full_match(start_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
                   THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
          FROM site_sessions s JOIN tracking_users u USING (tracking_user_id) WHERE u.donor_id IS NOT NULL)
        SELECT donor_id, CAST(CAST(timezone('America/New_York', ts) AS DATE) AS VARCHAR) AS d, count(DISTINCT session_id),
          count(*) FILTER (WHERE lower(landing_page) LIKE '%/donors/givingcart.html%')
        FROM p WHERE ts IS NOT NULL AND CAST(timezone('America/New_York', ts) AS DATE) >= DATE '2024-07-01' GROUP BY 1, 2
    """).fetchall()
    assert got == {(d, day): (n, k) for d, day, n, k in want}


def test_model_feature_columns_exclude_ids_dates_labels(spark):
    root = data_dir("sf0.01")
    feats = {r.feature: r.kind for r in jobs.model_feature_columns(spark, root).collect()}
    snap = sn.build_snapshot(Tables(spark, root), jobs.AS_OF)
    expected = {n for n in snap.columns if not n.startswith("label_")} - {"donor_id", "as_of", "first_donation_date", "last_donation_date"}
    assert set(feats) == expected
    assert {n for n, k in feats.items() if k == "categorical"} == {n for n, t in snap.dtypes if t == "string" and n in expected}


def _features(snapshot):
    return {r.donor_id: {k: v for k, v in r.asDict().items() if not k.startswith("label_")} for r in snapshot.collect()}


@pytest.mark.parametrize("as_of", [jobs.AS_OF, jobs.OOT_AS_OF])
def test_later_rows_do_not_change_features(spark, as_of):
    """Rows from the as-of date on are removed from every event table; 2024-12-31 lies within a month."""
    t = Tables(spark, data_dir("sf0.01"))
    start = F.lit(f"{as_of} 00:00:00").cast("timestamp")
    past = t.replaced(
        gift_records=t.gift_records.where(F.col("payment_date") < F.lit(as_of)),
        email_events=t.email_events.where(F.col("sent_at") < start),
        recurring_charges=t.recurring_charges.where(F.col("created_at") < start),
        site_sessions=t.site_sessions.where(F.coalesce(F.col("start_time").substr(1, 10) < str(as_of), F.lit(True))),
        share_actions=t.share_actions.where(local_date("event_at") < F.lit(as_of)),
    )
    whole, cut = _features(sn.build_snapshot(t, as_of)), _features(sn.build_snapshot(past, as_of))
    assert whole.keys() == cut.keys()
    shared_later = {"latest_shared_any"}  # counts the whole month of the latest gift
    different = {(donor, k) for donor, row in whole.items() for k, v in row.items() if k not in shared_later and not _same(v, cut[donor][k])}
    assert not different, sorted(different)[:5]


def test_written_snapshot_has_the_same_values(spark, snapshot):
    root, snap = snapshot
    long = jobs.snapshot_columns(spark, root)
    assert long.columns == ["donor_id", "as_of", "column_name", "column_type", "number", "text", "day"]
    got = {(r.donor_id, r.column_name): next((v for v in (r.number, r.text, r.day) if v is not None), None) for r in long.collect()}
    columns = [x for x in snap.columns if x != "as_of"]
    assert len(got) == len(snap) * len(columns)
    plain = lambda v: None if v is None or v is pd.NaT or v != v else v.item() if hasattr(v, "item") else v
    assert all(_same(got[donor, x], plain(snap.at[donor, x])) for x in columns for donor in snap.index)
    assert snap["latest_distance_mi"].notna().sum() > 10


def test_snapshot_from_raw_tables_uses_the_extract(spark):
    root = data_dir("sf0.01")
    rows = jobs.warehouse_to_snapshot(spark, root).where("column_name in ('lifetime_gift_count', 'label_will_use_account_credit_next_90d')").collect()
    extract = jobs.gift_extract(spark, root).where(F.col("payment_date") < F.lit(jobs.AS_OF)).groupBy("donor_id").count()
    counts = {r.donor_id: r["count"] for r in extract.collect()}
    got = {r.donor_id: r.number for r in rows if r.column_name == "lifetime_gift_count"}
    assert all(got[d] == counts.get(d) for d in got) and any(got.values())
    assert {r.number for r in rows if r.column_name != "lifetime_gift_count"} == {0}


def test_snapshot_joins_pass_on_few_columns(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    snap = sn.build_snapshot(Tables(spark, str(tmp_path)), jobs.AS_OF)
    nodes, widths = [snap._jdf.queryExecution().optimizedPlan()], []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join" and node.joinType().sql() in ("LEFT OUTER", "FULL OUTER"):
            widths.append(node.output().size())
    assert len(widths) >= 12 and max(widths) <= 50, widths
