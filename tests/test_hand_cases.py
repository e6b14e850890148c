"""Hand-computed cases on small made-up tables: boundaries, NULLs, ties and decisions."""

import datetime as dt
import math

import pytest

from giftlens.operators import gift_history as gh
from giftlens.operators import labels as lb
from giftlens.sources.tables import GIFT_RECORDS, SUBSCRIPTIONS

T = dt.date(2024, 1, 1)


def gifts_frame(spark, rows):
    """Made-up gift rows: only the listed columns are set, the rest are NULL."""
    names = GIFT_RECORDS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, GIFT_RECORDS)


def subs_frame(spark, rows):
    names = SUBSCRIPTIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SUBSCRIPTIONS)


def g(gid, donor, day, amount, teacher=None, **kw):
    return {"gift_id": gid, "donor_id": donor, "payment_date": dt.date.fromisoformat(day), "payment_amount": amount,
            "teacher_id": teacher, **kw}


@pytest.fixture(scope="module")
def donor1(spark):
    # made-up donor: gifts of 10, 20, 60 before T and 40, 500 from T on
    rows = [
        g(1, 1, "2023-01-01", 10.0, 100),
        g(2, 1, "2023-10-01", 20.0, 100),
        g(3, 1, "2023-12-31", 60.0, 200),
        g(4, 1, "2024-01-01", 40.0, 100),
        g(5, 1, "2024-01-31", 500.0, 300),
    ]
    return gifts_frame(spark, rows)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_lifetime_excludes_gift_on_t(donor1):
    r = one(gh.lifetime_giving(donor1, T))
    assert (r.lifetime_gift_count, r.lifetime_amount, r.lifetime_median_gift_amount) == (3, 90.0, 20.0)
    assert (r.tenure_days, r.tenure_bucket) == (365, 0.0)


def test_window_start_is_inclusive(donor1):
    r = one(gh.windowed_giving(donor1, T))
    assert r.gift_amount_3m == 80.0 and r.gift_amount_12m == 90.0


def test_recency_and_rhythm(donor1):
    r = one(gh.giving_recency(donor1, T))
    assert (r.days_since_last_gift, r.days_since_second_to_last_gift) == (1, 92)
    assert one(gh.giving_rhythm(donor1, T)).mean_gap_between_gifts_days_last2yr == 182.0


def test_entropy_counts_and_top_share_amounts(donor1):
    assert math.isclose(one(gh.giving_diversity_entropy(donor1, T)).entropy_teacher, 0.636514, abs_tol=1e-6)
    assert math.isclose(one(gh.top_entity_loyalty(donor1, T)).pct_amount_to_top_teacher, 0.666667, abs_tol=1e-6)


def test_velocity_null_with_empty_prior_band(donor1):
    assert one(gh.giving_velocity(donor1, T)).amount_velocity_0to12_vs_12to36 is None


def test_future_labels_count_gift_on_t(spark, donor1):
    spine = spark.createDataFrame([(1, T)], "donor_id long, as_of date")
    subs = subs_frame(spark, [])
    empty_charges = spark.createDataFrame([], "charge_id long, subscription_id long, event_type int, created_at timestamp, amount decimal(10,2)")
    p = one(lb.giving_propensity_labels(donor1, spine, T))
    assert p.label_time_to_next_gift_days == 0
    r = one(lb.revenue_value_labels(donor1, subs, empty_charges, spine, T))
    assert r.label_project_revenue_next_365d == 540.0
    assert r.label_revenue_growth_ratio_next_year == 6.0


def test_one_gift_donor_has_null_spread(spark):
    # made-up single-gift donor
    df = gifts_frame(spark, [g(1, 7, "2023-05-05", 25.0, 1, project_category="Art")])
    r = one(gh.lifetime_giving(df, T))
    assert r.lifetime_cv_gift_amount is None
    assert one(gh.giving_diversity_entropy(df, T)).entropy_teacher is None
    assert one(gh.giving_recency(df, T)).days_since_second_to_last_gift is None
    assert gh.giving_rhythm(df, T).count() == 0


def test_same_day_ties_give_zero_gap(spark):
    # made-up donor with two gifts on one day
    df = gifts_frame(spark, [g(1, 8, "2023-05-05", 5.0), g(2, 8, "2023-05-05", 5.0), g(3, 8, "2023-05-15", 5.0)])
    r = one(gh.giving_rhythm(df, T))
    assert r.mean_gap_between_gifts_days_last2yr == 5.0
    assert one(gh.giving_recency(df, T)).days_since_second_to_last_gift == one(gh.giving_recency(df, T)).days_since_last_gift + 10


def test_latest_value_is_per_column(spark):
    # made-up donor whose latest gift lacks a category
    df = gifts_frame(spark, [g(1, 9, "2023-01-01", 5.0, project_category="Art"), g(2, 9, "2023-02-01", 5.0)])
    assert one(gh.latest_gift_attributes(df, T)).latest_project_category == "Art"


def test_malformed_coordinates_are_unknown_distance(spark):
    # made-up coordinates: one valid pair, then malformed texts
    rows = [
        g(1, 10, "2023-01-01", 5.0, donor_lat_long="40.0,-75.0", school_lat_long="40.0,-75.0"),
        g(2, 10, "2023-01-02", 5.0, donor_lat_long="NaN,NaN", school_lat_long="40.0,-75.0"),
        g(3, 10, "2023-01-03", 5.0, donor_lat_long="40.0", school_lat_long="40.0,-75.0"),
        g(4, 10, "2023-01-04", 5.0, donor_lat_long=" 40.0 , -75.0 ", school_lat_long="40.0,-75.0,1"),
    ]
    r = one(gh.donor_locality(gifts_frame(spark, rows), T))
    assert r.median_donor_to_project_distance_mi == 0.0
    assert r.pct_gifts_within_15mi == 0.25 and r.is_local_donor == 0


def test_monthly_only_donor_labels(spark):
    # made-up monthly-only donor: on the spine with no gifts
    spine = spark.createDataFrame([(11, T)], "donor_id long, as_of date")
    empty = gifts_frame(spark, [])
    p = one(lb.giving_propensity_labels(empty, spine, T))
    assert (p.label_will_give_next_365d, p.label_will_not_give_next_365d, p.label_time_to_next_gift_days) == (0, 1, 366)


def test_future_rows_do_not_change_features(spark, donor1):
    extra = gifts_frame(spark, [g(99, 1, "2024-06-01", 1000.0, 999)])
    before = gh.lifetime_giving(donor1, T).collect()
    after = gh.lifetime_giving(donor1.unionByName(extra), T).collect()
    assert before == after


def test_repartitioning_changes_nothing(spark, donor1):
    a = sorted(gh.channel_mix(donor1, T).collect())
    b = sorted(gh.channel_mix(donor1.repartition(7), T).collect())
    assert a == b
