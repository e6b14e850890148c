"""The point-in-time donor snapshot: every feature group and every imputed label at T.

Plan shape (one lazy plan per as-of date):

* gifts: ONE ``groupBy(donor_id)`` evaluates all history feature groups and
  all gift label groups together (scope flags decide which rows each
  aggregate sees), one entity aggregate gives breadth / entropy / loyalty /
  top entities / entity labels, and one per-day aggregate gives recency and
  rhythm;
* every other source is aggregated to one row per donor first;
* per-donor results are left-joined onto the universe spine on
  ``donor_id`` (all inputs are hash-partitioned by donor, so the joins add no
  shuffle of raw rows); only the fixed ZIP census table is broadcast.

Identical sub-plans (web rows, per-email rows) are shared between feature
and label groups, and Spark reuses their shuffles within the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.text import zip5
from giftlens.functions.timecols import lit_date
from giftlens.operators import donor_profile as dp
from giftlens.operators import engagement as en
from giftlens.operators import gift_history as gh
from giftlens.operators import labels as lb
from giftlens.operators import monthly as mo
from giftlens.operators.aggregation import Group, run_groups
from giftlens.sources import Tables

c = F.col

# Columns that identify a row or only describe dates; never model features.
ID_COLUMNS = ["donor_id", "as_of"]
DATE_COLUMNS = ["first_donation_date", "last_donation_date"]


def history_groups(as_of: dt.date) -> list[Group]:
    return [
        gh.lifetime_group(as_of),
        gh.windowed_group(),
        gh.velocity_group(),
        *gh.channel_mix_groups(),
        gh.project_quality_group(),
        gh.first_gift_seasonality_group(),
        gh.seasonal_shares_group(),
        gh.peak_period_group(),
        gh.giving_day_group(),
        gh.project_outcomes_group(),
        gh.locality_group(),
        gh.latest_attributes_group(),
        gh.latest_distance_group(),
        gh.latest_referral_group(),
        gh.identity_gift_group(),
        gh.earliest_zip_group(),
        Group("history_rows", [], [("_history_rows", c("_n_h"), "bigint")]),
    ]


def gift_label_groups(as_of: dt.date) -> list[Group]:
    return [lb.propensity_group(as_of), lb.revenue_gift_group(), lb.daf_large_group(), lb.next_gift_group(),
            lb.seasonal_group(as_of)]


def _packed(part: DataFrame, name: str, *apart: str) -> DataFrame:
    """``part`` with all columns but the donor and those ``apart`` in one struct ``name``.

    A join copies each row value by value, and a struct as one piece. All fields must be read later on: otherwise
    Spark takes the needed ones out of the struct before the joins.
    """
    return part.select("donor_id", *apart, F.struct(*[x for x in part.columns if x not in ("donor_id", *apart)]).alias(name))


def _left(base: DataFrame, other: DataFrame) -> DataFrame:
    return base.join(other, "donor_id", "left")


def universe_groups(as_of: dt.date, eligibility_months: int | None) -> tuple[Group, Group]:
    """Membership flags of the universe: recent gift, or a program subscription then."""
    t = lit_date(as_of)
    d = c("payment_date")
    if eligibility_months is None:
        recent, current = F.lit(True), F.lit(True)
    else:
        start = F.add_months(t, -eligibility_months)
        recent = (d >= start) & (d < t)
        current = (c("j") < t) & (c("retired_at").isNull() | (c("r") >= start))
    gift_part = Group("universe_gifts", [F.count(F.when(recent, 1)).alias("_recent")], [("_recent", c("_recent"), "bigint")])
    sub_part = Group("universe_subs", [F.max(F.when(current, 1).otherwise(0)).alias("_current_member")],
                     [("_current_member", c("_current_member"), "int")])
    return gift_part, sub_part


def build_snapshot(t: Tables, as_of: dt.date, eligibility_months: int | None = 24,
                   opportunity_days: int = 365) -> DataFrame:
    """One row per universe donor at ``as_of``: features, then imputed ``label_`` columns.

    Each source is aggregated once: gifts (one donor aggregate, one entity
    aggregate, one per-day aggregate), subscriptions, charges, emails, web
    rows and shares; the per-donor results are joined on donor_id.
    """
    gifts = t.gift_records
    gift_universe, sub_universe = universe_groups(as_of, eligibility_months)

    hist = history_groups(as_of)
    labs = gift_label_groups(as_of)
    gift_table = run_groups(gh.prepare_gifts(gifts, as_of), hist + labs + [gift_universe], base_aggs=[gh.N_H()])

    ent_rows = gh.prepare_gifts(gifts.where(c("payment_date") < F.date_add(F.lit(as_of), 365)), as_of)
    summary = gh.entity_summary(gh.entity_rows(ent_rows))
    entity = gh.entity_features(summary)
    entity_labels = summary.select(
        "donor_id",
        F.coalesce(c("en_prev_teacher_future"), F.lit(0)).alias("label_will_give_to_teacher_previously_supported_next_365d"),
        F.coalesce(c("en_new_school_future"), F.lit(0)).alias("label_will_give_to_new_schools_next_365d"),
        F.when(c("en_af") != 0, F.coalesce(c("en_top_future_category"), F.lit(0.0)) / c("en_af"))
        .alias("label_pct_future_dollars_to_top_category_next_365d"),
    )
    daily = gh.recency_and_rhythm(gh.daily_gifts(gifts, as_of), as_of)

    sub_table = run_groups(
        mo.subscription_rows(t.subscriptions),
        [mo.member_group(as_of), mo.lifecycle_sub_group(as_of), mo.program_label_sub_group(as_of),
         mo.subscription_zip_group(), sub_universe])
    charge_table = run_groups(
        mo.program_charges(t.subscriptions, t.recurring_charges),
        [mo.charge_value_group(as_of), mo.last_charge_group(as_of), mo.program_label_charge_group(as_of)])
    email_table = run_groups(en.email_by_id(t.email_events), [en.email_feature_group(as_of), en.email_label_group(as_of)])
    site_table = run_groups(en.identified_site_rows(t.site_sessions, t.tracking_users),
                            [en.site_activity_group(as_of), en.site_mix_group(as_of), en.site_label_group(as_of)])
    share_feat = en.sharing_features(t.share_actions, as_of)
    shared_months = dp.share_months(t.share_actions).withColumn("_shared", F.lit(1))
    opened = dp.open_projects(t.projects, as_of, opportunity_days)
    open_teachers = (opened.select(c("teacher_id").alias("top_teacher_id")).where(c("top_teacher_id").isNotNull())
                     .distinct().withColumn("_t_open", F.lit(1)))
    open_schools = (opened.select(c("school_id").alias("top_school_id")).where(c("top_school_id").isNotNull())
                    .distinct().withColumn("_s_open", F.lit(1)))

    s = _packed(gift_table, "_gift_part", "_recent", "_latest_gift_month", "_gift_zip").join(
        _packed(sub_table, "_sub_part", "_current_member", "_sub_zip"), "donor_id", "full")
    s = s.where((F.coalesce(c("_recent"), F.lit(0)) > 0) | (F.coalesce(c("_current_member"), F.lit(0)) == 1))
    s = s.withColumn("as_of", F.lit(as_of))
    parts = {"_entity_part": (entity, "top_teacher_id", "top_school_id"), "_daily_part": (daily,), "_charge_part": (charge_table,),
             "_email_part": (email_table,), "_site_part": (site_table,), "_share_part": (share_feat,), "_entity_label_part": (entity_labels,)}
    for name, (part, *apart) in parts.items():
        s = _left(s, _packed(part, name, *apart))
    s = s.join(open_teachers, "top_teacher_id", "left").join(open_schools, "top_school_id", "left")
    shared_months = shared_months.withColumnsRenamed({"donor_id": "_sharer", "_share_month": "_month"})
    s = s.join(shared_months, (c("donor_id") == c("_sharer")) & (c("_latest_gift_month") == c("_month")), "left")
    zips = F.broadcast(dp.zip_attributes(t.zip_census))
    s = s.withColumn("_zip5", zip5(F.coalesce(c("_gift_zip"), c("_sub_zip"))))
    s = s.join(zips, s._zip5 == zips.zip5, "left").drop("zip5")
    packed = ["_gift_part", "_sub_part", *parts]
    s = s.select(*[x for x in s.columns if x not in packed], *[f"{x}.*" for x in packed])
    return _assemble(s, as_of, hist, labs)


def _identity_columns() -> list[Column]:
    g = (F.coalesce(c("_history_rows"), F.lit(0)) > 0).cast("int")
    m = F.coalesce(c("_member"), F.lit(0))
    return [
        g.alias("has_project_history"),
        m.cast("int").alias("has_monthly_history"),
        F.when((m == 1) & (g == 0), 1).otherwise(0).alias("is_monthly_only_donor"),
        F.when((m == 0) & (g == 1), 1).otherwise(0).alias("is_project_only_donor"),
        F.when((m == 1) & (g == 1), 1).otherwise(0).alias("is_hybrid_donor"),
    ]


FEATURE_ORDER_AFTER_IDENTITY = [
    "is_teacher", "is_teacher_referred", "is_marketing_subscribed", "is_major_gift_donor",
    "ever_used_account_credit", "current_account_credit_balance",
]


def _assemble(s: DataFrame, as_of: dt.date, hist: list[Group], labs: list[Group]) -> DataFrame:
    hist_cols = [n for g in hist for n in g.columns if not n.startswith("_")]
    identity_tail = [x for x in FEATURE_ORDER_AFTER_IDENTITY if x in hist_cols]
    gift_feats = [x for x in hist_cols if x not in identity_tail]
    zip_cols = [f"zip_{a}" for a in dp.ZIP_ATTRIBUTES] + ["zip_log_total_population"]
    entity_cols = gh.BREADTH_COLUMNS + gh.ENTROPY_COLUMNS + gh.LOYALTY_COLUMNS
    has_history = F.coalesce(c("_history_rows"), F.lit(0)) > 0
    member = F.coalesce(c("_member"), F.lit(0)) == 1
    value_cols = [c(x) for x in mo.MONTHLY_VALUE_COLUMNS[:3]] + mo.value_shares(c("lifetime_amount"), c("gift_amount_12m"))
    life_cols = mo.lifecycle_columns(as_of, c("first_donation_date"), member)
    features: list[Column] = [c("donor_id"), c("as_of")]
    features += _identity_columns()
    features += [c(x) for x in identity_tail]
    features += [c(x) for x in zip_cols]
    features += [c(x) for x in gift_feats]
    features += [c(x) for x in gh.RECENCY_COLUMNS + gh.RHYTHM_COLUMNS]
    features += [c(x) for x in entity_cols]
    features += value_cols
    features += life_cols
    features += [c(x) for x in en.EMAIL_FEATURE_COLUMNS + en.SITE_ACTIVITY_COLUMNS + en.SITE_MIX_COLUMNS + en.SHARING_COLUMNS]
    features += [
        F.when(has_history, F.coalesce(c("_t_open"), F.lit(0))).cast("int").alias("teacher_still_available_during_range"),
        F.when(has_history, F.coalesce(c("_s_open"), F.lit(0))).cast("int").alias("school_still_available_during_range"),
        F.when(has_history, F.coalesce(c("_shared"), F.lit(0))).cast("int").alias("latest_shared_any"),
    ]
    label_cols = [n for g in labs for n in g.columns]
    revenue_parts = [x for x in label_cols if x.startswith("_")]
    plain_labels = [x for x in label_cols if not x.startswith("_")]
    out = s.select(*features, *[c(x) for x in plain_labels + revenue_parts], "_monthly_revenue",
                   *[c(x) for x in mo.MONTHLY_LABEL_COLUMNS + en.EMAIL_LABEL_COLUMNS + en.SITE_LABEL_COLUMNS],
                   "label_will_give_to_teacher_previously_supported_next_365d",
                   "label_will_give_to_new_schools_next_365d",
                   "label_pct_future_dollars_to_top_category_next_365d")
    out = lb.revenue_from_parts(out)
    labels = [x for x in out.columns if x.startswith("label_")]
    return lb.impute_labels(out, labels)


def feature_columns(snapshot: DataFrame) -> list[tuple[str, str]]:
    """(name, kind) of the columns a model may use: not ids, dates or labels."""
    skip = set(ID_COLUMNS + DATE_COLUMNS)
    out = []
    for name, dtype in snapshot.dtypes:
        if name in skip or name.startswith("label_"):
            continue
        out.append((name, "categorical" if dtype == "string" else "numeric"))
    return out


def label_columns(snapshot: DataFrame, numeric_only: bool = True) -> list[str]:
    return [n for n, t in snapshot.dtypes if n.startswith("label_") and (not numeric_only or t != "string")]


def train_oot_snapshots(t: Tables, train_as_of: dt.date, oot_as_of: dt.date, eligibility_months: int | None = 24) -> DataFrame:
    """Training and out-of-time snapshots in one table, told apart by ``as_of``."""
    return build_snapshot(t, train_as_of, eligibility_months).unionByName(build_snapshot(t, oot_as_of, eligibility_months))


def snapshot_values(snapshot: DataFrame) -> DataFrame:
    """A snapshot as one row per donor and column: its type, and the value as number, text or day."""
    kinds = {"string": "text", "date": "day"}
    types = {"number": "double", "text": "string", "day": "date"}
    cells = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), *[
        (c(name).cast(t) if kinds.get(kind, "number") == field else F.lit(None).cast(t)).alias(field) for field, t in types.items()])
        for name, kind in snapshot.dtypes if name not in ID_COLUMNS]
    return snapshot.select("donor_id", "as_of", F.inline(F.array(*cells)))


def feature_drift(train: DataFrame, oot: DataFrame) -> DataFrame:
    """How the numeric features of two snapshots differ: missing shares, means, and the shift in training deviations."""
    names = [n for n, kind in feature_columns(train) if kind == "numeric"]

    def stats(snapshot: DataFrame) -> dict:
        x = [c(n).cast("double") for n in names]
        return snapshot.agg(F.count(F.lit(1)).alias("n"), *[F.count(v).alias(f"n{i}") for i, v in enumerate(x)],
                            *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)], *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(x)],
                            *[(F.max(v) > F.min(v)).alias(f"v{i}") for i, v in enumerate(x)]).first().asDict()

    a, b, rows = stats(train), stats(oot), []
    for i, name in enumerate(names):
        missing = [1 - s[f"n{i}"] / s["n"] if s["n"] else None for s in (a, b)]
        means = [s[f"m{i}"] for s in (a, b)]
        shift = (means[1] - means[0]) / a[f"s{i}"] if None not in means and a[f"v{i}"] else None
        rows.append((name, *missing, *means, shift))
    return train.sparkSession.createDataFrame(
        rows, "feature string, missing_train double, missing_oot double, mean_train double, mean_oot double, shift double")


def read_snapshots(spark: SparkSession, path: str, as_of: dt.date | None = None) -> DataFrame:
    """Snapshots written by :func:`write_snapshots`; with ``as_of`` only that date's files are read."""
    df = spark.read.parquet(path).withColumn("as_of", c("as_of").cast("date"))
    df = df.select("donor_id", "as_of", *[x for x in df.columns if x not in ID_COLUMNS])
    return df if as_of is None else df.where(c("as_of") == F.lit(as_of))


def write_snapshots(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write snapshots partitioned by ``as_of`` so readers prune to one date (Parquet or CSV)."""
    writer = df.write.mode(mode).partitionBy("as_of")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
