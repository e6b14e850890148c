"""Per-donor features from project gifts as of a date T.

History H is the donor's gifts with ``payment_date < T`` (a gift on T is
future). A donor without rows in a feature's window gets NULL, not 0.

Three aggregation shapes cover every feature:

* ``donor`` groups: one ``groupBy(donor_id)`` of scope-conditioned
  aggregates (volume, windows, velocity, channel mix, seasonality, latest
  non-NULL values, ...).
* ``entity`` aggregate: gifts unpivoted to (donor, dimension, value), summed,
  then folded per donor (distinct counts, entropy, top-entity share, top
  teacher and school, past/future entity overlap for loyalty labels).
* ``daily`` aggregate: gifts per (donor, day), then an ordered window per
  donor. Its size per donor is bounded by the calendar, not by gift count,
  so a donor holding a large share of all rows stays cheap.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftlens.functions.geo import distance_between
from giftlens.functions.stats import EPS, EPS9
from giftlens.functions.text import tf_flag
from giftlens.functions.timecols import lit_date, weekday_monday0
from giftlens.operators.aggregation import Group, run_groups

# Monday to Wednesday around Giving Tuesday, 2021-2025: the campaign days
# whose giving is tracked as a feature and a label.
GIVING_TUESDAY_DATES = [
    "2021-11-29", "2021-11-30", "2021-12-01",
    "2022-11-28", "2022-11-29", "2022-11-30",
    "2023-11-27", "2023-11-28", "2023-11-29",
    "2024-12-02", "2024-12-03", "2024-12-04",
    "2025-12-01", "2025-12-02", "2025-12-03",
]

# Referral mediums reported as themselves for the latest gift; then the two
# referral sources reported as themselves; everything else is 'Oth'.
REFERRAL_MEDIUMS = ["email", "directlink", "facebook", "nextdoor", "sharetray", "mobilesharetray", "page", "ig", "sendfriend"]
REFERRAL_SOURCES = ["dc", "google"]

WINDOW_MONTHS = (3, 12, 36)

c = F.col


def AMT() -> Column:
    return c("payment_amount")


def DATE() -> Column:
    return c("payment_date")


def H() -> Column:
    """History scope flag (payment_date < T), set by :func:`prepare_gifts`."""
    return c("_h")


def _d(x: float) -> Column:
    return F.lit(float(x))


def prepare_gifts(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """Add scope flags and derived row columns used by the groups.

    Catalyst prunes whichever of these a given query does not use.
    """
    t = lit_date(as_of)
    h = DATE() < t
    cols = {
        "_h": h,
        "_fut": DATE() >= t,
        "_p365": h & (DATE() >= F.date_sub(t, 365)),
        "_r730": h & (DATE() >= F.date_sub(t, 730)),
        "_green": tf_flag("is_green_payment"),
        "_dist": distance_between("donor_lat_long", "school_lat_long"),
        "_ord": F.struct(DATE().alias("d"), c("gift_id").alias("g")),
    }
    for m in WINDOW_MONTHS:
        cols[f"_w{m}"] = h & (DATE() >= F.add_months(t, -m))
    for n in (7, 30, 90, 365):
        cols[f"_f{n}"] = (DATE() >= t) & (DATE() < F.date_add(t, n))
    return gifts.withColumns(cols)


def history_only(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """Gifts strictly before T; the filter reaches the Parquet scan."""
    return gifts.where(DATE() < lit_date(as_of))


def _is1(name: str) -> Column:
    return F.coalesce(c(name), F.lit(0)) == 1


def _cnt(cond: Column) -> Column:
    """Rows matching ``cond``; NULL when none match."""
    return F.sum(F.when(cond, F.lit(1)))


def _share_sum(scope: Column, pick: Column, value: Column) -> Column:
    """Sum of ``value`` over scope rows where ``pick`` holds (0 if none); NULL without scope rows."""
    return F.sum(F.when(scope, F.when(pick, value).otherwise(F.lit(0.0))))


def _share_cnt(scope: Column, pick: Column) -> Column:
    return F.sum(F.when(scope, F.when(pick, F.lit(1)).otherwise(F.lit(0))))


def N_H() -> Column:
    return F.count(F.when(H(), 1)).alias("_n_h")


# ---------------------------------------------------------------- donor groups

def lifetime_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    years = F.datediff(t, c("lg_first")) / _d(365.25)
    return Group(
        "lifetime",
        [
            F.min(F.when(H(), DATE())).alias("lg_first"),
            F.max(F.when(H(), DATE())).alias("lg_last"),
            F.sum(F.when(H(), AMT())).alias("lg_sum"),
            F.median(F.when(H(), AMT())).alias("lg_med"),
            F.max(F.when(H(), AMT())).alias("lg_max"),
            F.stddev_samp(F.when(H(), AMT())).alias("lg_std"),
            F.avg(F.when(H(), AMT())).alias("lg_avg"),
            F.max(F.when(H(), c("donation_n"))).alias("lg_maxseq"),
            F.avg(F.when(H(), F.when(c("donation_n") <= 3, 1.0).otherwise(0.0))).alias("lg_early"),
        ],
        [
            ("first_donation_date", c("lg_first"), "date"),
            ("last_donation_date", c("lg_last"), "date"),
            ("tenure_days", F.datediff(t, c("lg_first")), "int"),
            ("tenure_years", years, "double"),
            ("tenure_bucket", F.when(years < 1, 0.0).when(years < 3, 1.0).when(years < 5, 3.0).otherwise(5.0), "double"),
            ("lifetime_gift_count", c("_n_h"), "bigint"),
            ("lifetime_amount", c("lg_sum"), "double"),
            ("lifetime_median_gift_amount", c("lg_med"), "double"),
            ("lifetime_max_gift_amount", c("lg_max"), "double"),
            ("lifetime_cv_gift_amount", c("lg_std") / (c("lg_avg") + _d(EPS9)), "double"),
            ("max_donation_sequence_number", c("lg_maxseq"), "bigint"),
            ("pct_early_gifts_in_lifetime", c("lg_early"), "double"),
        ],
        gate="_n_h",
    )


def windowed_group() -> Group:
    aggs, finals = [], []
    green, nongreen = c("_green") == 1, c("_green") == 0
    for m in WINDOW_MONTHS:
        w = c(f"_w{m}")
        s = f"{m}m"
        aggs += [
            _cnt(w).alias(f"wg_n_{s}"),
            F.sum(F.when(w, AMT())).alias(f"wg_a_{s}"),
            F.median(F.when(w, AMT())).alias(f"wg_med_{s}"),
            _share_cnt(w, green).alias(f"wg_ng_{s}"),
            _share_sum(w, green, AMT()).alias(f"wg_ag_{s}"),
            _share_cnt(w, nongreen).alias(f"wg_nn_{s}"),
            _share_sum(w, nongreen, AMT()).alias(f"wg_an_{s}"),
        ]
        finals += [
            (f"gift_count_{s}", c(f"wg_n_{s}"), "bigint"),
            (f"gift_amount_{s}", c(f"wg_a_{s}"), "double"),
            (f"median_gift_amount_{s}", c(f"wg_med_{s}"), "double"),
            (f"gift_count_green_{s}", c(f"wg_ng_{s}"), "bigint"),
            (f"gift_amount_green_{s}", c(f"wg_ag_{s}"), "double"),
            (f"gift_count_nongreen_{s}", c(f"wg_nn_{s}"), "bigint"),
            (f"gift_amount_nongreen_{s}", c(f"wg_an_{s}"), "double"),
        ]
    return Group("windowed", aggs, finals, gate="_n_h")


def velocity_group() -> Group:
    w3, w12, w36 = c("_w3"), c("_w12"), c("_w36")
    b3_12, b12_36 = w12 & ~w3, w36 & ~w12
    return Group(
        "velocity",
        [
            F.sum(F.when(w3, AMT())).alias("v_a0_3"),
            F.sum(F.when(b3_12, AMT())).alias("v_a3_12"),
            F.sum(F.when(w12, AMT())).alias("v_a0_12"),
            F.sum(F.when(b12_36, AMT())).alias("v_a12_36"),
            _cnt(w12).alias("v_n0_12"),
            _cnt(b12_36).alias("v_n12_36"),
        ],
        [
            ("amount_velocity_0to3_vs_3to12", c("v_a0_3") / (c("v_a3_12") + _d(EPS)), "double"),
            ("amount_velocity_0to12_vs_12to36", c("v_a0_12") / (c("v_a12_36") + _d(EPS)), "double"),
            ("count_velocity_0to12_vs_12to36", c("v_n0_12") / (c("v_n12_36") + _d(EPS)), "double"),
        ],
        gate="_n_h",
    )


def _channel_mix(scope: Column, suffix: str, gate: str) -> Group:
    p = f"cm{suffix}_"
    tot, n = c(p + "tot"), c(p + "n")
    aggs = [
        _cnt(scope).alias(gate),
        F.sum(F.when(scope, AMT())).alias(p + "tot"),
        F.count(F.when(scope, 1)).alias(p + "n"),
        F.coalesce(F.sum(F.when(scope, c("green_payment_amount"))), _d(0)).alias(p + "green_amt"),
        _share_cnt(scope, c("_green") == 1).alias(p + "green_n"),
        F.avg(F.when(scope, c("optional_donation_rate"))).alias(p + "odr"),
    ]
    flags = {
        "daf": "daf_payment",
        "big_event": "payment_on_big_event",
        "gift_card": "gift_card_purchase",
        "anonymous": "donation_is_anonymous",
        "classroom_essentials": "is_classroom_essentials_list",
    }
    for key, col in flags.items():
        aggs += [
            _share_sum(scope, _is1(col), AMT()).alias(f"{p}{key}_amt"),
            _share_cnt(scope, _is1(col)).alias(f"{p}{key}_n"),
        ]

    def amt_share(k: str) -> Column:
        return c(f"{p}{k}_amt") / (tot + _d(EPS))

    def cnt_share(k: str) -> Column:
        return c(f"{p}{k}_n") / (n + _d(EPS))

    s = suffix
    finals = [
        (f"pct_amount_daf_{s}", amt_share("daf"), "double"),
        (f"pct_count_daf_{s}", cnt_share("daf"), "double"),
        (f"pct_amount_green_{s}", c(p + "green_amt") / (tot + _d(EPS)), "double"),
        (f"pct_count_green_{s}", c(p + "green_n") / (n + _d(EPS)), "double"),
        (f"pct_amount_big_event_{s}", amt_share("big_event"), "double"),
        (f"pct_count_big_event_{s}", cnt_share("big_event"), "double"),
        (f"pct_gifts_gift_card_{s}", cnt_share("gift_card"), "double"),
        (f"pct_amount_gift_card_{s}", amt_share("gift_card"), "double"),
        (f"avg_optional_donation_rate_{s}", c(p + "odr"), "double"),
        (f"pct_gifts_anonymous_{s}", cnt_share("anonymous"), "double"),
        (f"pct_amount_classroom_essentials_{s}", amt_share("classroom_essentials"), "double"),
    ]
    return Group(f"channel_mix_{suffix}", aggs, finals, gate=gate)


def channel_mix_groups() -> list[Group]:
    return [_channel_mix(H(), "lifetime", "cmlifetime_rows"), _channel_mix(c("_w12"), "12m", "cm12m_rows")]


def project_quality_group() -> Group:
    first, last = _is1("gift_is_projects_first"), _is1("gift_is_projects_last")
    return Group(
        "project_quality",
        [
            F.avg(F.when(H(), c("teacher_lifetime_projects_fully_funded"))).alias("pq_tff"),
            F.avg(F.when(H(), c("teacher_lifetime_donations"))).alias("pq_tld"),
            F.sum(F.when(H(), AMT())).alias("pq_tot"),
            _share_cnt(H(), first).alias("pq_fn"),
            _share_sum(H(), first, AMT()).alias("pq_fa"),
            _share_cnt(H(), last).alias("pq_ln"),
            _share_sum(H(), last, AMT()).alias("pq_la"),
        ],
        [
            ("mean_teacher_lifetime_projects_fully_funded", c("pq_tff"), "double"),
            ("mean_teacher_lifetime_donations", c("pq_tld"), "double"),
            ("pct_gifts_first_project", c("pq_fn") / (c("_n_h") + _d(EPS)), "double"),
            ("pct_amount_first_project", c("pq_fa") / (c("pq_tot") + _d(EPS)), "double"),
            ("pct_gifts_last_project", c("pq_ln") / (c("_n_h") + _d(EPS)), "double"),
            ("pct_amount_last_project", c("pq_la") / (c("pq_tot") + _d(EPS)), "double"),
        ],
        gate="_n_h",
    )


def first_gift_seasonality_group() -> Group:
    first = c("fs_first")
    angle = _d(2 * math.pi) * weekday_monday0(first) / _d(7)
    return Group(
        "first_gift_seasonality",
        [F.min(F.when(H(), DATE())).alias("fs_first")],
        [
            ("first_donation_month", F.month(first), "int"),
            ("first_donation_quarter", F.quarter(first), "int"),
            ("first_donation_dow_sin", F.sin(angle), "double"),
            ("first_donation_dow_cos", F.cos(angle), "double"),
        ],
        gate="_n_h",
    )


def seasonal_shares_group() -> Group:
    month = F.month(DATE())
    bts = month.isin(8, 9)
    final_week = (month == 12) & (F.dayofmonth(DATE()) >= 24)
    weekend = weekday_monday0(DATE()).isin(5, 6)
    tot = c("ss_tot") + _d(EPS)
    return Group(
        "seasonal_shares",
        [
            F.sum(F.when(H(), AMT())).alias("ss_tot"),
            _share_sum(H(), bts, AMT()).alias("ss_bts"),
            _share_sum(H(), final_week, AMT()).alias("ss_fw"),
            _share_sum(H(), weekend, AMT()).alias("ss_we"),
        ],
        [
            ("pct_amount_in_back_to_school", c("ss_bts") / tot, "double"),
            ("pct_amount_in_final_week_of_year", c("ss_fw") / tot, "double"),
            ("pct_amount_on_weekends", c("ss_we") / tot, "double"),
        ],
        gate="_n_h",
    )


def peak_period_group() -> Group:
    month, quarter = F.month(DATE()), F.quarter(DATE())
    aggs = [F.sum(F.when(H(), AMT())).alias("pp_tot")]
    for m in range(1, 13):
        aggs.append(F.sum(F.when(H() & (month == m), AMT())).alias(f"pp_a{m}"))
        aggs.append(F.sum(F.when(H() & (month == m), F.lit(1))).alias(f"pp_n{m}"))
    for q in range(1, 5):
        aggs.append(F.sum(F.when(H() & (quarter == q), AMT())).alias(f"pp_q{q}"))
    n = c("_n_h")
    terms = [
        F.coalesce((c(f"pp_n{m}") / n) * F.log(c(f"pp_n{m}") / n + _d(EPS9)), _d(0))
        for m in range(1, 13)
    ]
    entropy = -sum(terms[1:], terms[0])
    return Group(
        "peak_period",
        aggs,
        [
            ("pct_amount_in_top_month", F.greatest(*[c(f"pp_a{m}") for m in range(1, 13)]) / (c("pp_tot") + _d(EPS9)), "double"),
            ("pct_amount_in_top_quarter", F.greatest(*[c(f"pp_q{q}") for q in range(1, 5)]) / (c("pp_tot") + _d(EPS9)), "double"),
            ("entropy_gift_month", F.when(n > 1, entropy), "double"),
        ],
        gate="_n_h",
    )


def giving_day_group() -> Group:
    days = [dt.date.fromisoformat(x) for x in GIVING_TUESDAY_DATES]
    return Group(
        "giving_day",
        [F.max(F.when(H(), F.when(DATE().isin(days), 1).otherwise(0))).alias("gd_any")],
        [("has_given_during_giving_tuesday_before", c("gd_any"), "int")],
        gate="_n_h",
    )


def project_outcomes_group() -> Group:
    match = c("match_xyi_multiplier")
    return Group(
        "project_outcomes",
        [
            F.avg(F.when(H(), F.coalesce(c("project_got_fully_funded"), F.lit(0)).cast("double"))).alias("po_ff"),
            F.avg(F.when(H() & c("optional_donation_rate").isNotNull(), F.coalesce(match - 1, _d(0)))).alias("po_mm"),
            F.avg(F.when(H(), F.when(match > 1, 1.0).otherwise(0.0))).alias("po_wm"),
            F.avg(F.when(H(), c("project_total_cost"))).alias("po_mc"),
            F.median(F.when(H(), c("project_total_cost"))).alias("po_medc"),
        ],
        [
            ("pct_projects_fully_funded", c("po_ff"), "double"),
            ("mean_match_multiplier", c("po_mm"), "double"),
            ("pct_gifts_with_match", c("po_wm"), "double"),
            ("mean_project_total_cost", c("po_mc"), "double"),
            ("median_project_total_cost", c("po_medc"), "double"),
        ],
        gate="_n_h",
    )


def locality_group() -> Group:
    dist = c("_dist")
    share = c("lo_near") / c("_n_h")
    return Group(
        "locality",
        [
            F.median(F.when(H(), dist)).alias("lo_med"),
            F.sum(F.when(H(), F.when(dist <= 15, 1).otherwise(0))).alias("lo_near"),
        ],
        [
            ("median_donor_to_project_distance_mi", c("lo_med"), "double"),
            ("pct_gifts_within_15mi", share, "double"),
            ("is_local_donor", F.when(share > 0.75, 1).otherwise(0), "int"),
        ],
        gate="_n_h",
    )


def _latest(col: str, scope: Column | None = None) -> Column:
    """Value of ``col`` from the latest scope row where it is not NULL (order: date, gift_id)."""
    scope = H() if scope is None else scope
    return F.max_by(c(col), F.when(scope & c(col).isNotNull(), c("_ord")))


LATEST_SOURCES = [
    ("match_xyi_multiplier", "latest_match_xyi_multiplier", "double"),
    ("project_total_cost", "latest_project_total_cost", "double"),
    ("project_got_fully_funded", "latest_project_got_fully_funded", "int"),
    ("teacher_lifetime_projects_fully_funded", "latest_teacher_lifetime_projects_fully_funded", "bigint"),
    ("gift_is_projects_first", "latest_donation_is_projects_first", "int"),
    ("gift_is_projects_last", "latest_donation_is_projects_last", "int"),
]
LATEST_TAIL = [
    ("optional_donation_rate", "latest_optional_donation_percent", "double"),
    ("gift_card_purchase", "latest_is_giftcard_purchase", "int"),
    ("project_grade", "latest_project_grade", "string"),
    ("project_category", "latest_project_category", "string"),
]


def latest_attributes_group() -> Group:
    aggs = [_latest(src).alias(f"la_{src}") for src, _, _ in LATEST_SOURCES + LATEST_TAIL]
    aggs += [_latest("is_green_payment").alias("la_green_text"), _latest("payment_amount").alias("la_amt")]
    green = F.coalesce(tf_flag(c("la_green_text")) == 1, F.lit(False))
    finals = [
        ("latest_gift_amount_green", F.when(green, c("la_amt")).otherwise(_d(0)), "double"),
        ("latest_gift_amount_nongreen", F.when(~green, c("la_amt")).otherwise(_d(0)), "double"),
    ]
    finals += [(name, c(f"la_{src}"), t) for src, name, t in LATEST_SOURCES]
    finals.append(("latest_payment_type_is_green", F.when(green, 1).otherwise(0), "int"))
    finals += [(name, c(f"la_{src}"), t) for src, name, t in LATEST_TAIL]
    return Group("latest_attributes", aggs, finals, gate="_n_h")


def latest_distance_group() -> Group:
    """Distance to the school of the latest gift for which both places are known."""
    return Group("latest_distance", [_latest("_dist").alias("ld_dist")], [("latest_distance_mi", c("ld_dist"), "double")], gate="_n_h")


def latest_referral_group() -> Group:
    row = F.max_by(
        F.struct(c("referral_medium").alias("m"), c("referral_source").alias("s"), F.trunc(DATE(), "month").alias("month")),
        F.when(H(), c("_ord")),
    )
    m, s = c("lr_row.m"), c("lr_row.s")
    channel = F.when(m.isin(REFERRAL_MEDIUMS), m).when(s.isin(REFERRAL_SOURCES), s).otherwise(F.lit("Oth"))
    return Group(
        "latest_referral",
        [row.alias("lr_row")],
        [("latest_referral_channel", channel, "string"), ("_latest_gift_month", c("lr_row.month"), "date")],
        gate="_n_h",
    )


def identity_gift_group() -> Group:
    return Group(
        "identity_gifts",
        [
            F.max(F.when(H(), c("is_teacher"))).alias("id_teacher"),
            F.max(F.when(H(), c("is_teacher_referred"))).alias("id_referred"),
            F.max(F.when(H(), c("subscribed_to_marketing_emails"))).alias("id_subscribed"),
            F.max(F.when(H(), c("major_gift_donor"))).alias("id_major"),
            F.max(F.when(H(), c("account_credit_balance"))).alias("id_max_balance"),
            _latest("account_credit_balance").alias("id_balance"),
        ],
        [
            ("is_teacher", c("id_teacher"), "int"),
            ("is_teacher_referred", c("id_referred"), "int"),
            ("is_marketing_subscribed", c("id_subscribed"), "int"),
            ("is_major_gift_donor", c("id_major"), "int"),
            ("ever_used_account_credit", F.when(c("id_max_balance") > 0, 1).otherwise(0), "int"),
            ("current_account_credit_balance", c("id_balance"), "double"),
        ],
        gate="_n_h",
    )


def earliest_zip_group() -> Group:
    earliest = F.min_by(c("donor_zip"), F.when(H() & c("donor_zip").isNotNull(), c("_ord")))
    return Group("earliest_zip", [earliest.alias("ez_zip")], [("_gift_zip", c("ez_zip"), "string")], gate="_n_h")


def donor_history(gifts: DataFrame, as_of: dt.date, groups: list[Group]) -> DataFrame:
    """One row per donor with history before T, evaluating ``groups`` in one aggregation."""
    rows = prepare_gifts(history_only(gifts, as_of), as_of)
    return run_groups(rows, groups, base_aggs=[N_H()])


# ---------------------------------------------------------------- entity aggregate

ENTITY_DIMS = [
    ("teacher", "teacher_id", None),
    ("school", "school_id", None),
    ("category", None, "project_category"),
    ("grade", None, "project_grade"),
    ("zip", None, "school_zip"),
]


def entity_rows(rows: DataFrame) -> DataFrame:
    """(donor, dim, value) sums of history and next-year rows.

    A pseudo-dimension ``all`` carries each donor's totals, so shares keep
    rows with a NULL value in their denominators.
    """
    pieces = [F.struct(F.lit("all").alias("dim"), F.lit(0).cast("long").alias("idv"), F.lit(None).cast("string").alias("strv"))]
    for dim, idcol, strcol in ENTITY_DIMS:
        pieces.append(
            F.struct(
                F.lit(dim).alias("dim"),
                (c(idcol) if idcol else F.lit(None)).cast("long").alias("idv"),
                (c(strcol) if strcol else F.lit(None)).cast("string").alias("strv"),
            )
        )
    exploded = rows.select(
        "donor_id", "payment_amount", "_h", "_f365", F.explode(F.array(*pieces)).alias("e")
    ).select("donor_id", "payment_amount", "_h", "_f365", "e.dim", "e.idv", "e.strv")
    exploded = exploded.where(c("idv").isNotNull() | c("strv").isNotNull())
    return exploded.groupBy("donor_id", "dim", "idv", "strv").agg(
        F.count(F.when(c("_h"), 1)).alias("n_h"),
        F.sum(F.when(c("_h"), AMT())).alias("a_h"),
        F.count(F.when(c("_f365"), 1)).alias("n_f"),
        F.sum(F.when(c("_f365"), AMT())).alias("a_f"),
    )


def entity_summary(entity: DataFrame) -> DataFrame:
    """Fold (donor, dim, value) sums into per-donor entity statistics."""
    aggs = [
        F.sum(F.when(c("dim") == "all", c("n_h"))).alias("_n_h"),
        F.sum(F.when(c("dim") == "all", c("a_h"))).alias("en_tot"),
        F.sum(F.when(c("dim") == "all", c("n_f"))).alias("en_nf"),
        F.sum(F.when(c("dim") == "all", c("a_f"))).alias("en_af"),
    ]
    for dim, _, _ in ENTITY_DIMS:
        past = (c("dim") == dim) & (c("n_h") > 0)
        aggs += [
            F.count(F.when(past, 1)).alias(f"en_k_{dim}"),
            F.sum(F.when(past, c("n_h"))).alias(f"en_n_{dim}"),
            F.sum(F.when(past, c("n_h") * F.log(c("n_h")))).alias(f"en_s_{dim}"),
            F.max(F.when(past, c("a_h"))).alias(f"en_top_{dim}"),
        ]
    teacher_past = (c("dim") == "teacher") & (c("n_h") > 0)
    school_past = (c("dim") == "school") & (c("n_h") > 0)
    aggs += [
        F.max_by(c("idv"), F.when(teacher_past, F.struct(c("a_h"), -c("idv")))).alias("en_top_teacher_id"),
        F.max_by(c("idv"), F.when(school_past, F.struct(c("a_h"), -c("idv")))).alias("en_top_school_id"),
        F.max(F.when(teacher_past & (c("n_f") > 0), 1)).alias("en_prev_teacher_future"),
        F.max(F.when((c("dim") == "school") & (c("n_h") == 0) & (c("n_f") > 0), 1)).alias("en_new_school_future"),
        F.max(F.when((c("dim") == "category") & (c("n_f") > 0), c("a_f"))).alias("en_top_future_category"),
    ]
    return entity.groupBy("donor_id").agg(*aggs)


def _entropy(dim: str) -> Column:
    n = c(f"en_n_{dim}")
    value = F.log(n) - c(f"en_s_{dim}") / n - c(f"en_k_{dim}") * _d(EPS9)
    return F.when((c("_n_h") > 1) & (n > 0), value)


def entity_features(summary: DataFrame) -> DataFrame:
    """Breadth, diversity entropy, top-entity loyalty and top ids from :func:`entity_summary`."""
    cols = [c("donor_id")]
    for dim, out in [("teacher", "teachers"), ("school", "schools"), ("category", "categories"), ("grade", "grades"), ("zip", "school_zips")]:
        cols.append(c(f"en_k_{dim}").cast("bigint").alias(f"num_unique_{out}"))
    for dim, _, _ in ENTITY_DIMS:
        cols.append(_entropy(dim).cast("double").alias(f"entropy_{dim}"))
    for dim in ("teacher", "school", "category", "grade"):
        cols.append((c(f"en_top_{dim}") / (c("en_tot") + _d(EPS9))).cast("double").alias(f"pct_amount_to_top_{dim}"))
    cols += [c("en_top_teacher_id").alias("top_teacher_id"), c("en_top_school_id").alias("top_school_id")]
    return summary.where(c("_n_h") > 0).select(*cols)


def gift_entities(gifts: DataFrame, as_of: dt.date, with_future: bool = False) -> DataFrame:
    rows = gifts if with_future else history_only(gifts, as_of)
    return entity_summary(entity_rows(prepare_gifts(rows, as_of)))


BREADTH_COLUMNS = ["num_unique_teachers", "num_unique_schools", "num_unique_categories", "num_unique_grades", "num_unique_school_zips"]
ENTROPY_COLUMNS = [f"entropy_{d}" for d, _, _ in ENTITY_DIMS]
LOYALTY_COLUMNS = [f"pct_amount_to_top_{d}" for d in ("teacher", "school", "category", "grade")]


# ---------------------------------------------------------------- daily aggregate

def daily_gifts(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """History gifts per (donor, day) with the previous gift day of the same donor."""
    daily = history_only(gifts, as_of).groupBy("donor_id", "payment_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("donor_id").orderBy("payment_date")
    return daily.withColumn("prev_date", F.lag("payment_date").over(w))


def recency_and_rhythm(daily: DataFrame, as_of: dt.date) -> DataFrame:
    t = lit_date(as_of)
    start = F.date_sub(t, 730)
    in_r = c("payment_date") >= start
    gap = F.when(in_r & (c("prev_date") >= start), F.datediff(c("payment_date"), c("prev_date")).cast("double"))
    agg = daily.groupBy("donor_id").agg(
        F.max("payment_date").alias("d1"),
        F.max_by("n", "payment_date").alias("n1"),
        F.max_by("prev_date", "payment_date").alias("d2"),
        F.sum(F.when(in_r, c("n"))).alias("r_rows"),
        F.sum(gap).alias("g_sum"),
        F.sum(gap * gap).alias("g_sq"),
    )
    n_gaps = c("r_rows") - 1
    g_sum, g_sq = F.coalesce(c("g_sum"), _d(0)), F.coalesce(c("g_sq"), _d(0))
    mean = g_sum / n_gaps
    var = F.greatest((g_sq - n_gaps * mean * mean) / (n_gaps - 1), _d(0))
    second = F.when(c("n1") >= 2, c("d1")).otherwise(c("d2"))
    return agg.select(
        "donor_id",
        F.datediff(t, c("d1")).cast("int").alias("days_since_last_gift"),
        F.datediff(t, second).cast("int").alias("days_since_second_to_last_gift"),
        F.when(n_gaps >= 1, mean).cast("double").alias("mean_gap_between_gifts_days_last2yr"),
        F.when(n_gaps >= 2, F.sqrt(var) / (mean + _d(EPS9))).cast("double").alias("cv_gap_between_gifts_days_last2yr"),
    )


RECENCY_COLUMNS = ["days_since_last_gift", "days_since_second_to_last_gift"]
RHYTHM_COLUMNS = ["mean_gap_between_gifts_days_last2yr", "cv_gap_between_gifts_days_last2yr"]


# ---------------------------------------------------------------- public operators

def lifetime_giving(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [lifetime_group(as_of)])


def windowed_giving(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [windowed_group()])


def giving_velocity(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [velocity_group()])


def channel_mix(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, channel_mix_groups())


def project_quality_position(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [project_quality_group()])


def first_gift_seasonality(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [first_gift_seasonality_group()])


def seasonal_giving_shares(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [seasonal_shares_group()])


def peak_period_shares(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [peak_period_group()])


def giving_day_history(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [giving_day_group()])


def project_outcomes(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [project_outcomes_group()])


def donor_locality(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [locality_group()])


def latest_gift_attributes(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return donor_history(gifts, as_of, [latest_attributes_group()])


def giving_recency(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return recency_and_rhythm(daily_gifts(gifts, as_of), as_of).select("donor_id", *RECENCY_COLUMNS)


def giving_rhythm(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    out = recency_and_rhythm(daily_gifts(gifts, as_of), as_of)
    return out.where(c("mean_gap_between_gifts_days_last2yr").isNotNull()).select("donor_id", *RHYTHM_COLUMNS)


def teacher_school_breadth(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return entity_features(gift_entities(gifts, as_of)).select("donor_id", *BREADTH_COLUMNS)


def giving_diversity_entropy(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return entity_features(gift_entities(gifts, as_of)).select("donor_id", *ENTROPY_COLUMNS)


def top_entity_loyalty(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    return entity_features(gift_entities(gifts, as_of)).select("donor_id", *LOYALTY_COLUMNS)


def quarterly_giving_pivot(gifts: DataFrame) -> DataFrame:
    """Per (donor, calendar year): gift amount per quarter and in total; all dates count."""
    q = F.quarter(DATE())
    sums = [F.coalesce(F.sum(F.when(q == i, AMT())), _d(0)).alias(f"q{i}_amount") for i in range(1, 5)]
    out = gifts.groupBy("donor_id", F.year(DATE()).alias("year")).agg(*sums)
    return out.withColumn("total_amount", c("q1_amount") + c("q2_amount") + c("q3_amount") + c("q4_amount"))
