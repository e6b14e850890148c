"""Future-outcome labels at T on the donor universe.

Windows are ``[T, T + n days)``; a gift on T is future. Every label group
is computed on the universe spine, so donors without future activity get
the imputed value (flags, counts, amounts and rates 0; ratios 1; time to
next gift 366; categories 'NONE').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.functions.timecols import lit_date
from giftlens.operators.aggregation import Group, run_groups
from giftlens.operators import engagement as en
from giftlens.operators import monthly as mo
from giftlens.operators.gift_history import GIVING_TUESDAY_DATES, entity_rows, entity_summary, prepare_gifts

c = F.col
MIDLEVEL_THRESHOLD = 1_000.0
TIPTOP_THRESHOLD = 10_000.0
LARGE_GIFT_THRESHOLD = 500.0
LOCAL_MILES = 25.0
NO_NEXT_GIFT_DAYS = 366


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def future_gift_rows(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """Gifts from a year before T onward (prior-year growth needs them), with scope flags."""
    return prepare_gifts(gifts.where(c("payment_date") >= F.date_sub(lit_date(as_of), 365)), as_of)


def propensity_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    green = F.coalesce(c("_green") == 1, F.lit(False))
    big = F.coalesce(c("payment_on_big_event") == 1, F.lit(False))
    finals = []
    for n in (30, 90, 365):
        finals.append((f"label_will_give_next_{n}d", c(f"gp_any{n}"), "int"))
    for n in (30, 90, 365):
        finals.append((f"label_will_not_give_next_{n}d", F.lit(1) - c(f"gp_any{n}"), "int"))
    finals += [
        ("label_will_give_2plus_times_next_365d", F.when(c("gp_n365") >= 2, 1).otherwise(0), "int"),
        ("label_will_make_big_event_gift_next_365d", c("gp_big"), "int"),
        ("label_num_gifts_next_365d", c("gp_n365"), "bigint"),
        ("label_num_green_gifts_next_365d", c("gp_green"), "bigint"),
        ("label_time_to_next_gift_days", F.datediff(c("gp_next"), t), "bigint"),
    ]
    return Group(
        "propensity",
        [_flag(c(f"_f{n}")).alias(f"gp_any{n}") for n in (30, 90, 365)]
        + [
            F.count(F.when(c("_f365"), 1)).alias("gp_n365"),
            F.count(F.when(c("_f365") & green, 1)).alias("gp_green"),
            _flag(c("_f365") & big).alias("gp_big"),
            F.min(F.when(c("_fut"), c("payment_date"))).alias("gp_next"),
        ],
        finals,
    )


def revenue_gift_group() -> Group:
    f = c("_f365")
    return Group(
        "revenue_gifts",
        [
            F.sum(F.when(f, c("payment_amount"))).alias("rv_project"),
            F.sum(F.when(f, c("green_payment_amount"))).alias("rv_green"),
            F.max(F.when(f, c("payment_amount"))).alias("rv_max"),
            F.sum(F.when(c("_p365"), c("payment_amount"))).alias("rv_prior"),
        ],
        [
            ("_project_revenue", c("rv_project"), "double"),
            ("_green_revenue", c("rv_green"), "double"),
            ("_max_single", c("rv_max"), "double"),
            ("_prior_revenue", c("rv_prior"), "double"),
        ],
    )


def daf_large_group() -> Group:
    f = c("_f365")
    daf = F.coalesce(c("daf_payment") == 1, F.lit(False))
    return Group(
        "daf_large",
        [
            F.sum(F.when(f & daf, c("payment_amount"))).alias("dl_daf"),
            _flag(f & daf).alias("dl_any_daf"),
            F.sum(F.when(f, c("payment_amount"))).alias("dl_total"),
            _flag(f & (c("payment_amount") >= LARGE_GIFT_THRESHOLD)).alias("dl_large"),
        ],
        [
            ("label_daf_revenue_next_365d", c("dl_daf"), "double"),
            ("label_will_make_daf_gift_next_365d", c("dl_any_daf"), "int"),
            ("label_will_shift_to_daf_heavy_next_12m",
             F.when(c("dl_total") != 0, F.when(F.coalesce(c("dl_daf"), F.lit(0.0)) / c("dl_total") >= 0.5, 1).otherwise(0)), "int"),
            ("label_will_be_midlevel_grand_next_12m", F.when(c("dl_total") >= MIDLEVEL_THRESHOLD, 1).otherwise(0), "int"),
            ("label_will_make_large_single_gift_next_365d", c("dl_large"), "int"),
        ],
    )


def next_gift_group() -> Group:
    nxt = F.min_by(
        F.struct(c("project_category").alias("cat"), c("project_grade").alias("grade"),
                 c("optional_donation_rate").alias("odr")),
        F.when(c("_fut"), c("_ord")),
    )
    f = c("_f365")
    return Group(
        "next_gift",
        [
            nxt.alias("ng_row"),
            _flag(f & (c("_dist") <= LOCAL_MILES)).alias("ng_local"),
            _flag(c("_f90") & (c("account_credit_amount") > 0)).alias("op_credit"),
            _flag(f & (F.coalesce(c("gift_card_purchase"), F.lit(0)) == 1)).alias("op_giftcard"),
        ],
        [
            ("label_next_gift_category", c("ng_row.cat"), "string"),
            ("label_next_gift_grade_band", c("ng_row.grade"), "string"),
            ("label_will_give_local_next_365d", c("ng_local"), "int"),
            ("label_will_use_account_credit_next_90d", c("op_credit"), "int"),
            ("label_optional_donation_rate_on_next_gift", c("ng_row.odr"), "double"),
            ("label_will_make_gift_card_purchase_next_12m", c("op_giftcard"), "int"),
        ],
    )


def seasonal_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    f = c("_f365")
    d = c("payment_date")
    month = F.month(d)
    days = [dt.date.fromisoformat(x) for x in GIVING_TUESDAY_DATES]
    offset = F.datediff(d, t)
    quarter_sums = [
        F.sum(F.when(f & (offset >= lo) & (offset < lo + 90 if i < 3 else offset < 365), c("payment_amount"))).alias(f"se_q{i + 1}")
        for i, lo in enumerate((0, 90, 180, 270))
    ]
    qs = [F.coalesce(c(f"se_q{i}"), F.lit(0.0)) for i in range(1, 5)]
    best = F.greatest(*qs)
    quarter = F.when(qs[0] == best, "Q1").when(qs[1] == best, "Q2").when(qs[2] == best, "Q3").otherwise("Q4")
    big = F.coalesce(c("payment_on_big_event") == 1, F.lit(False))
    return Group(
        "seasonal",
        [
            _flag(f & month.isin(8, 9)).alias("se_bts"),
            _flag(f & (month == 12) & (F.dayofmonth(d) >= 24)).alias("se_eoy"),
            _flag(f & d.isin(days)).alias("se_gt"),
            F.count(F.when(f & big, 1)).alias("se_big"),
            F.count(F.when(f, 1)).alias("se_n"),
            *quarter_sums,
        ],
        [
            ("label_will_give_in_back_to_school_season", c("se_bts"), "int"),
            ("label_will_give_during_eoy", c("se_eoy"), "int"),
            ("label_will_give_during_giving_tuesday", c("se_gt"), "int"),
            ("label_will_be_event_responsive_next_12m", F.when(c("se_big") >= 2, 1).otherwise(0), "int"),
            ("label_quarter_of_max_future_giving_next_12m", F.when(c("se_n") > 0, quarter), "string"),
        ],
    )


def horizon_group(horizon_days: int = 7) -> Group:
    t_col = c(f"_fh{horizon_days}")
    return Group(
        "horizon",
        [
            F.count(F.when(t_col, 1)).alias("hz_n"),
            F.sum(F.when(t_col, c("payment_amount"))).alias("hz_a"),
            F.median(F.when(t_col, c("payment_amount"))).alias("hz_med"),
        ],
        [
            ("gave_any_in_H", F.when(c("hz_n") > 0, 1).otherwise(0), "int"),
            ("gift_count_in_H", F.when(c("hz_n") > 0, c("hz_n")), "bigint"),
            ("gift_amount_in_H", c("hz_a"), "double"),
            ("median_gift_amount_in_H", c("hz_med"), "double"),
        ],
    )


# Imputation values by label; anything not listed is filled with 0.
LABEL_FILL: dict[str, object] = {
    "label_time_to_next_gift_days": NO_NEXT_GIFT_DAYS,
    "label_will_not_give_next_30d": 1,
    "label_will_not_give_next_90d": 1,
    "label_will_not_give_next_365d": 1,
    "label_revenue_growth_ratio_next_year": 1.0,
    "label_next_gift_category": "NONE",
    "label_next_gift_grade_band": "NONE",
    "label_quarter_of_max_future_giving_next_12m": "NONE",
}


def impute_labels(df: DataFrame, label_columns: list[str]) -> DataFrame:
    """Fill missing label values: 0 for flags, counts, amounts and rates; see ``LABEL_FILL``."""
    types = dict(df.dtypes)
    fills = {}
    for name in label_columns:
        if name in LABEL_FILL:
            fills[name] = LABEL_FILL[name]
        elif types[name] == "string":
            fills[name] = "NONE"
        else:
            fills[name] = 0
    cols = []
    for name in df.columns:
        if name in fills:
            cols.append(F.coalesce(c(name), F.lit(fills[name]).cast(types[name])).alias(name))
        else:
            cols.append(c(name))
    return df.select(*cols)


# ---------------------------------------------------------------- gift label groups on the spine

def gift_label_table(gifts: DataFrame, as_of: dt.date, groups: list[Group], horizon_days: int | None = None) -> DataFrame:
    rows = future_gift_rows(gifts, as_of)
    if horizon_days is not None:
        t = lit_date(as_of)
        rows = rows.withColumn(f"_fh{horizon_days}", (c("payment_date") >= t) & (c("payment_date") < F.date_add(t, horizon_days)))
    return run_groups(rows, groups)


def on_spine(spine: DataFrame, table: DataFrame, columns: list[str], impute: bool = True) -> DataFrame:
    out = spine.select("donor_id").join(table, "donor_id", "left").select("donor_id", *columns)
    return impute_labels(out, columns) if impute else out


def giving_propensity_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = propensity_group(as_of)
    return on_spine(spine, gift_label_table(gifts, as_of, [g]), g.columns)


def monthly_revenue(subscriptions: DataFrame, recurring_charges: DataFrame, as_of: dt.date) -> DataFrame:
    """Program charge revenue per donor in ``[T, T + 365 days)``."""
    charges = mo.program_charges(subscriptions, recurring_charges)
    return run_groups(charges, [mo.program_label_charge_group(as_of)]).select("donor_id", "_monthly_revenue")


REVENUE_COLUMNS = [
    "label_green_revenue_next_365d", "label_project_revenue_next_365d", "label_monthly_revenue_next_365d",
    "label_grand_revenue_next_365d", "label_max_single_gift_next_365d", "label_revenue_growth_ratio_next_year",
    "label_will_cross_midlevel_threshold_next_12m", "label_will_cross_tiptop_threshold_next_12m",
]


def revenue_from_parts(df: DataFrame) -> DataFrame:
    """Revenue labels from per-donor project, green, monthly, max and prior-year sums."""
    project = F.coalesce(c("_project_revenue"), F.lit(0.0))
    monthly = F.coalesce(c("_monthly_revenue"), F.lit(0.0))
    prior = F.coalesce(c("_prior_revenue"), F.lit(0.0))
    grand = project + monthly
    exprs = {
        "label_green_revenue_next_365d": F.coalesce(c("_green_revenue"), F.lit(0.0)),
        "label_project_revenue_next_365d": project,
        "label_monthly_revenue_next_365d": monthly,
        "label_grand_revenue_next_365d": grand,
        "label_max_single_gift_next_365d": F.coalesce(c("_max_single"), F.lit(0.0)),
        "label_revenue_growth_ratio_next_year": F.when(prior > 0, project / prior).otherwise(F.lit(1.0)),
        "label_will_cross_midlevel_threshold_next_12m": F.when(grand >= MIDLEVEL_THRESHOLD, 1).otherwise(0),
        "label_will_cross_tiptop_threshold_next_12m": F.when(grand >= TIPTOP_THRESHOLD, 1).otherwise(0),
    }
    keep = [x for x in df.columns if not x.startswith("_")]
    return df.select(*keep, *[exprs[n].alias(n) for n in REVENUE_COLUMNS])


def revenue_value_labels(gifts: DataFrame, subscriptions: DataFrame, recurring_charges: DataFrame,
                         spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = revenue_gift_group()
    table = gift_label_table(gifts, as_of, [g])
    j = spine.select("donor_id").join(table, "donor_id", "left").join(
        monthly_revenue(subscriptions, recurring_charges, as_of), "donor_id", "left")
    return revenue_from_parts(j.select("donor_id", *g.columns, "_monthly_revenue"))


def daf_and_large_gift_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = daf_large_group()
    return on_spine(spine, gift_label_table(gifts, as_of, [g]), g.columns)


def seasonal_event_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = seasonal_group(as_of)
    return on_spine(spine, gift_label_table(gifts, as_of, [g]), g.columns)


def operational_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = next_gift_group()
    cols = ["label_will_use_account_credit_next_90d", "label_optional_donation_rate_on_next_gift",
            "label_will_make_gift_card_purchase_next_12m"]
    return on_spine(spine, gift_label_table(gifts, as_of, [g]), cols)


def horizon_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date, horizon_days: int = 7) -> DataFrame:
    g = horizon_group(horizon_days)
    out = on_spine(spine, gift_label_table(gifts, as_of, [g], horizon_days), g.columns, impute=False)
    return out.withColumn("gave_any_in_H", F.coalesce(c("gave_any_in_H"), F.lit(0)))


# ---------------------------------------------------------------- entity-based labels

def entity_label_table(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    """Loyalty and category-concentration labels from the (donor, dim, value) aggregate."""
    rows = prepare_gifts(gifts.where(c("payment_date") < F.date_add(lit_date(as_of), 365)), as_of)
    s = entity_summary(entity_rows(rows))
    return s.select(
        "donor_id",
        F.coalesce(c("en_prev_teacher_future"), F.lit(0)).alias("label_will_give_to_teacher_previously_supported_next_365d"),
        F.coalesce(c("en_new_school_future"), F.lit(0)).alias("label_will_give_to_new_schools_next_365d"),
        F.when(c("en_af") != 0, F.coalesce(c("en_top_future_category"), F.lit(0.0)) / c("en_af")).alias(
            "label_pct_future_dollars_to_top_category_next_365d"),
    )


def loyalty_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    cols = ["label_will_give_to_teacher_previously_supported_next_365d", "label_will_give_to_new_schools_next_365d"]
    return on_spine(spine, entity_label_table(gifts, as_of), cols)


def next_gift_preference_labels(gifts: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    g = next_gift_group()
    table = gift_label_table(gifts, as_of, [g]).select(
        "donor_id", "label_next_gift_category", "label_next_gift_grade_band", "label_will_give_local_next_365d")
    j = spine.select("donor_id").join(table, "donor_id", "left").join(
        entity_label_table(gifts, as_of).select("donor_id", "label_pct_future_dollars_to_top_category_next_365d"),
        "donor_id", "left")
    cols = ["label_next_gift_category", "label_next_gift_grade_band", "label_will_give_local_next_365d",
            "label_pct_future_dollars_to_top_category_next_365d"]
    return impute_labels(j.select("donor_id", *cols), cols)


# ---------------------------------------------------------------- program, email and site labels

def monthly_program_labels(subscriptions: DataFrame, recurring_charges: DataFrame, spine: DataFrame,
                           as_of: dt.date) -> DataFrame:
    table = mo.monthly_label_table(subscriptions, recurring_charges, as_of)
    return on_spine(spine, table, mo.MONTHLY_LABEL_COLUMNS)


def email_engagement_labels(email_events: DataFrame, spine: DataFrame, as_of: dt.date) -> DataFrame:
    return on_spine(spine, en.email_label_table(email_events, as_of), en.EMAIL_LABEL_COLUMNS)


def site_behavior_labels(site_sessions: DataFrame, tracking_users: DataFrame, spine: DataFrame,
                         as_of: dt.date) -> DataFrame:
    return on_spine(spine, en.site_label_table(site_sessions, tracking_users, as_of), en.SITE_LABEL_COLUMNS)
