"""Monthly-program features and labels as of T.

Two row sets carry everything: subscriptions (one row each) and charges
(event types 0 and 1 joined to their subscription's donor). Features and
labels are aggregate groups over them, so a snapshot aggregates each once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.functions.stats import EPS
from giftlens.functions.timecols import lit_date, utc_date, whole_months_between
from giftlens.operators.aggregation import Group, run_groups

c = F.col

# Recurring-charge event types that move money in: a charge and a retried charge.
CHARGE_EVENT_TYPES = (0, 1)


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions of known donors with UTC join and retire dates."""
    return subscriptions.where(c("donor_id").isNotNull()).withColumns(
        {"j": utc_date("joined_at"), "r": utc_date("retired_at")})


def program_charges(subscriptions: DataFrame, recurring_charges: DataFrame) -> DataFrame:
    """Charges (event types 0, 1) with their donor and UTC charge date."""
    charges = recurring_charges.where(c("event_type").isin(*CHARGE_EVENT_TYPES)).select(
        "charge_id", "subscription_id", "created_at", "amount"
    )
    subs = subscriptions.select("subscription_id", "donor_id")
    return charges.join(subs, "subscription_id").select(
        "donor_id", "charge_id", utc_date("created_at").alias("charge_date"), "amount"
    )


# ---------------------------------------------------------------- subscription groups

def member_group(as_of: dt.date) -> Group:
    """1 when the donor has a subscription joined before T (the program half of the universe)."""
    return Group("member", [_flag(c("j") < lit_date(as_of)).alias("_member")], [("_member", c("_member"), "int")])


def lifecycle_sub_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    active = (c("j") <= t) & (c("retired_at").isNull() | (c("r") > t))
    return Group(
        "lifecycle_subs",
        [F.min("j").alias("ls_j"), F.min("r").alias("ls_r"), _flag(active).alias("ls_current"),
         F.max("longest_month_streak").alias("ls_streak")],
        [("_first_joined", c("ls_j"), "date"), ("_first_retired", c("ls_r"), "date"),
         ("is_monthly_donor_current", c("ls_current"), "int"), ("monthly_longest_streak_months", c("ls_streak"), "bigint")],
    )


def program_label_sub_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    active = (c("j") <= t) & (c("retired_at").isNull() | (c("r") > t))
    return Group(
        "program_label_subs",
        [
            _flag(active).alias("pl_active"),
            _flag((c("j") > t) & (c("j") < F.date_add(t, 90))).alias("pl_s90"),
            _flag((c("j") > t) & (c("j") < F.date_add(t, 365))).alias("pl_s365"),
            _flag(active & (c("r") >= t) & (c("r") < F.date_add(t, 180))).alias("pl_churn"),
        ],
        [
            ("label_will_start_monthly_next_90d", F.when((c("pl_active") == 0) & (c("pl_s90") == 1), 1).otherwise(0), "int"),
            ("label_will_start_monthly_next_365d", F.when((c("pl_active") == 0) & (c("pl_s365") == 1), 1).otherwise(0), "int"),
            ("label_will_churn_monthly_next_6m", c("pl_churn"), "int"),
        ],
    )


def subscription_zip_group() -> Group:
    z = F.min_by(c("donor_zip"), F.when(c("donor_zip").isNotNull(), F.struct("joined_at", "subscription_id")))
    return Group("subscription_zip", [z.alias("sz_zip")], [("_sub_zip", c("sz_zip"), "string")])


# ---------------------------------------------------------------- charge groups

def charge_value_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    past = (c("charge_date") < t) & c("amount").isNotNull()
    amount = c("amount").cast("double")
    return Group(
        "charge_value",
        [
            F.count(F.when(past, 1)).alias("_ch_hist"),
            F.sum(F.when(past, c("amount"))).alias("cv_life"),
            F.median(F.when(past, amount)).alias("cv_med"),
            F.sum(F.when(past & (c("charge_date") >= F.add_months(t, -12)), c("amount"))).alias("cv_12m"),
        ],
        [
            ("monthly_lifetime_amount", c("cv_life").cast("double"), "double"),
            ("monthly_median_gift_amount", c("cv_med"), "double"),
            ("monthly_amount_12m", F.coalesce(c("cv_12m").cast("double"), F.lit(0.0)), "double"),
        ],
        gate="_ch_hist",
    )


def last_charge_group(as_of: dt.date) -> Group:
    return Group("last_charge", [F.max(F.when(c("charge_date") < lit_date(as_of), c("charge_date"))).alias("lc_d")],
                 [("_last_charge", c("lc_d"), "date")])


def program_label_charge_group(as_of: dt.date) -> Group:
    t = lit_date(as_of)
    d = c("charge_date")
    known = c("amount").isNotNull()
    nxt = known & (d >= t) & (d < F.date_add(t, 180))
    prv = known & (d >= F.date_sub(t, 180)) & (d < t)
    year = (d >= t) & (d < F.date_add(t, 365))
    amount = c("amount").cast("double")
    return Group(
        "program_label_charges",
        [
            F.sum(F.when(nxt, c("amount"))).alias("pc_next"),
            F.median(F.when(nxt, amount)).alias("pc_med_next"),
            F.median(F.when(prv, amount)).alias("pc_med_prev"),
            F.sum(F.when(year, c("amount"))).alias("pc_year"),
        ],
        [
            ("label_will_upgrade_monthly_next_6m", F.when(c("pc_med_next") > c("pc_med_prev"), 1).otherwise(0), "int"),
            ("label_will_downgrade_monthly_next_6m", F.when(c("pc_med_next") < c("pc_med_prev"), 1).otherwise(0), "int"),
            ("label_monthly_amt_next_6m", F.coalesce(c("pc_next").cast("double"), F.lit(0.0)), "double"),
            ("_monthly_revenue", c("pc_year").cast("double"), "double"),
        ],
    )


MONTHLY_VALUE_COLUMNS = ["monthly_lifetime_amount", "monthly_median_gift_amount", "monthly_amount_12m",
                         "pct_amount_monthly_lifetime", "pct_amount_monthly_12m"]
MONTHLY_LIFECYCLE_COLUMNS = ["is_monthly_donor_current", "months_on_program", "months_since_last_monthly_charge",
                             "monthly_longest_streak_months", "monthly_joined_before_first_project_gift"]
MONTHLY_LABEL_COLUMNS = [
    "label_will_start_monthly_next_90d", "label_will_start_monthly_next_365d", "label_will_churn_monthly_next_6m",
    "label_will_upgrade_monthly_next_6m", "label_will_downgrade_monthly_next_6m", "label_monthly_amt_next_6m",
]


def value_shares(project_life: Column, project_12m: Column) -> list[Column]:
    """Monthly value relative to project giving (project sums of 0 when the donor has none)."""
    return [
        (c("monthly_lifetime_amount") / (F.coalesce(project_life, F.lit(0.0)) + F.lit(EPS))).alias("pct_amount_monthly_lifetime"),
        (c("monthly_amount_12m") / (F.coalesce(project_12m, F.lit(0.0)) + F.lit(EPS))).alias("pct_amount_monthly_12m"),
    ]


def lifecycle_columns(as_of: dt.date, first_gift: Column, member: Column | None = None) -> list[Column]:
    """Lifecycle features from the subscription and last-charge groups; NULL where ``member`` is false."""
    t = lit_date(as_of)
    end = F.when(c("_first_retired").isNotNull() & (c("_first_retired") <= t), c("_first_retired")).otherwise(t)
    exprs = [
        ("is_monthly_donor_current", c("is_monthly_donor_current"), "int"),
        ("months_on_program", whole_months_between(c("_first_joined"), end), "int"),
        ("months_since_last_monthly_charge", whole_months_between(c("_last_charge"), t), "int"),
        ("monthly_longest_streak_months", c("monthly_longest_streak_months"), "bigint"),
        ("monthly_joined_before_first_project_gift", F.when(c("_first_joined") < first_gift, 1).otherwise(0), "int"),
    ]
    gate = member if member is not None else F.lit(True)
    return [F.when(gate, e).cast(dt_).alias(n) for n, e, dt_ in exprs]


def _project_sums(gifts: DataFrame, as_of: dt.date) -> DataFrame:
    t = lit_date(as_of)
    d = c("payment_date")
    return gifts.where(d < t).groupBy("donor_id").agg(
        F.sum("payment_amount").alias("_proj_life"),
        F.sum(F.when(d >= F.add_months(t, -12), c("payment_amount"))).alias("_proj_12m"),
        F.min("payment_date").alias("_first_gift"),
    )


def monthly_value_features(subscriptions: DataFrame, recurring_charges: DataFrame, gifts: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Charge value before T and its size relative to project giving (may exceed 1)."""
    rows = program_charges(subscriptions, recurring_charges).where(c("charge_date") < lit_date(as_of))
    value = run_groups(rows, [charge_value_group(as_of)], having=c("_ch_hist") > 0)
    j = value.join(_project_sums(gifts, as_of), "donor_id", "left")
    return j.select("donor_id", *MONTHLY_VALUE_COLUMNS[:3], *value_shares(c("_proj_life"), c("_proj_12m")))


def monthly_lifecycle_features(subscriptions: DataFrame, recurring_charges: DataFrame, gifts: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Program status at T for donors with a subscription joined before T."""
    subs = run_groups(subscription_rows(subscriptions), [member_group(as_of), lifecycle_sub_group(as_of)],
                      having=c("_member") == 1)
    last = run_groups(program_charges(subscriptions, recurring_charges).where(c("charge_date") < lit_date(as_of)),
                      [last_charge_group(as_of)])
    j = subs.join(last, "donor_id", "left").join(_project_sums(gifts, as_of), "donor_id", "left")
    return j.select("donor_id", *lifecycle_columns(as_of, c("_first_gift")))


def monthly_label_table(subscriptions: DataFrame, recurring_charges: DataFrame, as_of: dt.date) -> DataFrame:
    subs = run_groups(subscription_rows(subscriptions), [program_label_sub_group(as_of)])
    charges = run_groups(program_charges(subscriptions, recurring_charges), [program_label_charge_group(as_of)])
    j = subs.join(charges, "donor_id", "full")
    return j.select(
        "donor_id",
        *[F.coalesce(c(x), F.lit(0)).alias(x) if x.startswith("label_will") else c(x) for x in MONTHLY_LABEL_COLUMNS],
        "_monthly_revenue",
    )
