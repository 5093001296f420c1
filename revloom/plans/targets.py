"""Sales against targets: quota attainment, and retention of recurring revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.numeric import merged_money, money_parts, money_sum, money_total
from revloom.functions.parse import parse_amount
from revloom.operators.enrich import with_owner_name
from revloom.operators.filters import is_open
from revloom.operators.scope import ts, utc

QUOTA = ["owner_id", "period_start", "period_end", "currency"]


def quota_attainment(quotas: DataFrame, deals: DataFrame, owners: DataFrame) -> DataFrame:
    """Won revenue and open pipeline of each rep against each of their quotas, in the quota's own currency.

    A quota counts in its latest version.  Periods may overlap; a deal then counts in each.  Deals are first
    summed per owner, currency and closing time, so a busy owner's deals meet the quotas as few rows.
    """
    latest = quotas.withColumn("_rank", F.row_number().over(Window.partitionBy(*QUOTA).orderBy(F.desc_nulls_last("updated_at"), F.desc("amount"))))
    latest = latest.where("_rank = 1").select(*QUOTA, parse_amount("amount").alias("quota"), F.col("owner_id").cast("string").alias("_owner"))
    own = [F.col("hs_owner_id").alias("_by"), F.col("currency").alias("_in")]
    won = deals.where("is_closed AND is_won AND closedate IS NOT NULL").groupBy(*own, "closedate").agg(money_parts("amount").alias("_won"), F.count("*").alias("_deals"))
    same = (F.col("_owner") == F.col("_by")) & (F.col("currency") == F.col("_in"))
    within = F.col("closedate").between(F.col("period_start"), F.col("period_end"))
    reached = latest.join(won, same & within, "left").groupBy(*QUOTA, "_owner", "quota").agg(
        money_total(merged_money("_won")).alias("won_revenue"), F.coalesce(F.sum("_deals"), F.lit(0)).cast("long").alias("deals_won")
    )
    opened = deals.where(is_open()).groupBy(*own).agg(money_sum("amount").alias("_open"))
    named = with_owner_name(reached.join(opened, same, "left"), owners, owner_col="_owner", name_col="rep_name")
    above = F.when(F.col("quota") > 0, F.col("quota"))
    return named.withColumn("open_pipeline", F.coalesce("_open", F.lit(0.0))).select(
        *QUOTA,
        "rep_name",
        "quota",
        "won_revenue",
        "deals_won",
        (F.col("won_revenue") / above * 100).alias("attainment_pct"),
        "open_pipeline",
        (F.col("open_pipeline") / above).alias("coverage"),
    )


def monthly_readings(readings: DataFrame, month: Column) -> DataFrame:
    """The last reading of each account (a company and a currency) in each month."""
    return readings.groupBy("company_id", "currency", month.alias("month")).agg(F.max_by("mrr", F.struct("taken_at", "mrr")).alias("mrr"))


def net_revenue_retention(readings: DataFrame, year: int) -> DataFrame:
    """Expansion, churn and retention over a year of the accounts that paid in the December before it.

    An account is a company and a currency; its revenue in a month is the month's last reading, and 0 without one.  A row
    without a company adds up each currency.
    """
    month = (F.year("taken_at") - year) * 12 + F.month("taken_at")  # 0: December before the year
    account = ["company_id", "currency"]
    inside = readings.where((F.col("taken_at") >= ts(utc(year - 1, 12, 1))) & (F.col("taken_at") < ts(utc(year + 1, 1, 1))))
    amount = parse_amount("mrr")
    by_month = monthly_readings(inside, month).groupBy(*account).agg(*[F.coalesce(F.max(F.when(F.col("month") == m, amount)), F.lit(0.0)).alias(f"m{m}") for m in range(13)])
    changes = F.array(*[F.col(f"m{m}") - F.col(f"m{m - 1}") for m in range(1, 13)])

    def total(sign: int) -> Column:
        return F.aggregate(changes, F.lit(0.0), lambda s, x: s + F.greatest(x * sign, F.lit(0.0)))

    accounts = by_month.where("m0 > 0").select(
        *account, F.col("m0").alias("starting_mrr"), total(1).alias("expansion_mrr"), total(-1).alias("churn_mrr"), F.col("m12").alias("ending_mrr")
    )
    amounts = ["starting_mrr", "expansion_mrr", "churn_mrr", "ending_mrr"]
    totals = accounts.groupBy("currency").agg(*[money_sum(c).alias(c) for c in amounts]).withColumn("company_id", F.lit(None).cast("long"))
    return accounts.unionByName(totals).select(*account, *amounts).withColumn("nrr_pct", F.col("ending_mrr") / F.col("starting_mrr") * 100)


def retention_cohorts(readings: DataFrame) -> DataFrame:
    """Accounts, and monthly recurring revenue, left of those that began to pay in one month, for every month since.

    A cohort has one row per month up to the latest month of any reading, also when nobody is left.  An account that
    pauses and returns counts again.  Accounts that never paid belong to no cohort.
    """
    monthly = monthly_readings(readings, F.year("taken_at") * 12 + F.month("taken_at") - 1).select("company_id", "currency", "month", parse_amount("mrr").alias("mrr"))
    account = Window.partitionBy("company_id", "currency")  # one row per month
    began = monthly.withColumn("began", F.min(F.when(F.col("mrr") > 0, F.col("month"))).over(account)).where("month >= began")
    figures = began.groupBy("currency", "began", (F.col("month") - F.col("began")).alias("since")).agg(
        F.count_if(F.col("mrr") > 0).alias("accounts"), money_sum("mrr").alias("mrr")
    )
    # From here on a cohort is one row, with as many entries as it has months.
    cohorts = figures.groupBy("currency", "began").agg(F.map_from_entries(F.collect_list(F.struct("since", F.struct("accounts", "mrr")))).alias("by_month"))
    last = readings.agg(F.max(F.year("taken_at") * 12 + F.month("taken_at") - 1)).scalar()
    rows = cohorts.select("*", F.explode(F.sequence(F.lit(0), last - F.col("began"))).alias("months_since"))
    first, now = F.col("by_month")[0], F.try_element_at("by_month", F.col("months_since"))
    named = rows.select(
        "currency",
        F.make_timestamp(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("cohort_month"),
        "months_since",
        first["accounts"].alias("accounts"),
        F.coalesce(now["accounts"], F.lit(0)).alias("retained_accounts"),
        first["mrr"].alias("starting_mrr"),
        F.coalesce(now["mrr"], F.lit(0.0)).alias("mrr"),
    )
    return named.select(
        "*",
        (F.col("retained_accounts") / F.col("accounts") * 100).alias("account_retention_pct"),
        (F.col("mrr") / F.col("starting_mrr") * 100).alias("revenue_retention_pct"),
    )
