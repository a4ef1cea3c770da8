"""Aggregate marts and reports over the facts.

Every report aggregates the facts on their ids first and only then joins the
(much smaller) aggregated rows to a dimension, so a payee holding a large share
of the rows is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import primary_category
from tallyframe.schemas import MONEY_SUM, NET_SUM


def _money_sum(c: str = "amount"):
    return F.sum(c).cast(MONEY_SUM)


def _year_month(date_col: str = "txn_date"):
    return [F.year(date_col).cast("int").alias("txn_year"), F.month(date_col).cast("int").alias("txn_month")]


def expense_day(fact: DataFrame) -> DataFrame:
    """Total per day, in date then amount order; days without rows are absent."""
    out = fact.groupBy("txn_date").agg(_money_sum().alias("amount"))
    return out.orderBy("txn_date", "amount")


def month_totals(fact: DataFrame) -> DataFrame:
    """Total per calendar month, in order; months without rows are absent."""
    out = fact.groupBy(*_year_month()).agg(_money_sum().alias("amount"))
    return out.orderBy("txn_year", "txn_month")


def expense_day_sql(fact_table: str) -> str:
    return (
        f"SELECT txn_date, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM {fact_table} "
        "GROUP BY txn_date ORDER BY txn_date, amount"
    )


def month_totals_sql(fact_table: str) -> str:
    return (
        "SELECT CAST(year(txn_date) AS INT) AS txn_year, CAST(month(txn_date) AS INT) AS txn_month, "
        f"CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM {fact_table} "
        "GROUP BY 1, 2 ORDER BY 1, 2"
    )


def spend_by_member(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Monthly amount and row count per dimension member; NULL ids form one
    group per month with a NULL name."""
    ident = f"{name}_id"
    per_id = fact.groupBy(*_year_month(), ident).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    out = per_id.join(dim, ident, "left")
    return out.select("txn_year", "txn_month", name, F.col("amount").cast(MONEY_SUM).alias("amount"), "rows")


def envelope_month_flow(fact_expense: DataFrame, fact_income: DataFrame, dim_envelope: DataFrame) -> DataFrame:
    """Monthly income, expense and net per envelope."""
    both = fact_expense.select("txn_date", "envelope_id", F.lit(0).cast("decimal(12,2)").alias("inc"),
                               F.col("amount").alias("exp")).unionByName(
        fact_income.select("txn_date", "envelope_id", F.col("amount").alias("inc"),
                           F.lit(0).cast("decimal(12,2)").alias("exp"))
    )
    per_id = both.groupBy(*_year_month(), "envelope_id").agg(
        F.sum("inc").cast(MONEY_SUM).alias("income"), F.sum("exp").cast(MONEY_SUM).alias("expense")
    )
    out = per_id.join(dim_envelope, "envelope_id", "left")
    return out.select(
        "txn_year", "txn_month", "envelope", "income", "expense",
        (F.col("income") - F.col("expense")).cast(NET_SUM).alias("net"),
    )


def net_month(expense_month: DataFrame, income_month: DataFrame) -> DataFrame:
    """Monthly income minus expense over the two monthly marts."""
    e = expense_month.select("txn_year", "txn_month", F.col("amount").alias("expense"))
    i = income_month.select("txn_year", "txn_month", F.col("amount").alias("income"))
    out = i.join(e, ["txn_year", "txn_month"], "full_outer")
    zero = F.lit(0).cast(MONEY_SUM)
    income = F.coalesce(F.col("income"), zero)
    expense = F.coalesce(F.col("expense"), zero)
    return out.select(
        "txn_year", "txn_month", income.alias("income"), expense.alias("expense"),
        (income - expense).cast(NET_SUM).alias("net"),
    )


def approx_distinct_payees_month(raw_expense: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL payees per month."""
    return raw_expense.groupBy(*_year_month()).agg(
        F.approx_count_distinct("payee", rsd).cast("double").alias("payees_estimate")
    )


def approx_spend_quantiles(raw_expense: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amount per primary category,
    with the exact row count. Percentiles come from mergeable sketches, so a
    hot category is summarised on the map side."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    out = raw_expense.groupBy(primary_category(F.col("category")).alias("primary_category")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select("primary_category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def envelope_balances(expense: DataFrame, income: DataFrame, transfers: DataFrame) -> DataFrame:
    """Money in each envelope at the end of every month, starting from nothing.

    An envelope text names the way of the money: it leaves the first of the labels
    joined by ' → ' and reaches the last. Expenses only leave, income only arrives. Months without a movement are
    filled in up to the last month of all tables. Returns envelope, month, money_in, money_out and balance.
    """
    labels = F.split("envelope", " → ")
    none = F.lit(0).cast("decimal(12,2)")
    leaves = F.struct(F.element_at(labels, 1).alias("envelope"), none.alias("money_in"), F.col("amount").alias("money_out"))
    arrives = F.struct(F.element_at(labels, -1).alias("envelope"), F.col("amount").alias("money_in"), none.alias("money_out"))
    month = F.trunc("txn_date", "month").alias("month")
    parts = [table.select(month, F.inline(F.array(*moves))) for table, moves in
             ((expense, [leaves]), (income, [arrives]), (transfers, [leaves, arrives]))]
    moved = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("envelope", "month").agg(
        _money_sum("money_in").alias("money_in"), _money_sum("money_out").alias("money_out")).checkpoint(eager=True)
    last = moved.agg(F.max("month")).first()[0]
    by_month = Window.partitionBy("envelope").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    balance = F.sum(F.col("money_in") - F.col("money_out")).over(by_month).cast(NET_SUM)
    held = moved.select("*", until.alias("until"), balance.alias("balance"))
    months = F.posexplode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("quiet", "each")
    first = F.col("quiet") == 0
    return held.select("*", months).select(
        "envelope", F.col("each").alias("month"), *[F.when(first, F.col(c)).otherwise(F.lit(0)).cast(MONEY_SUM).alias(c)
                                                    for c in ("money_in", "money_out")], "balance")
