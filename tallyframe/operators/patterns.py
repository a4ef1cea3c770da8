"""Patterns in the raw tables that point at habits or at mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import normalize_tokens, primary_category
from tallyframe.operators.star import ascii_trim
from tallyframe.schemas import MONEY_SUM


def recurring_payments(raw_expense: DataFrame, min_months: int = 3) -> DataFrame:
    """Payees paid exactly once a month for at least ``min_months`` months in a row, one row per unbroken run.

    Payees are told apart as dimension members are: trimmed, case-sensitive. Months are counted through, so a run crosses
    the year's end. Each payee brings at most one row per month to the window.
    """
    month = F.year("txn_date") * 12 + F.month("txn_date")
    months = raw_expense.filter("payee is not null").groupBy(ascii_trim(F.col("payee")).alias("payee"), month.alias("month")).agg(
        F.count("*").alias("rows"), F.min(F.trunc("txn_date", "month")).alias("first_day"), F.first("amount").alias("amount"))
    single = months.filter("rows = 1")
    # Within a run, month number and position grow together, so their difference names the run.
    position = F.row_number().over(Window.partitionBy("payee").orderBy("month"))
    runs = single.withColumn("run", F.col("month") - position).groupBy("payee", "run").agg(
        F.min("first_day").alias("first_month"), F.max("first_day").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.min("amount").alias("least"), F.max("amount").alias("greatest"), F.sum("amount").cast(MONEY_SUM).alias("total"))
    return runs.filter(F.col("months") >= min_months).drop("run")


def double_counted(raw: DataFrame) -> DataFrame:
    """Transactions that several statements brought under different categories or envelopes, and the money counted too much.

    Rows with one date, amount and payee (in matching form) are one transaction, as often as the statement
    with most of them has it: repeats within a statement are purchases of their own. They are counted per statement first, so that a common
    transaction is combined before it is shuffled.
    """
    per_file = raw.filter("payee is not null").groupBy("txn_date", normalize_tokens("payee").alias("payee"), "amount", "source_file").agg(
        F.count("*").alias("in_file"))
    groups = per_file.groupBy("txn_date", "payee", "amount").agg(
        F.sum("in_file").alias("rows"), F.count("*").alias("files"), F.max("in_file").alias("most"))
    excess = F.col("rows") - F.col("most")
    return groups.filter("files > 1").select(
        "txn_date", "payee", "amount", "rows", "files", excess.alias("excess_rows"), (excess * F.col("amount")).cast(MONEY_SUM).alias("excess_amount"))


def category_month_forecast(raw_expense: DataFrame, memory: int = 12) -> DataFrame:
    """Expected expense of each category in the month after the last one.

    The forecast is the median of the last ``memory`` months, which single large purchases do not move; months
    without a row count as zero from the category's first month on. The last month of the
    table may be incomplete; leave it out if it is. Returns category, txn_year, txn_month, forecast and the number of months used.
    """
    month = (F.year("txn_date") * 12 + F.month("txn_date") - 1).alias("month")
    spent = raw_expense.groupBy(primary_category("category").alias("category"), month).agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    spent = spent.withColumn("next", F.max("month").over(Window.partitionBy()) + 1)  # one row per category and month
    age = F.col("next") - F.col("month")
    found = spent.groupBy("category", "next").agg(
        F.least(F.max(age), F.lit(memory)).cast("int").alias("months"), F.collect_list(F.when(age <= memory, F.col("amount"))).alias("amounts"))
    empty = F.array_repeat(F.lit(0).cast(MONEY_SUM), F.col("months") - F.size("amounts"))
    ordered = F.array_sort(F.concat("amounts", empty))
    middle = [ordered[F.floor((F.col("months") + i) / 2).cast("int")] for i in (-1, 0)]
    return found.select("category", F.floor(F.col("next") / 12).cast("int").alias("txn_year"), (F.col("next") % 12 + 1).cast("int").alias("txn_month"),
                        ((middle[0] + middle[1]) / 2).cast(MONEY_SUM).alias("forecast"), "months")


def unusual_expenses(raw_expense: DataFrame, times: int = 10, min_rows: int = 10) -> DataFrame:
    """Expenses of more than ``times`` the payee's median amount, for payees with at least ``min_rows`` rows.

    The median is exact. It is found among the different amounts of a payee with their
    counts, so that rows of a common payee are combined before they are shuffled.
    """
    rows = raw_expense.filter("payee is not null").withColumn("payee", ascii_trim(F.col("payee")))
    counts = rows.groupBy("payee", "amount").agg(F.count("*").alias("n"))
    payee = Window.partitionBy("payee")
    counts = counts.withColumn("upto", F.sum("n").over(payee.orderBy("amount"))).withColumn("payee_rows", F.sum("n").over(payee))
    middle = [F.min(F.when(F.col("upto") >= F.floor((F.col("payee_rows") + i) / 2), F.col("amount"))) for i in (1, 2)]
    usual = counts.filter(F.col("payee_rows") >= min_rows).groupBy("payee", "payee_rows").agg(
        ((middle[0] + middle[1]) / 2).cast("decimal(13,3)").alias("usual"))
    return rows.join(usual, "payee").filter(F.col("amount") > F.col("usual") * times).select(
        "txn_date", "category", "envelope", "amount", "payee", "usual", "payee_rows")
