"""Patterns in the raw tables on small hand-made cases."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.operators import patterns

T0 = dt.datetime(2024, 1, 1)


def raw(spark, rows):
    """Rows of (day, payee, amount, category, source_file)."""
    return spark.createDataFrame([(dt.date.fromisoformat(d), p, c, None, "Card", Decimal(a), f, T0) for d, p, a, c, f in rows], schemas.RAW)


def test_runs_cross_the_year_and_end_at_gaps_and_repeats(spark):
    days = ["2023-11-05", "2023-12-31", "2024-01-01", "2024-03-02", "2024-04-02", "2024-05-02", "2024-06-02", "2024-06-03", "2024-07-01"]
    rows = [(d, " Gym ", str(10 + i), "Sport", "f") for i, d in enumerate(days)] + [(d, None, "1", "Sport", "f") for d in days]
    found = patterns.recurring_payments(raw(spark, rows)).orderBy("first_month").collect()
    assert [tuple(r) for r in found] == [
        ("Gym", dt.date(2023, 11, 1), dt.date(2024, 1, 1), 3, Decimal(10), Decimal(12), Decimal(33)),
        ("Gym", dt.date(2024, 3, 1), dt.date(2024, 5, 1), 3, Decimal(13), Decimal(15), Decimal(42))]


def test_repeats_within_a_statement_are_no_excess(spark):
    rows = [("2024-01-01", "Shop", "5", c, f) for c, f in (("A", "one"), ("B", "one"), ("C", "two"), ("D", "three"))]
    rows += [("2024-01-01", "Other", "5", c, "one") for c in "AB"] + [("2024-01-01", " SHOP", "6", "A", "one"), ("2024-01-01", "shop", "6", "B", "two")]
    found = {r.amount: tuple(r)[3:] for r in patterns.double_counted(raw(spark, rows)).collect()}
    assert found == {Decimal(5): (4, 3, 2, Decimal(10)), Decimal(6): (2, 2, 1, Decimal(6))}


def test_forecast_beats_the_last_month_on_held_out_months(spark, data_dir):
    """Over the second half of the months, each forecast from the months before."""
    expense = spark.read.parquet(f"{data_dir}/sf0.1/raw_expense.parquet")
    month = F.trunc("txn_date", "month")
    spent = {(r.c, r.m): float(r.a) for r in expense.groupBy(F.split("category", ", ")[0].alias("c"), month.alias("m")).agg(F.sum("amount").alias("a")).collect()}
    months = sorted({m for _, m in spent})
    ours = naive = 0.0
    for i in range(len(months) // 2, len(months), 5):
        made = {r.category: float(r.forecast) for r in patterns.category_month_forecast(expense.filter(month < F.lit(months[i]))).collect()}
        for category, forecast in made.items():
            actual = spent.get((category, months[i]), 0.0)
            ours += abs(forecast - actual)
            naive += abs(spent.get((category, months[i - 1]), 0.0) - actual)
    assert ours < naive


def test_forecast_of_a_steady_category_is_its_amount(spark):
    rng = random.Random(1)
    rows = [(f"2023-{m:02}-{rng.randint(1, 28):02}", "Owner", "100", "Rent", "f") for m in range(1, 13)] + [("2023-12-01", "New", "30", "Late, Rent", "f")]
    found = {r.category: tuple(r)[1:] for r in patterns.category_month_forecast(raw(spark, rows)).collect()}
    assert found == {"Rent": (2024, 1, Decimal(100), 12), "Late": (2024, 1, Decimal(30), 1)}
