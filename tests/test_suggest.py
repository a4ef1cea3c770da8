"""Category suggestions: held-out accuracy on built and on real rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.functions.text import primary_category
from tallyframe.operators import suggest


def test_learns_payee_to_category(spark):
    # Invented ledger rows: each payee always buys in one category.
    rng = random.Random(3)
    shops = {f"Shop{i}": f"Cat{i % 7}" for i in range(40)}
    rows = []
    for n in range(2000):
        payee = rng.choice(list(shops))
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=n % 300), payee, shops[payee], None, "",
                     Decimal(n) + Decimal("0.01"), "f.pdf", dt.datetime(2024, 1, 1)))
    raw = spark.createDataFrame(rows, schemas.RAW)
    assert suggest.held_out_accuracy(raw) > 0.95


def test_real_rows_beat_guessing_by_frequency(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/raw_expense.parquet")
    accuracy = suggest.held_out_accuracy(raw)
    labelled = raw.filter(F.col("category") != "").select(primary_category("category").alias("c"))
    total = labelled.count()
    chance = sum((r["count"] / total) ** 2 for r in labelled.groupBy("c").count().collect())
    assert accuracy > chance


def test_every_blank_row_gets_a_suggestion(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_expense.parquet")
    out = suggest.category_suggestion(raw)
    assert out.count() == raw.filter(F.col("category") == "").count()
    assert out.filter(F.col("suggested_category").isNull()).count() == 0
