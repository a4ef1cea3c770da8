"""Data-quality checks. A check returns its violating rows and passes when there
are none; :func:`quality_report` runs a declared suite and counts failures.

NULL handling follows the usual data-test conventions: ``not_null`` flags
NULLs; ``unique`` ignores them; ``unique_combination`` groups them together;
``between``, ``expression`` and ``relationships`` let NULLs pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.load import conform_raw, dedup_keep_last
from tallyframe.schemas import RAW_KEY


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values with their number of occurrences."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated tuples; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def between_condition(column: str, minimum=None, maximum=None, strictly: bool = False) -> Column:
    """True for values inside the bounds; NULL values count as inside."""
    c = F.col(column)
    ok = F.lit(True)
    if minimum is not None:
        ok = ok & ((c > F.lit(minimum)) if strictly else (c >= F.lit(minimum)))
    if maximum is not None:
        ok = ok & ((c < F.lit(maximum)) if strictly else (c <= F.lit(maximum)))
    return c.isNull() | ok


def check_between(df: DataFrame, column: str, minimum=None, maximum=None, strictly: bool = False) -> DataFrame:
    return df.filter(~between_condition(column, minimum, maximum, strictly))


def expression_fails(sql: str) -> Column:
    """True only where the predicate is false; unknown outcomes pass."""
    return F.coalesce(~F.expr(sql), F.lit(False))


def check_expression(df: DataFrame, sql: str) -> DataFrame:
    return df.filter(expression_fails(sql))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parents = parent.select(F.col(field_name).alias("_parent")).distinct()
    return child.filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent"), "left_anti"
    )


def orphan_references(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Non-NULL child values without a parent, with the number of child rows
    holding each. The child is counted per value first (combined on the map
    side), so a value held by a large share of the rows never crowds one task
    of the join."""
    counts = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(field_name).alias("_parent")).distinct()
    return counts.join(parents, F.col(column) == F.col("_parent"), "left_anti")


@dataclass(frozen=True)
class TableContract:
    """Constraints of a stored table, checked before it may be written."""

    not_null: tuple = ("txn_date", "amount", "source_file")
    key: tuple = tuple(RAW_KEY)
    decimal_columns: dict = field(default_factory=lambda: {"amount": (12, 2)})
    max_name_length: int | None = None
    name_columns: tuple = ("payee", "category", "envelope")


RAW_CONTRACT = TableContract()


def _fits_decimal(column: str, precision: int, scale: int) -> Column:
    c = F.col(column)
    return c.isNull() | c.try_cast(f"decimal({precision},{scale})").isNotNull() & (
        c.try_cast(f"decimal({precision},{scale})") == c
    )


def contract_violations(df: DataFrame, contract: TableContract, ids: list[str]) -> DataFrame:
    """One row per violating row and rule: ``ids`` plus ``rule``."""
    rules: list[tuple[str, Column]] = [(f"{c}_not_null", F.col(c).isNull()) for c in contract.not_null]
    rules += [
        (f"{c}_precision", ~_fits_decimal(c, p, s)) for c, (p, s) in contract.decimal_columns.items()
    ]
    if contract.max_name_length is not None:
        rules += [
            (f"{c}_length", F.coalesce(F.length(c) > F.lit(contract.max_name_length), F.lit(False)))
            for c in contract.name_columns
        ]
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    row_rules = df.select(*ids, F.explode(flagged).alias("rule"))
    if not contract.key:
        return row_rules
    # Repeated keys are counted with partial aggregation and joined back, so
    # a hot key is never gathered into one list.
    group = [c for c in ids if c != "row_seq"]
    by = [c for c in group if c not in contract.key] + list(contract.key)
    repeated_keys = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    repeated = df.join(repeated_keys, [df[c].eqNullSafe(repeated_keys[c]) for c in by], "left_semi").withColumn(
        "rule", F.lit("key_unique")
    )
    return row_rules.unionByName(repeated.select(*ids, "rule"))


def check_table_contract(parsed: DataFrame, contract: TableContract = RAW_CONTRACT) -> DataFrame:
    """Violations of the raw table contract by each (source_file, kind) batch,
    after conforming and keeping the last row per key."""
    batches = dedup_keep_last(conform_raw(parsed))
    return contract_violations(batches, contract, ["source_file", "row_seq", "kind"])


def require_contract(df: DataFrame, contract: TableContract, ids: list[str], what: str) -> None:
    """Raise when ``df`` breaks ``contract``; nothing may be written then."""
    bad = contract_violations(df, contract, ids).limit(5).collect()
    if bad:
        raise ValueError(f"{what} breaks its table contract: {[r.asDict() for r in bad]}")


# -- the declared suite ------------------------------------------------------


@dataclass(frozen=True)
class Check:
    model: str
    check: str
    target: str
    minimum: object = None
    maximum: object = None
    strictly: bool = False
    sql: str | None = None
    parent: str | None = None
    parent_field: str | None = None


def declared_suite() -> list[Check]:
    """The 48 checks declared on the dimensions, facts and marts."""
    suite: list[Check] = []
    for d in ("payee", "category", "envelope"):
        model = f"dim_{d}"
        suite += [
            Check(model, "unique", f"{d}_id"),
            Check(model, "not_null", f"{d}_id"),
            Check(model, "between", f"{d}_id", minimum=1),
            Check(model, "unique", d),
            Check(model, "not_null", d),
        ]
    for f in ("fact_expense", "fact_income"):
        suite += [
            Check(f, "expression", "*", sql="amount > 0"),
            Check(f, "not_null", "txn_date"),
            Check(f, "not_null", "amount"),
            Check(f, "between", "amount", minimum=0, strictly=True),
        ]
        suite += [
            Check(f, "relationships", f"{d}_id", parent=f"dim_{d}", parent_field=f"{d}_id")
            for d in ("payee", "category", "envelope")
        ]
    suite += [
        Check("expense_day", "expression", "*", sql="amount > 0"),
        Check("expense_day", "unique", "txn_date"),
        Check("expense_day", "not_null", "txn_date"),
        Check("expense_day", "not_null", "amount"),
        Check("expense_day", "between", "amount", minimum=0, strictly=True),
    ]
    for m in ("expense_month", "income_month"):
        suite += [
            Check(m, "unique_combination", "txn_year,txn_month"),
            Check(m, "expression", "*", sql="amount > 0"),
            Check(m, "not_null", "txn_year"),
            Check(m, "not_null", "txn_month"),
            Check(m, "between", "txn_month", minimum=1, maximum=12),
            Check(m, "not_null", "amount"),
            Check(m, "between", "amount", minimum=0, strictly=True),
        ]
    return suite


def _row_condition(c: Check) -> Column:
    if c.check == "not_null":
        return F.col(c.target).isNull()
    if c.check == "between":
        return ~between_condition(c.target, c.minimum, c.maximum, c.strictly)
    return expression_fails(c.sql)


def quality_report(tables: dict[str, DataFrame], suite: list[Check] | None = None) -> DataFrame:
    """Failures per declared check: model, check, target, failures, passed.

    Row-level checks of one model run in a single aggregation; unique checks
    group by their columns; relationships anti-join to the parent.
    """
    suite = declared_suite() if suite is None else suite
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in suite:
        by_model.setdefault(c.model, []).append(c)
    for model, checks in by_model.items():
        df = tables[model]
        row_checks = [c for c in checks if c.check in ("not_null", "between", "expression")]
        if row_checks:
            counts = df.agg(*[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in enumerate(row_checks)])
            stacked = F.array(
                *[
                    F.struct(F.lit(c.check).alias("check"), F.lit(c.target).alias("target"),
                             F.col(f"c{i}").alias("failures"))
                    for i, c in enumerate(row_checks)
                ]
            )
            parts.append(counts.select(F.lit(model).alias("model"), F.inline(stacked)))
        for c in checks:
            if c.check == "unique":
                bad = check_unique(df, c.target)
            elif c.check == "unique_combination":
                bad = check_unique_combination(df, c.target.split(","))
            elif c.check == "relationships":
                orphans = orphan_references(df, c.target, tables[c.parent], c.parent_field)
                parts.append(
                    orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
                        F.lit(model).alias("model"), F.lit(c.check).alias("check"),
                        F.lit(c.target).alias("target"), "failures",
                    )
                )
                continue
            else:
                continue
            parts.append(
                bad.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(c.check).alias("check"),
                    F.lit(c.target).alias("target"), "failures",
                )
            )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "model", "check", "target", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
