"""Plan shape: the layout and load jobs stay in the JVM and never pair rows blindly."""

import pytest

from tallyframe import queries as q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["extract_transactions", "unextracted_date_words", "nearest_anchor",
                                  "assign_columns", "block_body", "cell_phrases",
                                  "statement_page_coverage"])
def test_layout_plans_have_no_python_or_pairwise_joins(spark, data_dir, name):
    plan = plan_of(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan]


def test_words_find_their_block_in_the_join_itself(spark, data_dir):
    plan = plan_of(q.block_body(spark, f"{data_dir}/sf0.001"))
    assert "lambda" not in plan  # functions over arrays are interpreted for every word


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = q.expense_month(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "ReadSchema: struct<txn_date:date,amount:decimal(12,2)>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = q.check_between(spark, f"{data_dir}/sf0.001")
    assert "PushedFilters: [IsNotNull(amount), LessThanOrEqual(amount,0.00)]" in plan_of(df)
