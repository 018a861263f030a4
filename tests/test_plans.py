"""Physical plans: no Python in the counting path, one shuffle, pruned scans."""

from __future__ import annotations

from dualmode.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_path_has_no_python_and_one_shuffle(spark, data_dir):
    plan = _plan(R.filtered_count_by_key(spark, f"{data_dir}/sf0.01"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_line_operators_have_no_python(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    for fn in (R.split_fields, R.select_fields, R.cast_int, R.filter_threshold, R.key_value_pairs, R.sum_by_key):
        plan = _plan(fn(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_scan_reads_only_the_needed_columns(spark, data_dir):
    plan = _plan(R.filtered_count_by_key(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_keys_limits_each_partition_before_ranking(spark, data_dir):
    df = R.top_keys_by_pass_count(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
