"""Physical plans: dimensions are broadcast, filters and projections reach the scan, no Python."""

from pyspark.sql import functions as F
from spotcat.plans import queries as q
from spotcat.plans.pipeline import PricePipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    import io
    import contextlib
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_spec_join_is_broadcast(spark, small):
    text = _explain(q.aws_spot_catalog(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_no_python_in_report_plans(spark, small):
    for fn in (q.discount_by_type, q.price_change_log, q.time_weighted_spot_price,
               q.azure_spot_discount, q.spec_history_scd2, q.duplicate_pull_report):
        text = _explain(fn(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__


def test_anti_join_is_not_a_nested_loop(spark, small):
    text = _explain(q.new_price_rows(spark, small))
    assert "BroadcastNestedLoopJoin" not in text
    assert "LeftAnti" in text
