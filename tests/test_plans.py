"""Physical plans: pruned scans, no Python in feature jobs, no unpartitioned windows."""

import re

from loanlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_jobs_stay_in_the_jvm(spark, sf001):
    for name in ("bureau_features", "pos_features", "card_features", "instalment_features",
                 "applicant_feature_table", "bureau_loan_gaps"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_windows_are_partitioned(spark, sf001):
    for name in ("bureau_loan_gaps", "train_test_feature_drift", "pos_latest_snapshot"):
        text = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for line in text.splitlines():
            found = re.search(r"Window \[.*?\], \[(.*?)\], \[", line)
            if found:
                assert found.group(1).strip(), (name, line)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.bureau_active_pct(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,CREDIT_ACTIVE:string>" in plan


def test_one_scan_per_history_table(spark, sf001):
    plan = jobs.card_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
