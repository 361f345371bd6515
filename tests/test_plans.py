"""Plan checks: Python only where Avro bodies are decoded, and no unpartitioned window over orders."""

import os
import re

import pytest

from orderlens.plans import batch

JSON_PATH = [
    batch.json_order_decode,
    batch.high_value_orders,
    batch.fraud_alerts,
    batch.fraud_alert_summary,
    batch.order_count_10s,
    batch.customer_sales_1h,
    batch.late_record_policy,
    batch.order_count_10s_replay,
    batch.redelivered_orders,
    batch.order_count_comparison,
    batch.customer_sales_range_report,
    batch.typed_json_decode,
    batch.create_orders,
]
AVRO_PATH = [batch.entity_to_event, batch.avro_order_count_10s, batch.avro_customer_sales_1h]

_PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JSON_PATH, ids=lambda j: j.__name__)
def test_json_path_stays_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not _PYTHON.search(plan), plan


@pytest.mark.parametrize("job", AVRO_PATH, ids=lambda j: j.__name__)
def test_avro_path_uses_python_only_to_decode(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInArrow" in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)


@pytest.mark.parametrize("job", [batch.late_record_policy, batch.order_count_10s_replay, batch.customer_sales_1h_replay],
                         ids=lambda j: j.__name__)
def test_windows_are_partitioned(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    for spec in specs:
        # every window is partitioned by the log partition (and offset block or log partition only)
        assert spec.strip().startswith("partition#"), spec
