"""Decision events, archive and emitter on small made-up rows with expected values written out."""

import datetime as dt
import json

from rulelake.functions.payloads import leaves
from rulelake.plans import events as event_jobs


def event(event_id: str, landed: int, **fields) -> dict:
    return {"id": event_id, "timestamp": "2024-03-01T23:30:00.000-02:00", "type": "x:EXECUTION_SUCCESS",
            "landed_at": dt.datetime(2024, 3, 2, landed), "total_duration_ms": 5, **fields}


def test_payload_leaves_keep_number_text_at_any_depth():
    payload = '{"a":1.0,"b":[1.50,"x",{"c":null}],"e":{},"n":null,"s":"Żó"}'
    assert {x["key"]: x["value"] for x in leaves(payload)} == {
        "a": "1.0", "b": '[1.50,"x",{"c":null}]', "n": None, "s": '"Żó"'}
    deep = "7"
    for _ in range(300):
        deep = '{"k":%s}' % deep
    assert leaves(deep) == [{"key": ".".join("k" * 300), "value": "7"}]
    assert leaves(None) == leaves("[1]") == leaves("{broken") == leaves('{"a":NaN}') == []


def test_latency_reads_no_payload(spark, sf0001):
    plan = event_jobs.decision_latency_quantiles(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "total_duration_ms" in plan and "parameters" not in plan and "decision_events:" not in plan
