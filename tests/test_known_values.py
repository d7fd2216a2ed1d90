"""Small jobs on made-up rows, with expected values worked out by hand."""

import datetime as dt
import json

import pandas as pd
import pytest

from rulelake.operators import enrich, events, kpis
from rulelake.operators.services import apply_decision_service
from rulelake.operators.small_loans import decide_small_loans
from rulelake.plans import loans
from rulelake.plans.datasets import small_loan_sql_run


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


# --- Small loans

SMALL = [
    (1, "ann", 700, 40_000, 12_000, 12, 0.0), (2, "bo", 700, 30_000, 12_000, 12, 0.0), (3, "cy", 199, 40_000, 12_000, 12, 0.0),
    (4, "di", 700, 9_000_000, 1_000_001, 1_000_001, 0.0), (5, "ed", None, 40_000, 12_000, 12, 0.0), (6, "flo", 700, 0, 1, 0, 0.1)]


def test_small_loans_are_refused_for_each_reason(spark):
    df = spark.createDataFrame(SMALL, "loan_id long, name string, credit_score int, income int, amount int, duration int, rate double")
    got = {r.loan_id: r for r in decide_small_loans(df).collect()}
    assert {i: r.approved for i, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert got[1].yearly_repayment == 12_000.0 and got[6].yearly_repayment == float("inf")
    assert [len(got[i].messages) for i in (2, 3, 4, 5, 6)] == [1, 1, 1, 1, 1]
    assert got[2].messages == ["Too big Debt/Income ratio: 0.40"] and got[4].messages == ["The loan cannot exceed 1000000"]


def test_sql_over_decided_small_loans(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("loan_id,name,credit_score,income,amount,duration,rate,proof_of_income,existing_customer,loan_secured,guarantor\n"
                    + "".join(",".join("" if v is None else str(v) for v in row) + ",1,1,0,0\n" for row in SMALL[:3]))
    got = small_loan_sql_run(spark, str(path), sql="SELECT count(*) AS refused FROM {view} WHERE NOT approved")
    assert got.first().refused == 2


# --- Decisions of requests

DECIDED = [("b1", True, True, 0.02, 710, 39_999, 100_000, 0.06), ("b1", True, False, 0.0, 749, 40_000, 99_999, 0.05),
           ("b1", False, False, 0.0, None, 5, 5, 0.0), ("b2", True, False, 0.0, 710, None, 0, 0.05)]
DECIDED_SCHEMA = ("batch_id string, valid_data boolean, approved boolean, insurance_rate double, credit_score int, yearly_income int, "
                  "amount int, yearly_interest_rate double")


@pytest.fixture
def decided(spark):
    return spark.createDataFrame(DECIDED, DECIDED_SCHEMA)


def test_batch_metrics():
    assert kpis.batch_metrics(1_000, 5_000, 7_995) == {"decisions": 1_000, "elapsed_ms": 2_995, "decisions_per_second": 333}
    assert kpis.batch_metrics(1_000, 0, 7_484)["decisions_per_second"] == 133
    assert kpis.batch_metrics(3, 5, 5)["decisions_per_second"] is None


def test_kpis_of_each_decision_set(decided):
    assert _rows(kpis.kpi_table(decided)) == sorted([
        ("b1", "decisions", 3.0), ("b1", "valid", 2.0), ("b1", "approved", 1.0), ("b1", "approval_rate", 1 / 3),
        ("b1", "mean_insurance_rate", 0.02), ("b2", "decisions", 1.0), ("b2", "valid", 1.0), ("b2", "approved", 0.0),
        ("b2", "approval_rate", 0.0), ("b2", "mean_insurance_rate", None)], key=str)


def test_approvals_by_score_and_cell(decided):
    assert _rows(kpis.approval_by_score(decided)) == sorted([(True, 710, 1), (False, 749, 1), (False, None, 1), (False, 710, 1)], key=str)
    assert _rows(kpis.approval_grid(decided), "grid", "x_bin", "y_bin", "decisions", "approved", "approval_rate") == sorted([
        ("income", 1, 14, 1, 1, 1.0), ("income", 2, 14, 1, 0, 0.0), ("amount", 1, 14, 1, 1, 1.0), ("amount", 0, 14, 2, 0, 0.0)], key=str)


def test_trace_levels(spark, sf0001):
    full = {r.request_id: r for r in loans.trace_decisions(spark, sf0001).collect()}
    valid = {r.request_id: (r.valid_data, r.approved, r.fired_rules) for r in loans.decide_loans(spark, sf0001).collect()}
    for request_id, row in full.items():
        is_valid, approved, fired = valid[request_id]
        assert row.tasks == ["initResult", "validation"] + ["computation", "eligibility"] * is_valid + ["insurance"] * approved
        assert row.rules == fired
    for level, kept, dropped in (("tasks", "tasks", "rules"), ("rules", "rules", "tasks")):
        for row in loans.trace_decisions(spark, sf0001, level).collect():
            assert row[dropped] is None and row[kept] == full[row.request_id][kept]
    with pytest.raises(ValueError, match="level"):
        loans.trace_decisions(spark, sf0001, "some")


# --- Coverage

CATALOG = [("v.a", "v_a", "v"), ("v.b", "v_b", "v"), ("e.c", "e_c", "e")]


# --- Metering

def _at(day, hour):
    return dt.datetime(2024, 1, day, hour)


# --- Events

TRACE = json.dumps([{"type": "task", "name": "flow", "start-date": 100, "end-date": 130, "decision-events": [
    {"type": "rule", "name": "r1"}, {"type": "task", "name": "check", "start-date": 101, "end-date": 111, "decision-events": []},
    {"type": "rule", "name": "r2"}, {"type": "task", "name": "check", "start-date": 120}]}])


def test_children_and_durations_of_tasks(spark):
    raw = spark.createDataFrame([("a", TRACE), ("b", None)], "id string, decision_events string")
    assert _rows(events.task_children(raw)) == [
        ("a", "0", "flow", ["r1", "r2"], ["check", "check"]), ("a", "0.1", "check", [], []), ("a", "0.3", "check", [], [])]
    series = spark.createDataFrame([(["flow", "check", "more"], [10, None]), (["check"], [20, 5]), (None, None)],
                                   "task_names array<string>, task_durations array<long>")
    assert _rows(events.task_durations(raw, series), "task", "executions", "total_ms", "mean_ms", "max_ms") == [
        ("check", 2, 30, 15.0, 20), ("flow", 2, 40, 20.0, 30)]


def test_headers_of_raw_events(spark):
    rows = [("a", "2024-01-01T10:00:00.250+02:00", "x:y:EXECUTION_SUCCESS", ("t", "/d/r"), 5, "{}", None, "[]", 1, 2),
            ("b", "yesterday", "FAILED", None, 6, None, "{", None, 0, 3)]
    raw = spark.createDataFrame(rows, "id string, timestamp string, type string, source struct<type:string,id:string>, total_duration_ms "
                                      "long, input_parameters string, output_parameters string, decision_events string, partition int, offset long")
    assert _rows(events.read_events(raw), "id", "event_time", "outcome", "source_type", "ruleset_path", "has_trace", "inputs", "outputs") == [
        ("a", dt.datetime(2024, 1, 1, 8, 0, 0, 250_000), "EXECUTION_SUCCESS", "t", "/d/r", True, "{}", None),
        ("b", None, "FAILED", None, None, False, None, "{")]


def test_keys_are_separated_anew(spark):
    rows = spark.createDataFrame([({"d.r.in.a.b": "1.5", "x": None}, ["a.b"]), (None, None)], "data map<string,string>, task_names array<string>")
    assert _rows(events.rekey_timeseries(rows)) == sorted([({"d::r::in::a::b": "1.5", "x": None}, ["a.b"]), (None, None)], key=str)


# --- Requests

def test_date_features(spark):
    rows = [(1, dt.date(2000, 2, 29), dt.datetime(2021, 3, 31), 11), (2, None, dt.datetime(2021, 2, 1), None),
            (3, dt.date(2022, 1, 1), dt.datetime(2021, 2, 28), 0)]
    df = spark.createDataFrame(rows, "id int, birth_date date, start_date timestamp, months int")
    got = enrich.date_features(df, dt.date(2021, 2, 28))
    assert _rows(got, "id", "age", "days_to_start", "start_month", "end_date") == [
        (1, 21, 31, dt.date(2021, 3, 1), dt.date(2022, 2, 28)), (2, None, 27, dt.date(2021, 2, 1), None),
        (3, -1, 0, dt.date(2021, 2, 1), dt.date(2021, 2, 28))]
    assert enrich.date_features(df, dt.date(2021, 2, 27)).first().age == 20


def test_own_decision_function_is_set_up_once_for_each_partition(spark):
    def factory():
        calls = []

        def decide(batch: pd.DataFrame) -> pd.DataFrame:
            calls.append(len(batch))
            return pd.DataFrame({"n": batch["n"] * 2, "batch": len(calls)})
        return decide

    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = _rows(apply_decision_service(spark.range(5).toDF("n").coalesce(1), factory, "n long, batch int"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == [(0, 1), (2, 1), (4, 2), (6, 2), (8, 3)]
