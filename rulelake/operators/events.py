"""Decision events: typed envelopes, execution traces and the flattened
time-series form.

Traces are JSON trees of task and rule nodes (children under
``"decision-events"``).  They are unfolded level by level inside one row:
each level is one array column computed from the previous one, so a whole
tree is flattened in a single projection with no UDF, no self-join and no
shuffle, and the same code runs on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulelake.functions.payloads import KINDS, payload_leaves, payload_members

MAX_TRACE_DEPTH = 8

NODE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start-date", T.LongType()),
    T.StructField("end-date", T.LongType()),
    T.StructField("decision-events", T.StringType()),
])
NODES = T.ArrayType(NODE)


def event_time(ts: Column) -> Column:
    """ISO text with milliseconds and a zone offset (``Z`` or ``+hh:mm``) as a UTC timestamp; null if unreadable."""
    return ts.try_cast("timestamp")


def outcome(type_text: Column) -> Column:
    """The text of the event type after its last colon."""
    return F.substring_index(type_text, ":", -1)


def one_copy_per_id(events: DataFrame, key: str = "id", order: str | None = "landed_at") -> DataFrame:
    """Drop redeliveries: one row per event id, the first landed copy.

    Repeats collapse before the shuffle, which moves all columns of ``events``:
    select those that are needed first.
    """
    if order is None or order not in events.columns:
        return events.dropDuplicates([key])
    cols = [c for c in events.columns if c != key]
    picked = events.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def read_events(raw: DataFrame) -> DataFrame:
    """Typed header columns of raw envelopes; payloads stay text."""
    return raw.select(
        "id", event_time(F.col("timestamp")).alias("event_time"), outcome(F.col("type")).alias("outcome"),
        F.col("source.type").alias("source_type"), F.col("source.id").alias("ruleset_path"),
        "total_duration_ms", "partition", "offset", F.col("decision_events").isNotNull().alias("has_trace"),
        F.col("input_parameters").alias("inputs"), F.col("output_parameters").alias("outputs"))


# ---------------------------------------------------------------------------
# Traces


def _has_children(text: Column) -> Column:
    return text.isNotNull() & (F.regexp_replace(text, r"\s", "") != "[]") & (F.trim(text) != "null")


def _node_type(raw: Column) -> Column:
    kids = _has_children(raw["decision-events"])
    dated = raw["start-date"].isNotNull() | raw["end-date"].isNotNull()
    return (F.when(raw["type"].isNotNull(), raw["type"])
            .when(raw["name"].isNotNull() & kids, F.lit("task"))
            .when(~kids & ~dated, F.lit("rule"))
            .otherwise(F.lit("unknown")))


def _children(text: Column) -> Column:
    return F.coalesce(F.from_json(text, NODES), F.array().cast(NODES))


def _make_node(raw: Column, pos: Column, parent: Column | None, depth: int) -> Column:
    pos_text = pos.cast("string")
    path = pos_text if parent is None else F.concat(parent["node_path"], F.lit("."), pos_text)
    key = F.array(pos) if parent is None else F.concat(parent["key"], F.array(pos))
    kids = _children(raw["decision-events"])
    return F.struct(
        path.alias("node_path"),
        (F.lit(None).cast("string") if parent is None else parent["node_path"]).alias("parent_path"),
        F.lit(depth).alias("depth"),
        _node_type(raw).alias("node_type"),
        raw["name"].alias("name"),
        raw["start-date"].alias("start_ms"),
        raw["end-date"].alias("end_ms"),
        key.alias("key"),
        F.transform(F.filter(kids, lambda k: _node_type(k) == "rule"), lambda k: k["name"]).alias("child_rules"),
        F.transform(F.filter(kids, lambda k: _node_type(k) == "task"), lambda k: k["name"]).alias("child_tasks"),
        kids.alias("kids"),
    )


def _children_of(depth: int):
    """Function of a parent node giving its children as nodes at ``depth``."""
    def expand(parent: Column) -> Column:
        return F.transform(parent["kids"], lambda n, i: _make_node(n, i, parent, depth))
    return expand


def with_trace_nodes(df: DataFrame, trace_col: str = "decision_events", out: str = "trace_nodes",
                     max_depth: int = MAX_TRACE_DEPTH) -> DataFrame:
    """Adds ``out``: every node of the row's trace tree, parents before children
    (level order).  Each node has ``node_path`` ("0", "0.3", ...),
    ``parent_path``, ``depth``, ``node_type``, ``name``, ``start_ms``,
    ``end_ms``, ``key`` (positions, for pre-order sorting) and the names of its
    direct child rules and tasks.  A tree deeper than ``max_depth`` fails the job.
    """
    top = F.from_json(F.col(trace_col), NODES)
    levels = [f"__lvl{d}" for d in range(1, max_depth + 1)]
    df = df.withColumn(levels[0], F.transform(F.coalesce(top, F.array().cast(NODES)),
                                              lambda n, i: _make_node(n, i, None, 1)))
    for d in range(2, max_depth + 1):
        df = df.withColumn(levels[d - 1], F.flatten(F.transform(F.col(levels[d - 2]), _children_of(d))))
    deepest = F.col(levels[-1])
    too_deep = F.exists(deepest, lambda n: F.size(n["kids"]) > 0)
    nodes = F.transform(F.concat(*[F.col(c) for c in levels]), lambda n: n.dropFields("kids"))
    checked = (F.when(F.col(trace_col).isNull(), F.lit(None))
               .when(too_deep, F.raise_error(F.lit(f"decision trace deeper than {max_depth} levels")))
               .otherwise(nodes))
    return df.withColumn(out, checked).drop(*levels)


def flatten_trace(events: DataFrame, key: str = "id") -> DataFrame:
    """One row per trace node: ``event_id, node_path, parent_path, depth,
    node_type, name, start_ms, end_ms``."""
    return flatten_nodes(events, key).select("event_id", "node_path", "parent_path", "depth", "node_type", "name",
                                             "start_ms", "end_ms")


def task_children(events: DataFrame, key: str = "id") -> DataFrame:
    """Direct child rules and direct subtasks of every task node, in position order."""
    nodes = flatten_nodes(events, key)
    return nodes.where(F.col("node_type") == "task").select("event_id", "node_path", "name", "child_rules",
                                                            "child_tasks")


def flatten_nodes(events: DataFrame, key: str = "id") -> DataFrame:
    """All node fields, child lists included, one row per node."""
    nodes = with_trace_nodes(events.select(key, "decision_events"))
    return nodes.select(F.col(key).alias("event_id"), F.explode("trace_nodes").alias("n")).select("event_id", "n.*")


# ---------------------------------------------------------------------------
# Payloads and the time-series form


def payload_prefix(source_id: Column) -> Column:
    """``<deployment>.<ruleset>.`` from a ruleset path; empty when there is none."""
    segs = F.filter(F.split(source_id, "/"), lambda s: s != "")
    ruleset = F.when(F.size(segs) >= 3, F.try_element_at(segs, F.lit(3))).otherwise(
        F.try_element_at(segs, F.lit(2)))
    prefix = F.concat(F.try_element_at(segs, F.lit(1)), F.lit("."), ruleset, F.lit("."))
    return F.coalesce(F.when(source_id.isNotNull(), prefix), F.lit(""))


def events_to_timeseries(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw envelopes in the time-series form: header columns, one flat payload
    map and the task and rule name arrays (pre-order, root first). Columns to
    ``keep`` follow unchanged."""
    prefix = payload_prefix(F.col("source.id"))

    def flat(payload: str, part: str) -> Column:
        return F.transform(payload_leaves(payload), lambda e: F.struct(
            F.concat(prefix, F.lit(part), e["key"]).alias("key"), e["value"].alias("value")))

    df = events.withColumns({"__in": flat("input_parameters", "in."), "__out": flat("output_parameters", "out.")})
    df = with_trace_nodes(df, "decision_events", "__nodes")
    ordered = F.array_sort(F.col("__nodes"), lambda a, b: F.when(a["key"] < b["key"], -1)
                           .when(a["key"] > b["key"], 1).otherwise(0))
    tasks = F.filter(ordered, lambda n: n["node_type"] == "task")
    rules = F.filter(ordered, lambda n: n["node_type"] == "rule")
    has_trace = F.col("decision_events").isNotNull()
    return df.select(
        "id", "timestamp", outcome(F.col("type")).alias("type"), F.col("source.type").alias("source_type"),
        F.col("source.id").alias("ruleset_path"), "offset", "partition",
        F.col("total_duration_ms").alias("duration"),
        F.map_from_entries(F.concat("__in", "__out")).alias("data"),
        F.when(has_trace, F.transform(tasks, lambda n: n["name"])).alias("task_names"),
        F.when(has_trace, F.transform(tasks, lambda n: n["end_ms"] - n["start_ms"])).alias("task_durations"),
        F.when(has_trace, F.transform(rules, lambda n: n["name"])).alias("rule_names"), *keep,
    )


def rekey_timeseries(series: DataFrame, sep: str = "::") -> DataFrame:
    """Payload keys with every ``.`` replaced by ``sep``; trace arrays unchanged."""
    return series.withColumn("data", F.transform_keys("data", lambda k, v: F.replace(k, F.lit("."), F.lit(sep))))


def count_keys(series: DataFrame, map_col: str = "data") -> DataFrame:
    """How many rows hold each payload key (null values included)."""
    return (series.select(F.explode(F.map_keys(F.col(map_col))).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("events")))


def payload_fields(events: DataFrame) -> DataFrame:
    """Which fields the payloads of each ruleset hold, how often, and how many of them are of each kind.

    One row per ruleset_path, side (``in`` or ``out``) and path; payloads that
    cannot be read are counted under a null path.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(payload).alias("payload"))
                                for side, payload in (("in", "input_parameters"), ("out", "output_parameters"))]))
    payloads = events.select(F.col("source.id").alias("ruleset_path"), sides.alias("of")).select("ruleset_path", "of.*")
    found = payloads.select("ruleset_path", "side", F.explode(payload_members("payload")).alias("m"))
    return found.groupBy("ruleset_path", "side", F.col("m.path").alias("path")).agg(
        F.count("*").alias("fields"), *[F.count_if(F.col("m.kind") == kind).alias(f"{kind}s") for kind in KINDS])


def task_durations(raw_events: DataFrame, series: DataFrame) -> DataFrame:
    """Executions, total, mean and max milliseconds per task name, from raw
    trace task nodes and from the time-series name/duration arrays."""
    nodes = flatten_nodes(raw_events)
    from_raw = (nodes.where((F.col("node_type") == "task") & F.col("start_ms").isNotNull()
                            & F.col("end_ms").isNotNull())
                .select(F.col("name").alias("task"), (F.col("end_ms") - F.col("start_ms")).alias("ms")))
    n = F.least(F.size("task_names"), F.size("task_durations"))
    pairs = (series.where(F.col("task_names").isNotNull() & F.col("task_durations").isNotNull())
             .select(F.inline(F.slice(F.arrays_zip(F.col("task_names").alias("task"),
                                                   F.col("task_durations").alias("ms")), 1, n)))
             .where(F.col("ms").isNotNull() & F.col("task").isNotNull()))
    both = from_raw.unionByName(pairs)
    return both.groupBy("task").agg(F.count(F.lit(1)).alias("executions"), F.sum("ms").alias("total_ms"),
                                    F.avg("ms").alias("mean_ms"), F.max("ms").alias("max_ms"))


def latency_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and maximum, approximate p50/p95/p99 of ``total_duration_ms``
    per UTC day and ruleset path.  The rank error is at most ``1/accuracy``
    of the group size, and each value is a duration of the group."""
    t = event_time(F.col("timestamp"))
    q = F.percentile_approx("total_duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (events.groupBy(F.to_date(t).alias("day"), F.col("source.id").alias("ruleset_path"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("total_duration_ms").alias("max_ms"))
            .select("day", "ruleset_path", "events", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"), "max_ms"))


def decision_event_envelopes(decided: DataFrame, inputs: bool = True, outputs: bool = True, trace: bool = True,
                             key: str = "request_id", time_col: str = "received_at",
                             extra: list[str] | None = None) -> DataFrame:
    """One event envelope per decision; the three switches choose its sections.

    The inputs are those of ``with_sent_fields`` if it was applied before the
    policy, which changes some of them. ``event_id`` is derived from the request key and arrival time, so a replay
    of the same arrival produces the same event.
    """
    names = decided.select("sent.*").columns if "sent" in decided.columns else decided.columns
    given = {c: F.col(f"sent.{c}" if "sent" in decided.columns else c) for c in names}
    spouse, bankruptcy = given.get("spouse"), given.get("bankruptcy")
    borrower = F.struct(given["first_name"].alias("firstName"), given["last_name"].alias("lastName"),
                        given["ssn"].alias("SSN"), F.unix_millis(given["birth_date"].cast("timestamp")).alias("birth"),
                        given["yearly_income"].alias("yearlyIncome"), given["zip_code"].alias("zipCode"),
                        given["credit_score"].alias("creditScore"),
                        *([F.when(spouse.isNotNull(), F.struct(
                            spouse["first_name"].alias("firstName"), spouse["last_name"].alias("lastName"),
                            spouse["ssn"].alias("SSN"), spouse["yearly_income"].alias("yearlyIncome"),
                            spouse["credit_score"].alias("creditScore"))).alias("spouse")] if spouse is not None else []),
                        *([F.when(bankruptcy.isNotNull(), F.struct(
                            F.unix_millis(bankruptcy["filed_on"].cast("timestamp")).alias("date"),
                            bankruptcy["chapter"].alias("chapter"), bankruptcy["reason"].alias("reason")))
                           .alias("latestBankruptcy")] if bankruptcy is not None else []))
    loan = F.struct(given["months"].alias("numberOfMonthlyPayments"),
                    F.unix_millis(given["start_date"].cast("timestamp")).alias("startDate"),
                    given["amount"].alias("amount"), given["loan_to_value"].alias("loanToValue"))
    report = F.struct(F.col("valid_data").alias("validData"), F.col("approved").alias("approved"),
                      F.col("insurance_required").alias("insuranceRequired"),
                      F.col("insurance_rate").alias("insuranceRate"),
                      F.col("yearly_interest_rate").alias("yearlyInterestRate"),
                      F.col("monthly_repayment").alias("monthlyRepayment"), F.col("messages").alias("messages"))
    opts = {"ignoreNullFields": "false"}
    tasks = F.transform(F.col("tasks"), lambda t: F.struct(
        F.lit("task").alias("type"), t.alias("name"),
        F.transform(F.filter("fired_rules", lambda r: F.startswith(r, F.concat(t, F.lit(".")))),
                    lambda r: F.struct(F.lit("rule").alias("type"), r.alias("name"))).alias("decision-events")))
    event_id = F.sha2(F.concat_ws("|", F.col(key).cast("string"), F.col(time_col).cast("string")), 256)
    return decided.select(
        event_id.alias("event_id"), F.col(key).alias(key), F.col(time_col).alias(time_col), *(extra or []),
        (F.to_json(F.struct(borrower.alias("borrower"), loan.alias("loan")), opts) if inputs
         else F.lit(None).cast("string")).alias("inputs_json"),
        (F.to_json(F.struct(report.alias("report"), F.col("grade").alias("grade"), F.col("score").alias("score")),
                   opts) if outputs else F.lit(None).cast("string")).alias("outputs_json"),
        (F.to_json(tasks, opts) if trace else F.lit(None).cast("string")).alias("trace_json"),
    )
