"""Semantics of rules, decision tables and flows on small hand-made rows."""

from pyspark.sql import functions as F

from rulelake.functions.rules import Band, DecisionTable, Rule, TableRow, Task, apply_decision_table, apply_flow
from rulelake.functions.rules import apply_rules, flow_catalog


def _df(spark):
    return spark.createDataFrame([(1, 10, None), (2, 50, "x"), (3, None, "y")], "id int, v int, s string")


def test_rules_run_in_order_and_see_earlier_results(spark):
    rules = [
        Rule("double", F.col("v") > 20, then={"w": F.col("v") * 2}, otherwise={"w": F.col("v")}),
        Rule("big", F.col("w") > 50, then={"flag": True}, message=F.lit("big")),
        Rule("nullcond", F.col("s") == "x", message=F.lit("is x")),
    ]
    out = {r.id: r for r in apply_rules(_df(spark).withColumn("flag", F.lit(False)), rules).collect()}
    assert out[2].w == 100 and out[2].flag and out[2].messages == ["big", "is x"]
    assert out[1].w == 10 and not out[1].flag and out[1].fired_rules == ["double"]
    # A null condition counts as false: row 3 takes the else branch of "double".
    assert out[3].w is None and out[3].fired_rules == ["double"]


def test_decision_table_first_match_and_no_match(spark):
    table = DecisionTable("band", [
        TableRow({"v": Band(0, 20)}, {"label": F.lit("low")}),
        TableRow({"v": Band(0, 100)}, {"label": F.lit("any")}),
        TableRow({"s": "y"}, {"label": F.lit("why")}),
    ], row_column="row")
    df = _df(spark).withColumn("label", F.lit("none"))
    out = {r.id: r for r in apply_decision_table(df, table, fired_col="fired").collect()}
    assert (out[1].label, out[1].row, out[1].fired) == ("low", 1, ["band 1"])
    assert (out[2].label, out[2].row) == ("any", 2)
    assert (out[3].label, out[3].row) == ("why", 3)
    nomatch = apply_decision_table(spark.createDataFrame([(9, 500, "z")], "id int, v int, s string")
                                   .withColumn("label", F.lit("kept")), table).first()
    assert nomatch.label == "kept" and nomatch.row is None
    assert table.catalog()[0] == ("band 1", "band_0")


def test_flow_guard_skips_task(spark):
    tasks = [
        Task("check", [Rule("check.v", F.col("v").isNotNull() & (F.col("v") < 40), otherwise={"ok": False})]),
        Task("act", [Rule("act.mark", then={"marked": True}, message=F.lit("marked"))], guard=F.col("ok")),
    ]
    df = _df(spark).withColumns({"ok": F.lit(True), "marked": F.lit(False)})
    out = {r.id: r for r in apply_flow(df, tasks).collect()}
    assert out[1].tasks == ["check", "act"] and out[1].marked and out[1].fired_rules == ["check.v", "act.mark"]
    assert out[2].tasks == ["check"] and not out[2].marked and out[2].fired_rules == ["check.v"]
    assert out[3].tasks == ["check"] and not out[3].ok
    assert [r[0] for r in flow_catalog(tasks)] == ["check.v", "act.mark"]
