"""Business rules, decision tables and rule flows as Spark column expressions.

A policy is declared once as data (rules, tables, tasks) and compiled into a
chain of narrow projections over any DataFrame, batch or streaming.  Nothing
here shuffles, collects or leaves the JVM, so a policy costs one pass over
its input no matter how many rules it has.

Semantics
---------
* A :class:`Rule` has a condition, assignments for when it holds and,
  optionally, assignments for when it does not (the ``else`` branch).  A
  null condition counts as false.  Rules run in order and each one sees the
  columns written by the rules before it.
* A rule *fires* when its condition holds; a rule with an else branch fires
  whenever it is evaluated, because one of its branches always acts.
* A :class:`DecisionTable` picks the first of its rows whose conditions all
  hold and assigns that row's outputs; with no match the row is left as it
  is.  Each table row counts as a rule named ``"<table> <n>"`` (1-based) with
  the technical name ``"<table>_<n-1>"``.
* A :class:`Task` groups steps behind a guard that is evaluated once, when the
  task is entered.  Rows failing the guard skip every step of the task.

Values in ``then``/``otherwise``/``outputs`` and conditions may be
:class:`~pyspark.sql.Column` objects, SQL expression strings, or plain Python
literals (numbers, booleans, ``None``).  Use ``F.lit("text")`` for a literal
string, since a bare string is read as SQL.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Union[Column, str, int, float, bool, None]

_HIDDEN = "__rl_"
_counter = itertools.count()


def as_column(value: ColumnLike) -> Column:
    """Column for a condition or value: Columns pass, strings are SQL."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


@dataclass(frozen=True)
class Band:
    """Half-open numeric range ``lo <= x < hi``; ``None`` leaves a side open."""

    lo: float | None = None
    hi: float | None = None

    def test(self, column: Column) -> Column:
        parts = []
        if self.lo is not None:
            parts.append(column >= F.lit(self.lo))
        if self.hi is not None:
            parts.append(column < F.lit(self.hi))
        if not parts:
            return column.isNotNull()
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


@dataclass(frozen=True)
class Rule:
    """One if/then/else rule.

    ``message`` is appended when the condition holds, ``else_message`` when it
    does not.  ``condition=None`` means always true.
    """

    name: str
    condition: ColumnLike = None
    then: Mapping[str, ColumnLike] = field(default_factory=dict)
    otherwise: Mapping[str, ColumnLike] = field(default_factory=dict)
    message: ColumnLike = None
    else_message: ColumnLike = None
    technical_name: str | None = None

    @property
    def has_else(self) -> bool:
        return bool(self.otherwise) or self.else_message is not None

    def catalog(self) -> list[tuple[str, str]]:
        return [(self.name, self.technical_name or self.name.replace(" ", "_"))]


@dataclass(frozen=True)
class TableRow:
    """Conditions (column -> :class:`Band`, literal for equality, or a Column
    predicate) and the outputs assigned when this row is chosen."""

    when: Mapping[str, Any]
    outputs: Mapping[str, ColumnLike] = field(default_factory=dict)
    message: ColumnLike = None


@dataclass(frozen=True)
class DecisionTable:
    """First-match decision table.

    ``row_column``, when given, receives the 1-based number of the chosen row
    (null when no row matches).
    """

    name: str
    rows: Sequence[TableRow]
    row_column: str | None = None

    def catalog(self) -> list[tuple[str, str]]:
        return [(f"{self.name} {k}", f"{self.name}_{k - 1}") for k in range(1, len(self.rows) + 1)]

    def output_columns(self) -> list[str]:
        names: list[str] = []
        for row in self.rows:
            for key in row.outputs:
                if key not in names:
                    names.append(key)
        return names

    def row_number(self) -> Column:
        """First matching row as a 1-based int column, null when none.

        Tables whose conditions are all bands and literals are compiled to one
        SQL ``CASE`` parsed in a single call; others are built column by column.
        """
        texts = [_row_sql(row) for row in self.rows]
        if self.rows and all(t is not None for t in texts):
            branches = " ".join(f"WHEN {t} THEN {k}" for k, t in enumerate(texts, start=1))
            return F.expr(f"CAST(CASE {branches} END AS INT)")
        expr = None
        for k, row in enumerate(self.rows, start=1):
            cond = _row_condition(row)
            expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        return expr.cast("int") if expr is not None else F.lit(None).cast("int")


def _sql_literal(value: Any) -> str | None:
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return None
        return repr(float(value)) + "D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return None


def _row_sql(row: TableRow) -> str | None:
    """SQL text of a row's conditions, or None when one is not a band or literal."""
    parts = []
    for name, test in row.when.items():
        col = "`" + name.replace("`", "``") + "`"
        if isinstance(test, Band):
            for bound, op in ((test.lo, ">="), (test.hi, "<")):
                if bound is not None:
                    lit = _sql_literal(bound)
                    if lit is None:
                        return None
                    parts.append(f"{col} {op} {lit}")
            if test.lo is None and test.hi is None:
                parts.append(f"{col} IS NOT NULL")
        elif isinstance(test, Column):
            return None
        else:
            lit = _sql_literal(test)
            if lit is None:
                return None
            parts.append(f"{col} = {lit}")
    return "coalesce(" + (" AND ".join(f"({p})" for p in parts) if parts else "TRUE") + ", FALSE)"


def _row_condition(row: TableRow) -> Column:
    parts = []
    for name, test in row.when.items():
        column = F.col(name)
        if isinstance(test, Band):
            parts.append(test.test(column))
        elif isinstance(test, Column):
            parts.append(test)
        else:
            parts.append(column == F.lit(test))
    out = F.lit(True)
    for p in parts:
        out = out & p
    return F.coalesce(out, F.lit(False))


@dataclass(frozen=True)
class Task:
    """Named group of steps behind a guard evaluated on entering the task."""

    name: str
    steps: Sequence[Rule | DecisionTable]
    guard: ColumnLike = None

    def catalog(self) -> list[tuple[str, str, str]]:
        out = []
        for step in self.steps:
            for business, technical in step.catalog():
                out.append((business, technical, self.name))
        return out


@dataclass
class _Trace:
    """Hidden bookkeeping columns added while a flow is applied."""

    fired: list[tuple[str, Column]] = field(default_factory=list)  # (task, rule-name column)
    messages: list[str] = field(default_factory=list)
    tasks: list[tuple[str, str]] = field(default_factory=list)
    hidden: list[str] = field(default_factory=list)

    def new(self, kind: str) -> str:
        name = f"{_HIDDEN}{kind}{next(_counter)}"
        self.hidden.append(name)
        return name


def _apply_rule(df: DataFrame, rule: Rule, guard: Column | None, trace: _Trace, task: str) -> DataFrame:
    """One projection per rule: the condition is kept as a hidden column for
    the trace and inlined into the rule's own assignments."""
    cond_name = trace.new("c")
    cond = F.coalesce(as_column(rule.condition), F.lit(False)) if rule.condition is not None else F.lit(True)
    hit = cond if guard is None else guard & cond
    miss = ~cond if guard is None else guard & ~cond

    updates: dict[str, Column] = {cond_name: cond}
    targets = list(dict.fromkeys(list(rule.then) + list(rule.otherwise)))
    for target in targets:
        current = F.col(target) if target in df.columns else F.lit(None)
        expr = None
        if target in rule.then:
            expr = F.when(hit, as_column(rule.then[target]))
        if target in rule.otherwise:
            value = as_column(rule.otherwise[target])
            expr = F.when(miss, value) if expr is None else expr.when(miss, value)
        updates[target] = expr.otherwise(current)

    if rule.message is not None or rule.else_message is not None:
        msg_name = trace.new("m")
        expr = None
        if rule.message is not None:
            expr = F.when(hit, as_column(rule.message))
        if rule.else_message is not None:
            value = as_column(rule.else_message)
            expr = F.when(miss, value) if expr is None else expr.when(miss, value)
        updates[msg_name] = expr.cast("string")
        trace.messages.append(msg_name)

    kept = F.col(cond_name)
    ran = F.lit(True) if guard is None else guard
    fired = ran if rule.has_else else (ran & kept)
    trace.fired.append((task, F.when(fired, F.lit(rule.name))))
    return df.withColumns(updates)


def _chosen_value(chosen: str, values: list[ColumnLike]) -> Column:
    """The value of the row whose number is in column ``chosen``. Computed values of other rows are never evaluated.

    Literals and SQL are parsed in a single call, others are built column by column.
    """
    texts = [value if isinstance(value, str) else _sql_literal(value) for value in values]
    if None not in texts:
        if any(isinstance(value, str) for value in values):
            return F.expr(f"CASE {chosen} {' '.join(f'WHEN {k} THEN {text}' for k, text in enumerate(texts, 1))} END")
        return F.expr(f"try_element_at(array({', '.join(texts)}), {chosen})")
    cases = F
    for number, value in enumerate(values, 1):
        cases = cases.when(F.col(chosen) == number, as_column(value))
    return cases


def _apply_table(df: DataFrame, table: DecisionTable, guard: Column | None, trace: _Trace,
                 task: str) -> DataFrame:
    """One projection per table: the chosen row number is computed once as a
    hidden column by a nested projection-free expression and reused."""
    idx_name = trace.new("t")
    idx = table.row_number()
    if guard is not None:
        idx = F.when(guard, idx)
    df = df.withColumn(idx_name, idx)
    chosen = F.col(idx_name)
    updates: dict[str, Column] = {}
    for target in table.output_columns():
        current = F.col(target) if target in df.columns else F.lit(None)
        values = [row.outputs.get(target, current) for row in table.rows]
        updates[target] = F.when(chosen.isNull(), current).otherwise(_chosen_value(idx_name, values))
    if any(row.message is not None for row in table.rows):
        msg_name = trace.new("m")
        values = ["NULL" if row.message is None else row.message for row in table.rows]
        updates[msg_name] = _chosen_value(idx_name, values).cast("string")
        trace.messages.append(msg_name)
    if table.row_column:
        updates[table.row_column] = chosen
    trace.fired.append((task, F.when(chosen.isNotNull(), F.concat(F.lit(table.name + " "), chosen.cast("string")))))
    return df.withColumns(updates) if updates else df


def _apply_steps(df: DataFrame, steps: Sequence[Rule | DecisionTable], guard: Column | None,
                 trace: _Trace, task: str) -> DataFrame:
    for step in steps:
        if isinstance(step, DecisionTable):
            df = _apply_table(df, step, guard, trace, task)
        else:
            df = _apply_rule(df, step, guard, trace, task)
    return df


def _string_array(columns: list[Column]) -> Column:
    if not columns:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*columns))


def _finish(df: DataFrame, trace: _Trace, messages_col: str | None, fired_col: str | None,
            tasks_col: str | None, sort_within_task: bool) -> DataFrame:
    updates: dict[str, Column] = {}
    if messages_col:
        new = _string_array([F.col(m) for m in trace.messages])
        if messages_col in df.columns:
            new = F.concat(F.coalesce(F.col(messages_col), F.array().cast("array<string>")), new)
        updates[messages_col] = new
    if fired_col:
        groups: list[Column] = []
        for task in dict.fromkeys(t for t, _ in trace.fired):
            part = _string_array([c for t, c in trace.fired if t == task])
            groups.append(F.array_sort(part) if sort_within_task else part)
        new = F.concat(*groups) if groups else F.array().cast("array<string>")
        if fired_col in df.columns:
            new = F.concat(F.coalesce(F.col(fired_col), F.array().cast("array<string>")), new)
        updates[fired_col] = new
    if tasks_col:
        updates[tasks_col] = _string_array([F.when(F.col(c), F.lit(name)) for name, c in trace.tasks])
    out = df.withColumns(updates) if updates else df
    return out.drop(*trace.hidden)


def apply_rules(df: DataFrame, rules: Sequence[Rule | DecisionTable], messages_col: str | None = "messages",
                fired_col: str | None = "fired_rules", sort_fired: bool = False) -> DataFrame:
    """Apply ordered rules (and tables) to every row.

    Appends the messages of the rules that acted to ``messages_col`` and the
    names of the rules that fired to ``fired_col`` (both ``array<string>``;
    existing arrays are extended).  Pass ``None`` to skip either column.
    """
    trace = _Trace()
    df = _apply_steps(df, rules, None, trace, "")
    return _finish(df, trace, messages_col, fired_col, None, sort_fired)


def apply_decision_table(df: DataFrame, table: DecisionTable, fired_col: str | None = None) -> DataFrame:
    """Assign the outputs of the first matching table row; no match leaves the row unchanged."""
    trace = _Trace()
    df = _apply_steps(df, [table], None, trace, "")
    return _finish(df, trace, None, fired_col, None, False)


def apply_flow(df: DataFrame, tasks: Sequence[Task], messages_col: str | None = "messages",
               fired_col: str | None = "fired_rules", tasks_col: str | None = "tasks",
               sort_within_task: bool = False) -> DataFrame:
    """Run tasks in sequence, each behind its guard.

    ``tasks_col`` lists the tasks each row entered, in order.  Fired rules are
    grouped by task in flow order; ``sort_within_task`` sorts each group by
    name instead of keeping execution order.
    """
    trace = _Trace()
    for task in tasks:
        guard_name = trace.new("g")
        guard = F.coalesce(as_column(task.guard), F.lit(False)) if task.guard is not None else F.lit(True)
        df = df.withColumn(guard_name, guard)
        trace.tasks.append((task.name, guard_name))
        df = _apply_steps(df, task.steps, F.col(guard_name), trace, task.name)
    return _finish(df, trace, messages_col, fired_col, tasks_col, sort_within_task)


def flow_catalog(tasks: Sequence[Task]) -> list[tuple[str, str, str]]:
    """(business name, technical name, task) of every rule of a flow, in order."""
    out = []
    for task in tasks:
        out.extend(task.catalog())
    return out
