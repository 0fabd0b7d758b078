"""The status and status-time rules as flat column expressions.

Nine rules decide a row, the first that holds winning:

==========================  ========  ==========================================
rule                        anchored  condition
==========================  ========  ==========================================
unanchored_missing          no        journal NULL or the sentinel
unanchored_no_marker        no        no marker text anywhere in the journal
unanchored_stale            no        some marker is stale (16-character read)
unanchored_open             no        otherwise
anchored_null_journal       yes       journal NULL
anchored_sentinel_journal   yes       journal is the sentinel
anchored_closure            yes       the journal holds a delimited closure code
anchored_retained           yes       stored status starts with a closure number
anchored_open               yes       otherwise
==========================  ========  ==========================================

The status follows the rule directly.  The time re-tests the unanchored
staleness with a 10-character read, so the two can split on a malformed
eleventh character.  Journal searches are computed once in a first
projection and the rule chain reads them, which keeps each ``instr`` single
and the generated code flat.

The projections are written as Spark SQL expression text and handed to
``selectExpr``: Catalyst sees the same expressions as the column-function
form, but building them costs a few calls into the JVM instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from journalstate.functions.clock import REPORT_AS_OF, Clock
from journalstate.functions.journal import DATE_TEXT
from journalstate.rules import StatusRules

RULES = (
    "unanchored_missing",
    "unanchored_no_marker",
    "unanchored_stale",
    "unanchored_open",
    "anchored_null_journal",
    "anchored_sentinel_journal",
    "anchored_closure",
    "anchored_retained",
    "anchored_open",
)

_P = "__status_"


def lit(value) -> str:
    """A Spark SQL literal for a Python string or int."""
    if isinstance(value, bool) or value is None:
        raise TypeError(value)
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _in(expr: str, values) -> str:
    return f"{expr} IN ({', '.join(lit(v) for v in values)})"


def _slice(j: str, start: str, width: int) -> str:
    return f"substring({j}, {start}, {width})"


def _text_date(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {lit(DATE_TEXT)} THEN try_to_date(substring({text}, 1, 10), 'yyyy-MM-dd') END"


def _code_position(j: str, token: str) -> str:
    """Where ``token`` first stands, 0 without it.

    Most journals hold few of the codes, and Spark finds out faster whether a
    text is there than where.
    """
    return f"CASE WHEN contains({j}, {lit(token)}) THEN instr({j}, {lit(token)}) ELSE 0 END"


def _positions(rules: StatusRules) -> list[str]:
    """First projection: every journal search, each computed once."""
    j = col(rules.journal)
    na = lit(rules.sentinel)
    out = [f"{_code_position(j, rules.token(c))} AS {_P}code{i}" for i, c in enumerate(rules.closure_codes)]
    out += [f"instr({j}, {lit(rules.token(m))}) AS {_P}marker{i}" for i, m in enumerate(rules.marker_codes)]
    anchored = " OR ".join(f"coalesce({col(a)}, {na}) <> {na}" for a in rules.anchors) or "false"
    mention = " OR ".join(f"contains({j}, {lit(m)})" for m in rules.marker_codes) or "false"
    out += [
        f"coalesce({j}, {na}) = {na} AS {_P}missing",
        f"({anchored}) AS {_P}anchored",
        f"({mention}) AS {_P}mention",
        f"substring(substring_index({j}, {lit(rules.entry_delimiter)}, -1), 1, {rules.time_width}) AS {_P}last",
    ]
    return out


def _stale(rules: StatusRules, clock: Clock, width: int) -> str:
    j = col(rules.journal)
    tests = []
    for i, _ in enumerate(rules.marker_codes):
        text = _slice(j, f"{_P}marker{i} - {rules.time_offset}", width)
        age = f"datediff(DATE'{clock.as_of.date().isoformat()}', {_text_date(text)})"
        tests.append(f"coalesce({age} > {rules.max_marker_age_days}, false)")
    return "(" + (" OR ".join(tests) or "false") + ")"


def _features(rules: StatusRules, clock: Clock) -> list[str]:
    """Second projection: the winning code and the two ageing tests."""
    options = ", ".join(
        f"CASE WHEN {_P}code{i} > 0 THEN named_struct('code', {lit(c)}, 'priority', {i + 1}, 'pos', {_P}code{i}) END"
        for i, c in enumerate(rules.closure_codes)
    )
    win = f"coalesce({options})" if len(rules.closure_codes) > 1 else options
    return [
        f"{win} AS {_P}win",
        f"{_stale(rules, clock, rules.status_age_width)} AS {_P}stale_status",
        f"{_stale(rules, clock, rules.time_age_width)} AS {_P}stale_time",
    ]


def _rule(rules: StatusRules) -> str:
    j = col(rules.journal)
    prefix = f"substring({col(rules.status)}, 1, {rules.retained_prefix_length})"
    retained = f"coalesce({_in(prefix, rules.retained_prefixes)}, false)"
    u = f"NOT {_P}anchored"
    return (
        "CASE"
        f" WHEN {u} AND {_P}missing THEN {lit(RULES[0])}"
        f" WHEN {u} AND NOT coalesce({_P}mention, false) THEN {lit(RULES[1])}"
        f" WHEN {u} AND {_P}stale_status THEN {lit(RULES[2])}"
        f" WHEN {u} THEN {lit(RULES[3])}"
        f" WHEN {j} IS NULL THEN {lit(RULES[4])}"
        f" WHEN {j} = {lit(rules.sentinel)} THEN {lit(RULES[5])}"
        f" WHEN {_P}win IS NOT NULL THEN {lit(RULES[6])}"
        f" WHEN {retained} THEN {lit(RULES[7])}"
        f" ELSE {lit(RULES[8])} END"
    )


def _status(rules: StatusRules) -> str:
    r = f"{_P}rule"
    return (
        "CASE"
        f" WHEN {_in(r, RULES[0:3])} THEN {lit(rules.inactive_status)}"
        f" WHEN {_in(r, RULES[4:6])} THEN {lit(rules.sentinel)}"
        f" WHEN {r} = {lit(RULES[6])} THEN {_P}win.code"
        f" WHEN {r} = {lit(RULES[7])} THEN {col(rules.status)}"
        f" ELSE {lit(rules.open_status)} END"
    )


def _status_time(rules: StatusRules, clock: Clock) -> str:
    r = f"{_P}rule"
    j = col(rules.journal)
    u = f"NOT {_P}anchored"
    aged = f"({_P}missing OR NOT coalesce({_P}mention, false) OR {_P}stale_time)"
    return (
        "CASE"
        f" WHEN {u} AND {aged} THEN {lit(clock.minute_text)}"
        f" WHEN {u} THEN {_P}last"
        f" WHEN {r} = {lit(RULES[4])} THEN coalesce({col(rules.status_time)}, {lit(rules.sentinel)})"
        f" WHEN {r} = {lit(RULES[5])} THEN {lit(rules.sentinel)}"
        f" WHEN {r} = {lit(RULES[6])} THEN {_slice(j, f'{_P}win.pos - {rules.time_offset}', rules.time_width)}"
        f" ELSE {_P}last END"
    )


def with_status(
    df: DataFrame,
    rules: StatusRules,
    clock: Clock,
    status_out: str | None = None,
    time_out: str | None = None,
    rule_out: str | None = None,
) -> DataFrame:
    """Add (or overwrite) the derived status, status time and deciding rule.

    Both values come from the same input row and the same clock; the time
    never sees the new status.  An output named like an input column replaces
    it in place, so ``status_out='DLS'`` refreshes the stored status.
    """
    outputs = {}
    if status_out:
        outputs[status_out] = _status(rules)
    if time_out:
        outputs[time_out] = _status_time(rules, clock)
    if rule_out:
        outputs[rule_out] = f"{_P}rule"
    staged = (
        df.selectExpr("*", *_positions(rules))
        .selectExpr("*", *_features(rules, clock))
        .selectExpr("*", f"{_rule(rules)} AS {_P}rule")
    )
    cols = [f"{outputs.pop(c)} AS {col(c)}" if c in outputs else col(c) for c in df.columns]
    cols += [f"{expr} AS {col(name)}" for name, expr in outputs.items()]
    return staged.selectExpr(*cols)


# The rules restated relationally in SQL (DuckDB dialect) over the tables
# waybills and status_codes, with the report clock pinned.  Closure codes are
# joined from the code table and ranked by priority rather than searched in
# a fixed order, and every slice spells out its start rule, so the statement
# shares no string offsets with the column expressions above.  It defines the
# relation ``derived``: each waybill with ``rule``, ``new_DLS`` and ``new_DTS``.
STATUS_RULES_SQL = """
WITH clock AS (SELECT TIMESTAMP '{as_of}' AS as_of),
closure AS (SELECT code, priority FROM status_codes WHERE kind = 'closure'),
markers AS (SELECT code FROM status_codes WHERE kind = 'marker'),
base AS (
  SELECT w.*,
    (w.PDJ IS NULL OR w.PDJ = 'NA!@#') AS j_missing,
    ((w.ABM IS NOT NULL AND w.ABM <> 'NA!@#') OR (w.SLT IS NOT NULL AND w.SLT <> 'NA!@#')) AS anchored,
    EXISTS (SELECT 1 FROM markers m WHERE contains(w.PDJ, m.code)) AS mention,
    substring(string_split(w.PDJ, '|')[-1], 1, 16) AS last_time
  FROM waybills w),
held AS (
  SELECT b.PK, arg_min(c.code, c.priority) AS win_code
  FROM base b JOIN closure c ON instr(b.PDJ, '~' || c.code || '~') > 0
  GROUP BY b.PK),
marker_start AS (
  SELECT b.PK, b.PDJ, instr(b.PDJ, '~' || m.code || '~') - 19 AS s, length(b.PDJ) AS n
  FROM base b, markers m WHERE b.PDJ IS NOT NULL),
marker_pos AS (
  SELECT PK, PDJ, CASE WHEN s > 0 THEN s WHEN s = 0 THEN 1 ELSE n + s + 1 END AS p FROM marker_start),
marker_text AS (
  SELECT PK,
    substring(PDJ, greatest(p, 1), greatest(p + 16 - greatest(p, 1), 0)) AS t16,
    substring(PDJ, greatest(p, 1), greatest(p + 10 - greatest(p, 1), 0)) AS t10
  FROM marker_pos),
marker_dates AS (
  SELECT PK,
    CASE WHEN regexp_full_match(t16, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?', 's')
         THEN try_strptime(substring(t16, 1, 10), '%Y-%m-%d')::DATE END AS d16,
    CASE WHEN regexp_full_match(t10, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?', 's')
         THEN try_strptime(substring(t10, 1, 10), '%Y-%m-%d')::DATE END AS d10
  FROM marker_text),
ageing AS (
  SELECT PK,
    bool_or(coalesce(date_diff('day', d16, (SELECT as_of FROM clock)::DATE) > 45, false)) AS stale16,
    bool_or(coalesce(date_diff('day', d10, (SELECT as_of FROM clock)::DATE) > 45, false)) AS stale10
  FROM marker_dates GROUP BY PK),
ruled AS (
  SELECT b.*, h.win_code, coalesce(a.stale16, false) AS stale16, coalesce(a.stale10, false) AS stale10,
    CASE
      WHEN NOT b.anchored AND b.j_missing THEN 'unanchored_missing'
      WHEN NOT b.anchored AND NOT coalesce(b.mention, false) THEN 'unanchored_no_marker'
      WHEN NOT b.anchored AND coalesce(a.stale16, false) THEN 'unanchored_stale'
      WHEN NOT b.anchored THEN 'unanchored_open'
      WHEN b.PDJ IS NULL THEN 'anchored_null_journal'
      WHEN b.PDJ = 'NA!@#' THEN 'anchored_sentinel_journal'
      WHEN h.win_code IS NOT NULL THEN 'anchored_closure'
      WHEN b.DLS IS NOT NULL AND substring(b.DLS, 1, 3) IN (SELECT substring(code, 2) FROM closure)
        THEN 'anchored_retained'
      ELSE 'anchored_open'
    END AS rule
  FROM base b LEFT JOIN held h ON h.PK = b.PK LEFT JOIN ageing a ON a.PK = b.PK),
win_slice AS (
  SELECT r.*, CASE WHEN r.win_code IS NULL THEN NULL
    ELSE instr(r.PDJ, '~' || r.win_code || '~') - 19 END AS ws, length(r.PDJ) AS wn FROM ruled r),
win_pos AS (
  SELECT w.*, CASE WHEN ws > 0 THEN ws WHEN ws = 0 THEN 1 ELSE wn + ws + 1 END AS wp FROM win_slice w),
derived AS (
  SELECT PK, PDJ, ABM, SLT, DLS, DTS, ALK, SRT, SRJ, rule,
    CASE
      WHEN rule IN ('unanchored_missing', 'unanchored_no_marker', 'unanchored_stale') THEN 'I'
      WHEN rule IN ('anchored_null_journal', 'anchored_sentinel_journal') THEN 'NA!@#'
      WHEN rule = 'anchored_closure' THEN win_code
      WHEN rule = 'anchored_retained' THEN DLS
      ELSE 'UD'
    END AS new_DLS,
    CASE
      WHEN NOT anchored AND (j_missing OR NOT coalesce(mention, false) OR stale10)
        THEN strftime((SELECT as_of FROM clock), '%Y-%m-%d %H:%M')
      WHEN NOT anchored THEN last_time
      WHEN PDJ IS NULL THEN coalesce(DTS, 'NA!@#')
      WHEN PDJ = 'NA!@#' THEN 'NA!@#'
      WHEN win_code IS NOT NULL THEN substring(PDJ, greatest(wp, 1), greatest(wp + 16 - greatest(wp, 1), 0))
      ELSE last_time
    END AS new_DTS
  FROM win_pos)
""".format(as_of=REPORT_AS_OF)
