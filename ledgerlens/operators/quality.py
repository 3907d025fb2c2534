"""Declarative data tests: rules, violations, reports and quarantine.

A rule names a model, a check and its columns.  Checks follow the usual
data-test semantics:

* ``not_null``: rows where the column is null fail;
* ``unique``: non-null values occurring more than once fail, one failure per value;
* ``accepted_values``: non-null values outside the list fail, one per value
  (case-sensitive, no trimming);
* ``expression_is_true``: rows where ``<column> <expression>`` is false fail,
  null passes;
* ``unique_combination_of_columns``: column tuples occurring more than once
  fail, one per tuple, nulls equal to each other.

The report fuses all row-level checks of a model into one aggregate, so each
model is scanned once for them; each uniqueness check adds one grouped count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import decimal_text
from ledgerlens.schemas import ACCEPTED_STATUSES, PORTFOLIO_SIZES

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION_IS_TRUE = "expression_is_true"
UNIQUE_COMBINATION = "unique_combination_of_columns"
CHECKS = (NOT_NULL, UNIQUE, ACCEPTED_VALUES, EXPRESSION_IS_TRUE, UNIQUE_COMBINATION)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model_name: str
    check_name: str
    columns: tuple[str, ...]
    accepted_values: tuple[str, ...] | None = None
    expression: str | None = None

    def __post_init__(self):
        if self.check_name not in CHECKS:
            raise ValueError(f"unknown check {self.check_name!r}")

    @property
    def column(self) -> str:
        return self.columns[0]

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)

    def predicate(self) -> Column:
        """For expression rules: ``<column> <expression>`` as a Spark expression."""
        return F.expr(f"`{self.column}` {self.expression}")


def rules_from_frame(rules: DataFrame) -> list[Rule]:
    """Rules from a configuration table (one row per rule).

    The configuration is small and fixed in size, so it is read to the driver
    to build the plan; the data it checks never is.
    """
    out = []
    for r in rules.orderBy("rule_id").collect():
        out.append(
            Rule(
                rule_id=int(r["rule_id"]),
                model_name=r["model_name"],
                check_name=r["check_name"],
                columns=tuple(r["column_names"]),
                accepted_values=tuple(r["accepted_values"]) if r["accepted_values"] is not None else None,
                expression=r["expression"],
            )
        )
    return out


# The data tests of the four models, as the model documentation declares them.
def default_rules() -> list[Rule]:
    statuses = ACCEPTED_STATUSES
    sizes = PORTFOLIO_SIZES
    specs = [
        ("stg__organizations", UNIQUE, ("organization_id",)),
        ("stg__organizations", NOT_NULL, ("organization_id",)),
        ("stg__organizations", NOT_NULL, ("legal_entity_country_code",)),
        ("stg__organizations", NOT_NULL, ("count_total_contracts_active",)),
        ("stg__organizations", NOT_NULL, ("created_at_utc",)),
        ("stg__organizations", EXPRESSION_IS_TRUE, ("count_total_contracts_active",), None, ">= 0"),
        ("stg__invoices", UNIQUE, ("invoice_id",)),
        ("stg__invoices", NOT_NULL, ("invoice_id",)),
        ("stg__invoices", NOT_NULL, ("transaction_id",)),
        ("stg__invoices", NOT_NULL, ("organization_id",)),
        ("stg__invoices", NOT_NULL, ("invoice_type",)),
        ("stg__invoices", NOT_NULL, ("invoice_status",)),
        ("stg__invoices", NOT_NULL, ("invoice_currency",)),
        ("stg__invoices", NOT_NULL, ("invoice_amount",)),
        ("stg__invoices", NOT_NULL, ("invoice_fx_rate",)),
        ("stg__invoices", NOT_NULL, ("created_at_utc",)),
        ("stg__invoices", ACCEPTED_VALUES, ("invoice_status",), statuses),
        ("stg__invoices", EXPRESSION_IS_TRUE, ("invoice_amount",), None, ">= 0"),
        ("stg__invoices", EXPRESSION_IS_TRUE, ("invoice_fx_rate",), None, "> 0"),
        ("dim__organizations", UNIQUE, ("organization_id",)),
        ("dim__organizations", NOT_NULL, ("organization_id",)),
        ("dim__organizations", NOT_NULL, ("legal_entity_country_code",)),
        ("dim__organizations", NOT_NULL, ("count_total_contracts_active",)),
        ("dim__organizations", NOT_NULL, ("created_at_utc",)),
        ("dim__organizations", NOT_NULL, ("contract_portfolio_size",)),
        ("dim__organizations", EXPRESSION_IS_TRUE, ("count_total_contracts_active",), None, ">= 0"),
        ("dim__organizations", ACCEPTED_VALUES, ("contract_portfolio_size",), sizes),
        ("fct__organizations_balance", NOT_NULL, ("organization_id",)),
        ("fct__organizations_balance", NOT_NULL, ("balance_date",)),
        ("fct__organizations_balance", NOT_NULL, ("daily_balance_change_usd",)),
        ("fct__organizations_balance", NOT_NULL, ("daily_invoices_count",)),
        ("fct__organizations_balance", NOT_NULL, ("daily_invoices_paid_count",)),
        ("fct__organizations_balance", NOT_NULL, ("daily_invoices_refunded_count",)),
        ("fct__organizations_balance", UNIQUE_COMBINATION, ("organization_id", "balance_date")),
    ]
    rules = []
    for i, spec in enumerate(specs, start=1):
        model, check, cols, *rest = spec
        values = rest[0] if rest else None
        expression = rest[1] if len(rest) > 1 else None
        rules.append(Rule(i, model, check, cols, values, expression))
    return rules


def _row_level_failures(rule: Rule) -> Column:
    """A per-model aggregate counting a row-level rule's failures."""
    c = F.col(rule.column)
    if rule.check_name == NOT_NULL:
        return F.count_if(c.isNull())
    if rule.check_name == EXPRESSION_IS_TRUE:
        return F.count_if(~rule.predicate())
    if rule.check_name == ACCEPTED_VALUES:
        outside = c.isNotNull() & ~c.isin(list(rule.accepted_values or ()))
        return F.count_distinct(F.when(outside, c))
    raise ValueError(rule.check_name)


def _repeated_keys(df: DataFrame, rule: Rule) -> DataFrame:
    """Keys (value or tuple) of a uniqueness rule that occur more than once, with their rows."""
    cols = list(rule.columns)
    src = df.where(F.col(rule.column).isNotNull()) if rule.check_name == UNIQUE else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def quality_report(models: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: ``rule_id, model_name, check_name, columns, failures, passed``.

    A failing rule never stops the report; a rule on an unknown model or column
    fails at plan time with Spark's analysis error.
    """
    parts = []
    by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.check_name in (UNIQUE, UNIQUE_COMBINATION):
            failures = _repeated_keys(models[rule.model_name], rule).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(rule.rule_id).cast("long").alias("rule_id"), "failures"))
        else:
            by_model.setdefault(rule.model_name, []).append(rule)
    for model, model_rules in by_model.items():
        counts = models[model].agg(
            *[_row_level_failures(r).alias(f"r{r.rule_id}") for r in model_rules]
        )
        pairs = F.array(
            *[
                F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.col(f"r{r.rule_id}").alias("failures"))
                for r in model_rules
            ]
        )
        parts.append(counts.select(F.inline(pairs)))
    failures = reduce(DataFrame.unionByName, parts)
    meta = failures.sparkSession.createDataFrame(
        [(r.rule_id, r.model_name, r.check_name, r.columns_text) for r in rules],
        "rule_id long, model_name string, check_name string, columns string",
    )
    return (
        F.broadcast(meta)
        .join(failures, "rule_id", "left")
        .select(
            "rule_id",
            "model_name",
            "check_name",
            "columns",
            F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
            (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
        )
    )


def _as_text(c: Column, dtype) -> Column:
    from pyspark.sql import types as T

    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return decimal_text(c.cast("decimal(38,18)"), 18)
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c, dtype.scale)
    return c.cast("string")


def _broken(rule: Rule) -> Column:
    """Whether a row breaks a row-level rule; a null outcome passes."""
    c = F.col(rule.column)
    if rule.check_name == NOT_NULL:
        return c.isNull()
    if rule.check_name == EXPRESSION_IS_TRUE:
        return ~rule.predicate()
    return c.isNotNull() & ~c.isin(list(rule.accepted_values or ()))


def _failing_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rule_id, offending`` of every row for every rule it breaks, from one scan of the broken rows."""
    found = []
    for rule in rules:
        text = F.lit(None).cast("string") if rule.check_name == NOT_NULL else _as_text(F.col(rule.column), df.schema[rule.column].dataType)
        entry = F.struct(F.lit(rule.rule_id).cast("long").alias("rule_id"), text.alias("offending"))
        found.append(F.when(_broken(rule), entry))
    rows = df.where(reduce(or_, map(_broken, rules)))
    return rows.select(F.explode(F.array_compact(F.array(*found))).alias("v")).select("v.*")


def violations(models: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per violation: ``rule_id, offending, occurrences``.

    Row-level checks give one row per failing row (``offending`` is the value
    as text, null for ``not_null``); uniqueness and accepted-values checks give
    one row per failing value or tuple with its row count.  Tuples are joined
    by ``|`` with null written as empty.  All row-level checks of a model share
    one scan, and so do its accepted-values checks.
    """
    by_row, by_value, parts = {}, {}, []
    for rule in rules:
        df = models[rule.model_name]
        if rule.check_name in (NOT_NULL, EXPRESSION_IS_TRUE):
            by_row.setdefault(rule.model_name, []).append(rule)
        elif rule.check_name == ACCEPTED_VALUES:
            by_value.setdefault(rule.model_name, []).append(rule)
        else:
            keys = _repeated_keys(df, rule)
            texts = [F.coalesce(_as_text(F.col(k), df.schema[k].dataType), F.lit("")) for k in rule.columns]
            rid = F.lit(rule.rule_id).cast("long").alias("rule_id")
            parts.append(keys.select(rid, F.concat_ws("|", *texts).alias("offending"), F.col("occurrences").cast("long")))
    for model, group in by_row.items():
        parts.append(_failing_rows(models[model], group).withColumn("occurrences", F.lit(1).cast("long")))
    for model, group in by_value.items():
        parts.append(_failing_rows(models[model], group).groupBy("rule_id", "offending").agg(F.count(F.lit(1)).alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


INVOICE_REQUIRED = (
    "invoice_id",
    "transaction_id",
    "organization_id",
    "invoice_type",
    "invoice_status",
    "invoice_currency",
    "invoice_amount",
    "invoice_fx_rate",
    "created_at_utc",
)


def invoice_row_problems() -> Column:
    """Reasons a staged invoice row breaks the row-level invoice tests, sorted."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in INVOICE_REQUIRED]
    reasons += [
        F.when(
            F.col("invoice_status").isNotNull() & ~F.col("invoice_status").isin(list(ACCEPTED_STATUSES)),
            F.lit("bad_status"),
        ),
        F.when(F.col("invoice_amount") < 0, F.lit("negative_amount")),
        F.when(F.col("invoice_fx_rate") <= 0, F.lit("bad_fx_rate")),
    ]
    return F.array_compact(F.array(*reasons))


def quarantine_invoices(staged: DataFrame) -> DataFrame:
    """Every staged invoice with the sorted reasons it is invalid (empty when valid).

    Besides the row-level tests, an ``invoice_id`` held by more than one row
    marks all those rows ``duplicate_id``.  Ids repeated are found with a
    grouped count joined back on the id; both sides are shuffled by id, so a
    repeated id costs no more than its rows.
    """
    dup_ids = (
        staged.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("invoice_id", F.lit(True).alias("is_dup"))
    )
    marked = staged.join(dup_ids, "invoice_id", "left")
    reasons = F.array_sort(
        F.array_union(
            invoice_row_problems(),
            F.array_compact(F.array(F.when(F.col("is_dup"), F.lit("duplicate_id")))),
        )
    )
    return marked.select(*staged.columns, reasons.alias("reasons"))


# -- reference SQL (DuckDB dialect) ------------------------------------------------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _failures_sql(rule: Rule, model_sql: str) -> str:
    m = f"({model_sql}) x"
    c = rule.column
    if rule.check_name == NOT_NULL:
        return f"select count(*) filter (where {c} is null) from {m}"
    if rule.check_name == EXPRESSION_IS_TRUE:
        return f"select count(*) filter (where not ({c} {rule.expression})) from {m}"
    if rule.check_name == ACCEPTED_VALUES:
        return f"select count(distinct {c}) filter (where {c} is not null and {c} not in ({_sql_list(rule.accepted_values)})) from {m}"
    cols = ", ".join(rule.columns)
    where = f"where {c} is not null" if rule.check_name == UNIQUE else ""
    return f"select count(*) from (select {cols} from {m} {where} group by {cols} having count(*) > 1) y"


def quality_report_sql(rules: list[Rule], model_sql: dict[str, str]) -> str:
    """The report of ``rules`` as one SQL statement over model queries."""
    rows = []
    for r in rules:
        rows.append(
            f"select cast({r.rule_id} as bigint) as rule_id, '{r.model_name}' as model_name, '{r.check_name}' as check_name, "
            f"'{r.columns_text}' as columns, cast(({_failures_sql(r, model_sql[r.model_name])}) as bigint) as failures"
        )
    union = "\nunion all\n".join(rows)
    return f"select *, failures = 0 as passed from ({union}) q"


def _text_sql(c: str) -> str:
    return f"cast({c} as varchar)"


def violations_sql(rules: list[Rule], model_sql: dict[str, str]) -> str:
    """One row per violation of ``rules`` as one SQL statement over model queries."""
    parts = []
    for r in rules:
        m = f"({model_sql[r.model_name]}) x"
        c = r.column
        rid = f"cast({r.rule_id} as bigint) as rule_id"
        if r.check_name == NOT_NULL:
            parts.append(f"select {rid}, cast(null as varchar) as offending, cast(1 as bigint) as occurrences from {m} where {c} is null")
        elif r.check_name == EXPRESSION_IS_TRUE:
            parts.append(f"select {rid}, {_text_sql(c)} as offending, cast(1 as bigint) as occurrences from {m} where not ({c} {r.expression})")
        elif r.check_name == ACCEPTED_VALUES:
            parts.append(
                f"select {rid}, {_text_sql(c)} as offending, count(*) as occurrences from {m} "
                f"where {c} is not null and {c} not in ({_sql_list(r.accepted_values)}) group by {c}"
            )
        else:
            cols = ", ".join(r.columns)
            where = f"where {c} is not null" if r.check_name == UNIQUE else ""
            text = " || '|' || ".join(f"coalesce({_text_sql(k)}, '')" for k in r.columns)
            parts.append(f"select {rid}, {text} as offending, count(*) as occurrences from {m} {where} group by {cols} having count(*) > 1")
    return "\nunion all\n".join(parts)


def model_sql() -> dict[str, str]:
    """The four models as SQL over the landing views (DuckDB dialect)."""
    from ledgerlens.operators.balances import DAILY_BALANCES_SQL
    from ledgerlens.operators.dimensions import ORGANIZATION_DIMENSION_SQL
    from ledgerlens.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL

    return {
        "stg__invoices": STAGED_INVOICES_SQL,
        "stg__organizations": STAGED_ORGANIZATIONS_SQL,
        "dim__organizations": ORGANIZATION_DIMENSION_SQL,
        "fct__organizations_balance": DAILY_BALANCES_SQL,
    }


# The 34 declared data tests over the four models.
QUALITY_REPORT_SQL = quality_report_sql(default_rules(), model_sql())

# Every violation of the 34 declared data tests.
DATA_TEST_VIOLATIONS_SQL = violations_sql(default_rules(), model_sql())

# Staged invoices with the sorted reasons they are invalid.
QUARANTINE_INVALID_INVOICES_SQL = f"""
with s as (select * from ({model_sql()["stg__invoices"]}) x),
d as (select invoice_id from s where invoice_id is not null group by 1 having count(*) > 1)
select s.invoice_id, s.created_at_utc,
       list_sort(list_filter([
         {", ".join(f"case when s.{c} is null then 'null_{c}' end" for c in INVOICE_REQUIRED)},
         case when s.invoice_status is not null and s.invoice_status not in ({_sql_list(ACCEPTED_STATUSES)}) then 'bad_status' end,
         case when s.invoice_amount < 0 then 'negative_amount' end,
         case when s.invoice_fx_rate <= 0 then 'bad_fx_rate' end,
         case when d.invoice_id is not null then 'duplicate_id' end], lambda x: x is not null)) as reasons
from s left join d on s.invoice_id = d.invoice_id
"""
