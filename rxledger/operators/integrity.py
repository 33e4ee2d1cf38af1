"""Set-based integrity checks for the warehouse tables.

The declared constraints of each table (``model.TableSpec``) are evaluated
over whole DataFrames instead of row by row at insert time:

* row rules (not-null, CHECK rules, declared text length, numeric type range)
  are ``count_if`` columns of one aggregation per table, so each table is
  scanned once for all of them;
* unique constraints are a grouped count of the key (partial aggregation
  first, so a hot value costs one row per split);
* foreign keys are left anti joins of the child keys against the parent keys,
  with the child's keys deduplicated by a partial aggregation before the join.

Every check returns ``(table_name, constraint_name, violations)`` rows, zeros
included; ``violation_rows`` lists the offending rows themselves.

A CHECK rule follows SQL: a row breaks it only when the rule is false, so a
null result passes. Range rules read the row's raw text (``_raw_<column>``),
because an overflowing number no longer exists after parsing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import raw_number
from ..model import AUDIT_LOG, LOAD_ORDER, TABLES, TableSpec

MONEY_LIMIT = 100_000_000
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

ROW_KINDS = ("not_null", "check", "type_bound")


def _spec(name: str) -> TableSpec:
    return AUDIT_LOG if name == "audit_log" else TABLES[name]


def row_rules(spec: TableSpec, columns: list[str], kinds=ROW_KINDS) -> list[tuple[str, str, Column]]:
    """(kind, constraint_name, broken) for every row-level rule of a table."""
    rules: list[tuple[str, str, Column]] = []
    if "not_null" in kinds:
        rules += [("not_null", f"{c}_not_null", F.col(c).isNull()) for c in spec.required]
    if "check" in kinds:
        rules += [("check", name, F.coalesce(~pred(), F.lit(False))) for name, pred in spec.checks]
    if "type_bound" in kinds:
        rules += [("type_bound", f"{c}_length", F.coalesce(F.length(c) > n, F.lit(False))) for c, n in spec.lengths.items()]
        for c in spec.money_bounds:
            raw = f"_raw_{c}"
            broken = F.abs(raw_number(raw)) >= MONEY_LIMIT if raw in columns else F.lit(False)
            rules.append(("type_bound", f"{c}_range", F.coalesce(broken, F.lit(False))))
        for c in spec.small_bounds:
            raw = f"_raw_{c}"
            value = raw_number(raw) if raw in columns else F.col(c).cast("double")
            rules.append(("type_bound", f"{c}_range", F.coalesce((value < SMALLINT_MIN) | (value > SMALLINT_MAX), F.lit(False))))
    return rules


def _kinds_for(table: str, kinds) -> tuple:
    """The audit log is checked for its action rule only; other tables for every row rule."""
    return tuple(k for k in kinds if k == "check") if table == "audit_log" else tuple(kinds)


def _row_rule_counts(table: str, df: DataFrame, kinds) -> DataFrame | None:
    rules = row_rules(_spec(table), df.columns, _kinds_for(table, kinds))
    if not rules:
        return None
    counts = df.agg(*[F.count_if(broken).alias(f"r{i}") for i, (_, _, broken) in enumerate(rules)])
    stacked = F.inline(F.array(*[
        F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
            F.col(f"r{i}").alias("violations"), F.lit(kind).alias("kind"),
        )
        for i, (kind, name, _) in enumerate(rules)
    ]))
    return counts.select(stacked)


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _drop_kind(df: DataFrame | None) -> DataFrame | None:
    return None if df is None else df.drop("kind")


def _ordered(tables: Mapping[str, DataFrame]) -> list[str]:
    order = [t for t in LOAD_ORDER if t in tables] + [t for t in tables if t not in LOAD_ORDER]
    return order


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _drop_kind(_union([_row_rule_counts(t, tables[t], ("not_null",)) for t in _ordered(tables)]))


def check_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The declared CHECK rules; include ``audit_log`` in ``tables`` to check audit actions."""
    return _drop_kind(_union([_row_rule_counts(t, tables[t], ("check",)) for t in _ordered(tables)]))


def type_bound_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _drop_kind(_union([_row_rule_counts(t, tables[t], ("type_bound",)) for t in _ordered(tables) if t != "audit_log"]))


def _repeated_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    )


def duplicate_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null values held by more than one row, per unique constraint."""
    parts = []
    for t in _ordered(tables):
        if t == "audit_log":
            continue
        for name, column in _spec(t).unique:
            parts.append(
                _repeated_values(tables[t], column).agg(F.count("*").alias("violations"))
                .select(F.lit(t).alias("table_name"), F.lit(name).alias("constraint_name"), "violations")
            )
    return _union(parts)


def _orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_references(tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key, per foreign key.

    ``parents`` defaults to ``tables``; a load passes the tables already in the
    warehouse instead.
    """
    parents = tables if parents is None else parents
    parts = []
    for t in _ordered(tables):
        if t == "audit_log":
            continue
        for fk in _spec(t).foreign_keys:
            if fk.parent not in parents:
                continue
            # Count orphan rows per key value first, so the anti join sees each child key once.
            per_key = tables[t].where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count("*").alias("_n"))
            parts.append(
                _orphans(per_key, parents[fk.parent], fk.column, fk.parent_column)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit(t).alias("table_name"), F.lit(fk.name).alias("constraint_name"), "violations")
            )
    return _union(parts) if parts else None


def integrity_report(tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """All constraint results with their kind and a pass flag; one aggregation per table counts all its row rules."""
    parts = [_row_rule_counts(t, tables[t], ROW_KINDS) for t in _ordered(tables)]
    for kind, df in (("unique", duplicate_key_violations(tables)), ("foreign_key", orphan_references(tables, parents))):
        parts.append(None if df is None else df.withColumn("kind", F.lit(kind)))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def batch_report(table: str, batch: DataFrame, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The report that the table would get after an upsert of ``batch``, from the batch's own rows and keys.

    Stored rows broke no rule when they were loaded, and an upsert removes no
    parent, so only rows of the batch can break one. For a unique column other
    than the key, the stored rows that hold one of the batch's values are looked up.
    """
    spec = _spec(table)
    holders = []
    for name, column in spec.unique:
        rows = batch.select(column, spec.key) if column != spec.key else batch.select(column)
        if column != spec.key:
            others = stored.select(column, spec.key).join(batch.select(column).distinct(), column, "left_semi")
            rows = rows.unionByName(others.join(batch.select(spec.key), spec.key, "left_anti"))
        holders.append(_repeated_values(rows, column).agg(F.count("*").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations", F.lit("unique").alias("kind")))
    orphans = orphan_references({table: batch}, parents)
    parts = [_row_rule_counts(table, batch, ROW_KINDS), *holders, None if orphans is None else orphans.withColumn("kind", F.lit("foreign_key"))]
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def violation_rows(tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per (offending row, broken constraint) with the row's key text; one scan per table finds all broken row rules."""
    parents = tables if parents is None else parents
    parts = []
    for t in _ordered(tables):
        df = tables[t]
        spec = _spec(t)
        key = F.col(spec.key).cast("string")
        rules = row_rules(spec, df.columns, _kinds_for(t, ROW_KINDS))
        broken = F.array_compact(F.array(*[
            F.when(rule, F.struct(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"))) for kind, name, rule in rules
        ]))
        parts.append(df.select(key.alias("key_value"), F.explode(broken).alias("rule")).select(
            F.lit(t).alias("table_name"), "rule.constraint_name", "rule.kind", "key_value",
        ))
        if t == "audit_log":
            continue
        for name, column in spec.unique:
            repeated = _repeated_values(df, column).select(column)
            parts.append(df.join(repeated, column, "left_semi").select(
                F.lit(t).alias("table_name"), F.lit(name).alias("constraint_name"), F.lit("unique").alias("kind"),
                key.alias("key_value"),
            ))
        for fk in spec.foreign_keys:
            if fk.parent not in parents:
                continue
            parts.append(_orphans(df, parents[fk.parent], fk.column, fk.parent_column).select(
                F.lit(t).alias("table_name"), F.lit(fk.name).alias("constraint_name"), F.lit("foreign_key").alias("kind"),
                key.alias("key_value"),
            ))
    return _union(parts)


def load_gate(report: DataFrame, tables: list[str] | tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Per table: total violations of its constraints and whether the whole batch may load."""
    per_table = (
        report.where(F.col("table_name").isin(*tables))
        .groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    )
    order = F.create_map(*[F.lit(x) for i, t in enumerate(tables) for x in (t, i)])
    return per_table.withColumn("accepted", F.col("violations") == 0).orderBy(order[F.col("table_name")])


def npi_conflicts(prescribers: DataFrame) -> DataFrame:
    """Every prescriber whose NPI others hold too, with the number of its holders, for correction at the source.

    One row per prescriber, so an NPI that many share, such as a placeholder,
    is never gathered in one place.
    """
    repeated = _repeated_values(prescribers, "npi").withColumnRenamed("_n", "prescribers")
    return prescribers.join(repeated, "npi").select("npi", "prescribers", "prescriber_id").orderBy("npi", "prescriber_id")
