"""Table constraints checked as distributed jobs.

Parquet tables do not enforce primary keys, uniqueness, foreign keys or
lengths, so a :class:`TableSpec` declares them and each ``check_*`` returns
the violations as a DataFrame with one schema:

    table string, rule string, columns string, value string, rows bigint

``assert_no_violations`` runs the checks and raises before readers see the
table.  Every check is an aggregation or an anti join, so it scales with
the table; only a bounded sample of violations reaches the driver.

NULLs and long texts show in a row by itself, so ``count_while_writing``
counts them during the write and no scan of their own is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.operators.materialize import dealt_by_key, lookup_side

VIOLATION_COLUMNS = ["table", "rule", "columns", "value", "rows"]


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """Columns with Spark SQL types plus the constraints to enforce."""

    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, cast to the declared types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])


class IntegrityError(ValueError):
    """Raised when a table violates its declared constraints."""


def _key_text(cols: Sequence[str]):
    return F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _violations(df: DataFrame, table: str, rule: str, cols: Sequence[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                     F.lit(",".join(cols)).alias("columns"),
                     F.col("value").cast("string").alias("value"),
                     F.col("rows").cast("long").alias("rows"))


def check_primary_key(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key part."""
    cols = list(cols)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    nulls = (df.where(any_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("value", _key_text(cols)))
    return (check_unique(df, cols, table, "primary_key_repeated")
            .unionByName(_violations(nulls, table, "primary_key_null", cols)))


def check_unique(df: DataFrame, cols: Sequence[str], table: str = "", rule: str = "unique") -> DataFrame:
    """Repeated values; NULLs never conflict with each other."""
    cols = list(cols)
    repeated = (dealt_by_key(df.select(*cols), cols).dropna(subset=cols).groupBy(*cols)
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1)
                  .withColumn("value", _key_text(cols)))
    return _violations(repeated, table, rule, cols)


def _per_column_counts(df: DataFrame, conditions: dict, table: str, rule: str) -> DataFrame:
    """One aggregation pass counting rows that meet each column's condition."""
    if not conditions:
        return df.sparkSession.createDataFrame([], "table string, rule string, columns string, value string, rows bigint")
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])
    entries = F.array(*[F.struct(F.lit(name).alias("columns"), F.col(name).alias("rows"))
                        for name in conditions])
    return (counts.select(F.explode(entries).alias("e"))
                  .select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                          F.col("e.columns").alias("columns"),
                          F.lit(None).cast("string").alias("value"),
                          F.col("e.rows").cast("long").alias("rows"))
                  .where(F.col("rows") > 0))


def _too_long(column: str, limit: int) -> Column:
    return F.length(F.rtrim(F.col(column))) > F.lit(limit)


def check_not_null(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """Counts of NULLs in required columns ('' is a value, not a NULL)."""
    return _per_column_counts(df, {c: F.col(c).isNull() for c in cols}, table, "not_null")


def check_length(df: DataFrame, limits: dict, table: str = "") -> DataFrame:
    """Counts of values longer than their limit; trailing spaces do not count."""
    conds = {c: _too_long(c, n) for c, n in limits.items()}
    return _per_column_counts(df, conds, table, "max_length")


def check_foreign_key(child: DataFrame, parent: DataFrame, cols: Sequence[str],
                      parent_cols: Sequence[str], table: str = "") -> DataFrame:
    """Non-null child keys with no parent row.

    Only the parents' keys are held in memory; the children pass unsorted.
    """
    cols, parent_cols = list(cols), list(parent_cols)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    renamed = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    orphans = (child.where(present).select(*cols).join(lookup_side(renamed), cols, "left_anti")
                    .groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                    .withColumn("value", _key_text(cols)))
    return _violations(orphans, table, "foreign_key", cols)


def check_keys(df: DataFrame, spec: TableSpec, parents: dict | None = None) -> list[DataFrame]:
    """The constraints of ``spec`` that need several rows or tables: repeated keys and references."""
    parts = [check_unique(df, spec.primary_key, spec.name, "primary_key_repeated")] if spec.primary_key else []
    parts += [check_unique(df, cols, spec.name) for cols in spec.unique]
    return parts + [check_foreign_key(df, parents[fk.parent], fk.columns, fk.parent_columns, spec.name)
                    for fk in spec.foreign_keys if parents and fk.parent in parents]


def check_table(df: DataFrame, spec: TableSpec, parents: dict | None = None) -> DataFrame:
    """All declared constraints of ``spec`` checked on ``df``."""
    required = tuple(dict.fromkeys((*spec.primary_key, *spec.not_null)))
    parts = check_keys(df, spec, parents) + [check_not_null(df, required, spec.name),
                                             check_length(df, spec.max_length, spec.name)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_while_writing(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, Observation]:
    """``df``, and the counts that are known once it is written.

    ``rows`` counts all rows, ``not_null <column>`` and ``max_length
    <column>`` those that break the rule.  Write exactly what is returned:
    in the last stage of a job Spark counts each task once, also if lost
    executors make it run again.
    """
    seen = Observation()
    broken = {f"not_null {c}": F.col(c).isNull() for c in (*spec.primary_key, *spec.not_null)}
    broken |= {f"max_length {c}": _too_long(c, n) for c, n in spec.max_length.items()}
    return df.observe(seen, F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(rule).alias(name) for name, rule in broken.items()]), seen


def assert_rows_valid(table: str, counts: dict) -> None:
    """Raise :class:`IntegrityError` if :func:`count_while_writing` saw a broken rule."""
    broken = [f"{table}: {name} ({n} rows)" for name, n in counts.items() if name != "rows" and n]
    if broken:
        raise IntegrityError("constraint violations:\n" + "\n".join(broken))


def assert_no_violations(violations: DataFrame, sample: int = 20) -> None:
    """Raise :class:`IntegrityError` with a sample if any violation exists."""
    found = violations.limit(sample).collect()
    if found:
        lines = [f"{r['table']}.{r['columns']} {r['rule']}: {r['value']} ({r['rows']} rows)"
                 for r in found]
        raise IntegrityError("constraint violations:\n" + "\n".join(lines))
