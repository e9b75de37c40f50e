"""Integrity rules as data-quality jobs.

Parquet tables cannot enforce primary keys, uniqueness, references or
checks, so loaders evaluate the rules themselves: every row gets the list of
rules it breaks, passing rows go to the clean table and failing rows to
quarantine with their rule.

Each rule is one column expression over the row.  For keys and references,
the offending keys are found first, from the key columns alone and with partial
aggregates, so a key that holds a large share of rows is no burden.  They are
usually few: given a ``made`` list, the flag functions write them to the shared
folder and broadcast them if their count allows, so the rows themselves are not
shuffled.  Without the list, they are joined as Spark sees fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import written_side

RULES_COL = "_rules"


def _flagged(df: DataFrame, keys: list[str], bad: DataFrame, flag: str, made: list[str] | None) -> DataFrame:
    """Add boolean ``flag``: the row's keys are among ``bad``, which lists each once."""
    bad = bad.select(*keys, F.lit(True).alias(flag))
    if made is not None:
        bad = written_side(bad, made)
    return df.join(bad, keys, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def repeated_key_flag(
    df: DataFrame, key: str | Sequence[str], flag: str, made: list[str] | None = None
) -> DataFrame:
    """Add boolean ``flag``: the key is null or occurs more than once."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return _flagged(df, keys, _repeated(df, keys), flag, made).withColumn(flag, F.col(flag) | any_null)


def unknown_reference_flag(
    df: DataFrame, ref: str, parent: DataFrame, parent_key: str, flag: str, made: list[str] | None = None
) -> DataFrame:
    """Add boolean ``flag``: ``ref`` is non-null and names no ``parent`` row."""
    named = df.where(F.col(ref).isNotNull()).select(ref).distinct()
    unknown = named.join(parent.select(F.col(parent_key).alias(ref)), ref, "left_anti")
    return _flagged(df, [ref], unknown, flag, made)


def clashing_value_flag(df: DataFrame, value: Column, flag: str, made: list[str] | None = None) -> DataFrame:
    """Add boolean ``flag``: the non-null ``value`` is shared with another row."""
    keyed = df.withColumn("_v", value)
    return _flagged(keyed, ["_v"], _repeated(keyed.where(F.col("_v").isNotNull()), ["_v"]), flag, made).drop("_v")


def with_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``_rules``: the names of the rules whose condition is true."""
    named = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(RULES_COL, F.array_compact(F.array(*named)))


def clean_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    return flagged.where(F.size(RULES_COL) == 0).select(*columns)


def quarantined_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Failing rows, one per broken rule, with a ``rule`` column."""
    return flagged.where(F.size(RULES_COL) > 0).select(
        *columns, F.explode(RULES_COL).alias("rule")
    )


def failures(quarantine: DataFrame, table_name: str, key: str) -> DataFrame:
    """Distinct (table_name, row_id, rule) of a quarantine table."""
    return quarantine.select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), "rule"
    ).distinct()


def check_primary_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key is null or repeated."""
    return repeated_key_flag(df, key, "_bad").where("_bad").drop("_bad")


def check_unique(df: DataFrame, value: Column) -> DataFrame:
    """Rows whose non-null value is shared with another row (nulls allowed)."""
    return clashing_value_flag(df, value, "_bad").where("_bad").drop("_bad")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows missing any of the required columns."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_foreign_key(df: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-null reference names no parent row."""
    return unknown_reference_flag(df, ref, parent, parent_key, "_bad").where("_bad").drop("_bad")


def check_predicates(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows failing any range, allowed-value or length rule, with the names of
    the rules they fail (``rule``); a rule whose test is unknown passes.  All
    rules are evaluated in one scan."""
    failing = {name: ~cond for name, cond in rules.items()}
    return quarantined_rows(with_rules(df, failing), df.columns)
