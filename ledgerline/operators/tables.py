"""Generic table changes on immutable DataFrames.

Tables on shared storage are never changed in place: an insert, update or
delete returns the new table, which a job writes to a new location
(``sources.storage.write_once``).  Every function is a plain projection,
filter or union, so Spark keeps it inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.clock import instant
from ledgerline.sources.storage import write_once


def insert_rows(table: DataFrame, rows: DataFrame, by_name: bool = True) -> DataFrame:
    """``table`` with ``rows`` appended, matched by column name or by position.

    Rows are cast to the table's column types; columns the rows omit are
    null (use ``apply_defaults`` first to fill them).
    """
    if by_name:
        missing = [f for f in table.schema.fields if f.name not in rows.columns]
        rows = rows.select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    else:
        rows = rows.select(
            *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(rows.columns, table.schema.fields)]
        )
    return table.unionByName(rows)


def update_where(table: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns where ``cond`` is true; an unknown condition changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    changes = {
        name: F.when(hit, value if isinstance(value, Column) else F.lit(value))
        .otherwise(F.col(name))
        .cast(table.schema[name].dataType)
        for name, value in assignments.items()
    }
    return table.withColumns(changes)


def delete_where(table: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is not true; a row whose test is unknown is kept."""
    return table.where(~F.coalesce(cond, F.lit(False)))


def update_from(table: DataFrame, key: str, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join-update: take ``columns`` from ``changes`` (one row per key) where the key matches.

    ``changes`` carries the key and the new values; rows of ``table`` without a
    change keep their values.  One left join on the key, no shuffle of the
    table beyond it.
    """
    renamed = changes.select(
        F.col(key), F.lit(True).alias("_changed"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[
            F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in table.columns
        ]
    )


def apply_defaults(
    rows: DataFrame,
    schema: T.StructType,
    defaults: Mapping[str, object] | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Give rows every column of ``schema``, filling omitted ones with defaults.

    A column the rows do not carry takes its default: a literal from
    ``defaults``, or for date and timestamp columns named there with the value
    ``"now"``, the run's clock (``as_of``).  A column the rows carry keeps its
    values, so an explicit null stays null.
    """
    defaults = dict(defaults or {})
    out = []
    for f in schema.fields:
        if f.name in rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        value = defaults.get(f.name)
        if value == "now":
            clock = as_of or dt.datetime.now()
            out.append(instant(clock).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(value).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def lookup_by_key(table: DataFrame, key: str, values: Sequence[object], columns: Sequence[str]) -> DataFrame:
    """Selected columns of the rows whose key is one of ``values`` (pushed to the scan)."""
    return table.where(F.col(key).isin(list(values))).select(*columns)


def clustered(table: DataFrame, keys: Sequence[Column | str], num_partitions: int | None = None) -> DataFrame:
    """Rows laid out by ``keys``, ready to be written as a sorted copy.

    Range partitioning gives each file a narrow key range and sorting inside
    files tightens Parquet row-group statistics, so filters on the leading
    keys skip most of the data: the role an index plays in a row store.
    """
    n = num_partitions or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return table.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def range_partition(value: Column, bounds: Sequence[tuple[str, object]], overflow: str) -> Column:
    """Name of the first partition whose bound ``value`` is strictly below, else ``overflow``."""
    expr = None
    for name, bound in bounds:
        expr = (F.when if expr is None else expr.when)(value < F.lit(bound), F.lit(name))
    return F.lit(overflow) if expr is None else expr.otherwise(F.lit(overflow))


def write_range_partitioned(
    table: DataFrame,
    value: Column,
    bounds: Sequence[tuple[str, object]],
    overflow: str,
    path: str,
    column: str = "partition_name",
) -> None:
    """Write ``table`` partitioned by the range each row's ``value`` falls in.

    Readers that filter on ``column`` list only the matching folders.
    """
    table.withColumn(column, range_partition(value, bounds, overflow)).write.partitionBy(
        column
    ).mode("errorifexists").parquet(path)


def register_table(
    spark: SparkSession, database: str, name: str, schema: T.StructType, location: str, if_exists: str = "error"
) -> DataFrame:
    """Create the typed table ``database.name`` over the Parquet files at ``location``.

    ``if_exists`` is 'error' (fail if the table exists) or 'keep' (leave an
    existing table as it is).  The database is created when missing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(qualified):
        spark.catalog.createTable(qualified, location, "parquet", schema)
    elif if_exists != "keep":
        raise ValueError(f"table {qualified} already exists")
    return spark.table(qualified)


def load_table(
    spark: SparkSession,
    rows: DataFrame,
    database: str,
    name: str,
    schema: T.StructType,
    location: str,
    if_exists: str = "error",
) -> DataFrame:
    """Write ``rows`` to ``location`` and register them as ``database.name``.

    An existing table fails the load or, with ``if_exists`` = 'keep', is
    returned as it is; nothing is written either way.  Rows are cast to the
    declared types; a value that does not fit fails the load.  The files appear
    at once or not at all, so a load that was stopped can be run again.
    """
    if not (spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"`{database}`.`{name}`")):
        write_once(rows.to(schema), location)
    return register_table(spark, database, name, schema, location, if_exists)
