"""Order-dependent operators that stay distributed.

Two building blocks recur across the platform's jobs:

* ``assign_dense_ids`` numbers rows 1..n in a total order, the way an
  auto-increment column numbers inserted rows.  A global ``row_number`` would
  pull every row into one partition; instead the rows are range-partitioned
  and sorted on the order, written once with their place in their partition,
  and shifted by the sizes of the partitions before them (one small row per
  partition).  The rows are shuffled only once.
* ``prefix_aggregate`` gives every row the sum or maximum of the values of
  all rows of the same key that sort strictly before it.  A window
  partitioned by the key alone would put a hot key (one busy room) into a
  single task, so the same range-partition-and-carry scheme is used: a
  window per (key, range partition) handles rows inside a partition, and a
  second window over one total per (key, partition) carries what came
  before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage


def _num_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


# monotonically_increasing_id puts the partition above these bits and the row's place below them.
_PLACE_BITS = 33


def assign_dense_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
    made: list[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  ``start`` may be a literal or a scalar
    column such as ``max(existing id) + 1``.  The result reads a table in the
    shared folder, which is listed in ``made`` so that the caller can remove
    it once the result is written.
    """
    n = num_partitions or _num_partitions(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = cut_lineage(
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_at", F.monotonically_increasing_id()),
        made,
    )
    part = F.shiftright("_at", _PLACE_BITS)
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size")).select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (base + F.col("_offset") + place).cast("bigint"))
        .drop("_part", "_offset", "_at")
    )


def prefix_aggregate(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out_col: str,
    how: str = "sum",
    num_partitions: int | None = None,
    made: list[str] | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum or max of ``value`` over earlier rows of ``key``.

    "Earlier" means strictly before in ``order``, which should be a total
    order within a key (rows tied on every order column see each other in an
    unspecified order).  Null values are ignored; a row with nothing before
    it gets null.

    Rows are range-partitioned on (key, order) and materialised once, so the
    sampled cut points are fixed; a key's rows then run through consecutive
    partitions in order.  A window per (key, partition) aggregates inside a
    partition, and a second window over one total per (key, partition)
    carries what earlier partitions hold.  However many rows one key has, no
    group is larger than a range partition.  The materialised table is listed
    in ``made``, for the caller to remove once the result is written.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    n = num_partitions or _num_partitions(df)
    sort_cols = [F.col(key), *[F.col(c) for c in order]]
    rows = cut_lineage(
        df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()), made
    )
    totals = rows.groupBy(key, "_part").agg(agg(value).alias("_part_total"))
    carried = totals.select(
        key,
        "_part",
        agg("_part_total")
        .over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    within = agg(value).over(
        Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_within", within).join(carried, [key, "_part"], "left")
    if how == "sum":
        combined = F.when(
            F.col("_carry").isNull() & F.col("_within").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_carry", F.lit(0)) + F.coalesce("_within", F.lit(0)))
    else:
        combined = F.greatest("_carry", "_within")
    return rows.withColumn(out_col, combined).drop("_part", "_within", "_carry")
