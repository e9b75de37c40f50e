"""Join helpers whose plan stays sound when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage

# Most keys a side may hold to be broadcast: a hashed relation of this many
# 64-bit keys stays well under executor memory.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else None.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side is large; callers take a shuffle-based plan when it returns None.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


def written_side(df: DataFrame, made: list[str], max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``df`` written to the shared folder, to be broadcast if it turned out to have at most ``max_rows`` rows.

    For sides that are costly to compute and usually small: they are computed
    once, and the rows of the other side stay where they are.
    """
    watch = Observation()
    saved = cut_lineage(df.observe(watch, F.count(F.lit(1)).alias("rows")), made)
    return F.broadcast(saved) if watch.get["rows"] <= max_rows else saved


MARKS = 1 << 24  # bits of the map; 2 MB however many keys there are


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``marked``: false only for rows whose ``key`` is not among ``keys``, true for all others and, by chance, a few of those.

    Keys are marked by their hash in a bit map of fixed size that every task
    gets.  Rows without a mark need no join, so they are not shuffled.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(MARKS))
    word, bit = F.shiftright(spot, 6).alias("_word"), (spot % 64).cast("int").alias("_bit")
    marks = keys.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    return (
        rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
        .withColumn("marked", F.coalesce(F.getbit("_marks", F.col("_bit")) == 1, F.lit(False))).drop("_word", "_bit", "_marks")
    )
