"""Data-dependent surrogate keys and global numbering.

Ids are gap-free ranks over the distinct key tuples in binary string order,
NULLs last.  Only the distinct tuples are ranked, always by a distributed sort
(:func:`global_row_number`), and written to the shared folder, so that the
feed is read once for them.  The join back to the rows carries no hint: Spark
knows the dictionary's size in bytes and broadcasts it only where that is small.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.sources.tables import stored

_PART_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_row_number(df: DataFrame, order: list, out: str = "row_number") -> DataFrame:
    """Number rows 1..n in a total order without a single-partition window.

    The rows are range-partitioned and sorted by ``order`` (which must make
    the order total), written once so that every later use sees the same
    partitioning, and numbered by adding each partition's offset (one number
    per partition) to the position within the partition.
    """
    sorted_rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    sizes = {r["_part"]: r["count"] for r in sorted_rows.groupBy(part.alias("_part")).count().collect()}
    before = np.cumsum([0, *[sizes.get(i, 0) for i in range(max(sizes, default=0))]])
    offset = F.element_at(F.lit(before), (part + 1).cast("int"))
    return sorted_rows.select(*df.columns, (offset + local + 1).alias(out))


def add_rank_key(df: DataFrame, source: DataFrame, cols: list[str], id_name: str) -> DataFrame:
    """Add ``id_name``: the rank from 1 of ``cols`` among their distinct tuples
    in ``source``, which holds every tuple of ``df``."""
    order = [F.col(c).asc_nulls_last() for c in cols]
    ranked = global_row_number(source.select(*cols).distinct(), order, id_name).select(
        *[F.col(c).alias(f"_key{i}") for i, c in enumerate(cols)], F.col(id_name).cast("int").alias(id_name))
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(ranked[f"_key{i}"]) for i, c in enumerate(cols)])
    return df.join(ranked, same).select(*[df[c] for c in df.columns], ranked[id_name])
