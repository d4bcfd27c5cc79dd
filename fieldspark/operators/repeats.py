"""Records that nearly repeat an earlier one of the same owner.

Records are dealt into cells by owner, amount and time.  A record is looked up in
its own cell only; as a possible earlier one it is also put into each cell
whose records could lie within the margin and the window of it.  Within a task,
cells are walked in time order, all records of a batch at once: each steps
back to the record before until one matches or the window ends.  Only records
within one window are held, so a busy owner neither fills a task's memory nor
meets all its own pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WINDOWS = 30  # length of a cell in time, in windows
BLOCK_MARGINS = 4  # height of a cell in amount, in margins


def _latest_match(r: dict[str, np.ndarray], window: int, margin_percent: int) -> np.ndarray:
    """For each record that is looked up, the place of the latest earlier match, else -1."""
    n = len(r["at"])
    place = np.arange(n)
    changed = np.ones(n, bool)
    changed[1:] = (r["cell"][1:] != r["cell"][:-1]) | (r["group"][1:] != r["group"][:-1])
    run_start = np.maximum.accumulate(np.where(changed, place, 0))
    found, active = np.full(n, -1), place[r["own"]]
    candidate = run_start[active] - 1  # records of one group never repeat each other: step over them
    while len(active):
        near = candidate >= 0
        active, candidate = active[near], candidate[near]
        near = (r["cell"][candidate] == r["cell"][active]) & (r["at"][active] - r["at"][candidate] <= window)
        active, candidate = active[near], candidate[near]
        a, b = r["amount"][active], r["amount"][candidate]
        match = (np.abs(a - b) * 100 <= margin_percent * np.maximum(a, b)) & (r["group"][active] != r["group"][candidate])
        found[active[match]] = candidate[match]
        active, candidate = active[~match], candidate[~match]
        same = r["group"][candidate] == r["group"][active]
        candidate = np.where(same, run_start[candidate], candidate) - 1
    return found


def near_repeats(df: DataFrame, id_col: str, owner: str, group: str, window: int, margin_percent: int) -> DataFrame:
    """(id, earlier id, seconds between) of every record that repeats an earlier one.

    ``df`` has the named columns, ``at`` in whole seconds and ``amount`` in whole
    units above 0.  A record repeats one of the same owner but another group that is
    at most ``window`` seconds earlier (at equal times: has the smaller id), if their
    amounts differ by at most ``margin_percent`` of the larger.  Of several, the
    latest is returned.
    """
    margin = -math.log(1 - margin_percent / 100) + 1e-9
    height, length = BLOCK_MARGINS * margin, BLOCK_WINDOWS * window
    level, at = F.log(F.col("amount").cast("double")), F.col("at")

    def blocks(low, high, size):
        return F.sequence(F.floor(low / size).cast("bigint"), F.floor(high / size).cast("bigint"))

    cells = df.select(F.col(id_col).cast("long").alias("id"), F.col(owner).cast("long").alias("owner"),
                      F.col(group).cast("long").alias("group"), "at", F.col("amount").cast("double").alias("amount"),
                      F.floor(level / height).cast("bigint").alias("own_level"), F.floor(at / length).cast("bigint").alias("own_time"),
                      F.explode(blocks(level - margin, level + margin, height)).alias("level"), blocks(at, at + window, length).alias("times"))
    cells = cells.withColumn("time", F.explode("times")).select(
        F.xxhash64("owner", "level", "time").alias("cell"), "owner", "level", "time", "id", "group", "at", "amount",
        ((F.col("level") == F.col("own_level")) & (F.col("time") == F.col("own_time"))).alias("own"))
    order = ["cell", "owner", "level", "time", "at", "id"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, number = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            r = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "group", "at", "amount", "own")}
            keys = np.stack([batch.column(c).to_numpy() for c in ("owner", "level", "time")])
            changed = np.any(keys[:, 1:] != keys[:, :-1], axis=0)
            goes_on = last is not None and (keys[:, 0] == last).all()
            number += not goes_on
            r["cell"] = number + np.concatenate([[0], np.cumsum(changed)])
            number, last = r["cell"][-1], keys[:, -1]
            if held is not None:
                r = {c: np.concatenate([held[c], r[c]]) for c in r}
            found = _latest_match(r, window, margin_percent)
            hit = np.flatnonzero(found >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(r["id"][hit]), pa.array(r["id"][found[hit]]), pa.array(r["at"][hit] - r["at"][found[hit]])],
                                             ["id", "earlier_id", "seconds_between"])
            keep = (r["cell"] == number) & (r["at"] >= r["at"][-1] - window)
            held = {c: v[keep] for c, v in r.items()}
            held["own"] = np.zeros(len(held["own"]), bool)  # already answered

    found = cells.repartition("cell").sortWithinPartitions(*order).drop("cell").mapInArrow(
        walk, "id long, earlier_id long, seconds_between long")
    return found.select(F.col("id").alias(id_col), F.col("earlier_id").alias(f"earlier_{id_col}"), "seconds_between")
