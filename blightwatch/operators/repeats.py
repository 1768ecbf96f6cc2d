"""Do incidents of a kind repeat near each other in space and time?  The Knox test, with shuffled dates.

``shuffled_pairs`` counts the pairs of all runs tile by tile.  A run's shuffle is a function of an incident's number,
so the shuffled dates are worked out where they are compared and never written or sent.  ``dealt_days`` lists them, and
``close_pairs`` counts from such a list with a sliding window of days; this suits small tables, as the list has a row
per incident and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blightwatch.operators.neighborhoods import near_pairs, turned
from blightwatch.operators.numbering import randomly_numbered
from blightwatch.operators.rollups import KEY
from blightwatch.operators.timing import utc_day

_KIND = "CATEGORY"
_UNDATED = -100_000_000  # stands for a missing date: near no other day
_TILE = 16  # a tile's side, in reaches
_SLICE = 8_000  # incidents of a tile that are compared at once with as many others
_BLOCK = 4_096  # pairs of incidents that are compared at once in all runs
_SHORT = 10_000  # incidents of a category whose shuffles are drawn whole


def incidents(crimes: DataFrame) -> DataFrame:
    """The distinct combinations of category, case, building and UTC date."""
    return crimes.select(_KIND, "CASEID", *KEY, utc_day("INCIDENTDATE").cast("int").alias("day")).distinct()


def dealt_days(found: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Incidents per category, run, building and day.

    Run 0 has the true days.  In each later run the days of a category are dealt out again at random among its
    incidents.  ``found`` is a stored table as made by ``incidents``.
    """
    key = ["CASEID", *KEY, "day"]
    days = randomly_numbered(found, [_KIND], key, seed).select(_KIND, "number", F.col("day").alias("dealt"))
    runs = found.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
    drawn = randomly_numbered(runs, [_KIND, "run"], key, seed + 1).join(days, [_KIND, "number"])
    every = found.select(_KIND, F.lit(0).alias("run"), *KEY, "day").unionByName(drawn.select(_KIND, "run", *KEY, F.col("dealt").alias("day")))
    return every.groupBy(_KIND, "run", *KEY, "day").agg(F.count("*").alias("own"))


def neighbours(found: DataFrame, reach: int) -> DataFrame:
    """Pairs of different near buildings with incidents of one category, each once, with the pairs of incidents."""
    placed = turned(found.groupBy(_KIND, *KEY).agg(F.count("*").alias("n")))
    near = near_pairs(placed, placed, reach, same=(_KIND,)).where(F.struct(*KEY) < F.struct(*[f"near_{c}" for c in KEY]))
    return near.select(_KIND, *KEY, *[f"near_{c}" for c in KEY], (F.col("n") * F.col("near_n")).alias("pairs"))


def close_pairs(counts: DataFrame, near: DataFrame, days: int) -> DataFrame:
    """Per category and run, the pairs at most ``days`` apart at one building (same) and at two near ones (near)."""
    beside = counts.join(near, [_KIND, *KEY]).select(_KIND, "run", *[F.col(f"near_{c}").alias(c) for c in KEY], "day", F.col("own").alias("other"))
    both = counts.unionByName(beside, allowMissingColumns=True).groupBy(_KIND, "run", *KEY, "day")
    both = both.agg(F.coalesce(F.sum("own"), F.lit(0)).alias("own"), F.coalesce(F.sum("other"), F.lit(0)).alias("other"))
    around = Window.partitionBy(_KIND, "run", *KEY).orderBy("day").rangeBetween(-days, days)
    weighed = both.select(_KIND, "run", "own", *[(F.col("own") * F.sum(c).over(around)).alias(f"{c}_pairs") for c in ("own", "other")])
    # at one building every incident meets itself once and every pair twice
    same = ((F.sum("own_pairs") - F.sum("own")) / 2).cast("long").alias("same")
    return weighed.groupBy(_KIND, "run").agg(same, F.sum("other_pairs").alias("near"))


def numbered_incidents(found: DataFrame, seed: int) -> DataFrame:
    """The stored ``found`` with a random ``number`` from 0 within the category, and the centre's u and v."""
    rows = randomly_numbered(found, [_KIND], ["CASEID", *KEY, "day"], seed)
    return turned(rows).select(_KIND, "u", "v", F.coalesce("day", F.lit(_UNDATED)).alias("day"), (F.col("number") - 1).alias("number"))


def shuffled_pairs(rows: DataFrame, reach: int, days: int, shuffles: int, seed: int) -> DataFrame:
    """Per category and run, the pairs at most ``days`` apart at one building (same) and at two near ones (near).

    ``pairs`` has all pairs at two near buildings, in run 0.  Run 0 has the true days; each later run deals a category's
    days out again at random among its incidents.  ``rows`` is a stored table as made by ``numbered_incidents``.
    Each incident is compared in its own tile with those of the tile and of a margin around it.  Tiles with many
    incidents are cut into slices, and each slice is compared with each.
    """
    side = _TILE * max(reach, 1)
    cell = lambda value: F.floor(value / side)
    around = lambda c: F.explode(F.sequence(cell(F.col(c) - reach), cell(F.col(c) + reach)))
    tile = [_KIND, "cell_u", "cell_v"]
    placed = rows.withColumn("cell_u", around("u")).withColumn("cell_v", around("v"))
    slices = placed.groupBy(*tile).agg(F.ceil(F.count("*") / _SLICE).alias("slices"))
    own = F.col("number") % F.col("slices")
    every = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    pair = lambda a, b: F.struct(a.alias("asking"), b.alias("asked"))
    meetings = F.array_distinct(F.concat(F.transform(every, lambda k: pair(own, k)), F.transform(every, lambda k: pair(k, own))))
    inside = (cell(F.col("u")) == F.col("cell_u")) & (cell(F.col("v")) == F.col("cell_v"))
    met = placed.join(slices, tile).withColumn("meeting", F.explode(meetings))
    met = met.withColumn("asks", inside & (own == F.col("meeting.asking"))).withColumn("answers", own == F.col("meeting.asked")).where("asks OR answers")
    groups = met.groupBy(*tile, "meeting").agg(F.collect_list(F.struct("u", "v", "day", "number", "asks", "answers")).alias("rows"))

    daily = rows.groupBy(_KIND, "day").agg(F.count("*").alias("n"))
    calendars = daily.groupBy(_KIND).agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("calendar"))
    columns = [F.col(f"rows.{c}").alias(c) for c in ("u", "v", "day", "number", "asks", "answers")]
    work = groups.where(F.exists("rows", lambda r: r["asks"])).join(calendars, _KIND)
    work = work.select(_KIND, *columns, F.col("calendar.day").alias("dates"), F.col("calendar.n").alias("sizes"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch.itertuples(index=False):
                kind, u, v, day, number, asks, answers, dates, sizes = group
                upto = np.cumsum(sizes)
                dealt = np.searchsorted(upto, _shuffled(number, int(upto[-1]), shuffles, (seed % 2**32, crc32(kind.encode()))), "right")
                places = np.column_stack([np.searchsorted(dates, day), dealt])
                same, near, pairs = _close(u, v, np.flatnonzero(asks), np.flatnonzero(answers), places, dates, reach, days)
                yield pd.DataFrame({_KIND: kind, "run": range(shuffles + 1), "same": same, "near": near, "pairs": [pairs] + [0] * shuffles})

    counted = work.mapInPandas(count, f"{_KIND} string, run int, same long, near long, pairs long")
    # at one building every incident meets itself once and every pair twice
    incidents = daily.groupBy(_KIND).agg(F.sum("n").alias("incidents"))
    total = counted.groupBy(_KIND, "run").agg(*[F.sum(c).alias(c) for c in ("same", "near", "pairs")]).join(incidents, _KIND)
    return total.select(_KIND, "run", ((F.col("same") - F.col("incidents")) / 2).cast("long").alias("same"), "near", "pairs")


@lru_cache(maxsize=16)
def _orders(size: int, shuffles: int, seed: tuple[int, ...]) -> np.ndarray:
    """Random orders of 0 to ``size`` - 1: a row per number, a column per shuffle."""
    numbers = np.repeat(np.arange(size, dtype=np.int32)[:, None], shuffles, axis=1)
    return np.random.default_rng(seed).permuted(numbers, axis=0)


@lru_cache(maxsize=16)
def _steps(side: int, shuffles: int, seed: tuple[int, ...]) -> np.ndarray:
    """Random steps below ``side``, for each of eight rounds, each shuffle and each value."""
    return np.random.default_rng(seed).integers(side, size=(8, shuffles * side), dtype=np.int32)


def _shuffled(numbers: np.ndarray, size: int, shuffles: int, seed: tuple[int, ...]) -> np.ndarray:
    """Where each shuffle of 0 to ``size`` - 1 puts the numbers: a row per number, a column per shuffle.

    Short orders are drawn whole.  For longer ones, which no task should hold, a Feistel network works out each place
    alone: a number is a row and a column of a square, and each round moves one by a random step that the other fixes,
    so no two numbers meet.  What leaves the range goes through again until it is back.
    """
    if size <= _SHORT:
        return _orders(size, shuffles, seed)[numbers]
    side = isqrt(size - 1) + 1
    steps = _steps(side, shuffles, seed)

    def moved(value: np.ndarray, run: np.ndarray) -> np.ndarray:
        left, right = np.divmod(value, side)
        for step in steps:
            left += step[run + right]
            left -= side * (left >= side)
            left, right = right, left
        return left * side + right

    runs = np.broadcast_to(np.arange(shuffles) * side, (len(numbers), shuffles))
    value = moved(np.repeat(numbers[:, None], shuffles, axis=1), runs)
    while (out := value >= size).any():
        value[out] = moved(value[out], runs[out])
    return value


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items in turn, which count it belongs to and its number there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _close(u, v, asking, asked, places, dates, reach: int, days: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Per run, the close pairs of ``asking`` with ``asked`` at one building and at near ones; and all pairs at near ones.

    ``places`` has each incident's date in each run, as its place in ``dates``.  At one building each pair of an
    incident that asks with one that is asked counts; two near buildings count once, in the order of u and v.
    """
    order, first, n = [], [], []
    for rows in (asking, asked):
        rows = rows[np.lexsort((v[rows], u[rows]))]
        starts = np.flatnonzero(np.r_[True, (np.diff(u[rows]) != 0) | (np.diff(v[rows]) != 0)][: len(rows)])
        order.append(rows), first.append(starts), n.append(np.diff(np.r_[starts, len(rows)]))
    (au, av), (bu, bv) = [(u[rows[starts]], v[rows[starts]]) for rows, starts in zip(order, first)]
    begin = np.searchsorted(bu, au)
    a, b = _spread(np.searchsorted(bu, au + reach, "right") - begin)
    b += begin[a]
    keep = (np.abs(av[a] - bv[b]) <= reach) & ((bu[b] > au[a]) | (bv[b] >= av[a]))
    a, b = a[keep], b[keep]
    apart = (au[a] != bu[b]) | (av[a] != bv[b])

    # from here on the building with fewer incidents comes first
    places = places[np.concatenate(order)]
    from_a, n_a, from_b, n_b = first[0][a], n[0][a], len(asking) + first[1][b], n[1][b]
    more = n_a > n_b
    few, n_few = np.where(more, from_b, from_a), np.where(more, n_b, n_a)
    many, n_many = np.where(more, from_a, from_b), np.where(more, n_a, n_b)
    large = n_many > max(64, len(dates) // 8)
    runs = places.shape[1]
    counts = np.zeros((2, runs), np.int64)

    shown = dates[places]
    for band in (0, 1):
        chosen = np.flatnonzero(~large & (apart == band))
        ends = np.cumsum(n_few[chosen] * n_many[chosen])
        for some in np.split(chosen, np.flatnonzero(np.diff(ends // _BLOCK)) + 1):
            owner, k = _spread(n_few[some] * n_many[some])
            i, j = np.divmod(k, n_many[some][owner])
            gap = shown[few[some][owner] + i] - shown[many[some][owner] + j]
            counts[band] += (np.abs(gap) <= days).sum(axis=0)

    # a building with many incidents: counted by date once, then looked up for each incident of the others
    lower, upper = np.searchsorted(dates, dates - days), np.searchsorted(dates, dates + days, "right")
    across = np.arange(runs)
    for start in np.unique(many[large]):
        chosen = np.flatnonzero(large & (many == start))
        held = places[start : start + n_many[chosen[0]]] + across * len(dates)
        upto = np.zeros((runs, len(dates) + 1), np.int64)
        np.cumsum(np.bincount(held.ravel(), minlength=runs * len(dates)).reshape(runs, -1), axis=1, out=upto[:, 1:])
        for band in (0, 1):
            some = chosen[apart[chosen] == band]
            owner, k = _spread(n_few[some])
            at = places[few[some][owner] + k]
            counts[band] += (upto[across, upper[at]] - upto[across, lower[at]]).sum(axis=0)
    return counts[0], counts[1], int((n_few * n_many)[apart].sum())


def near_repeats(found: DataFrame, near: DataFrame, close: DataFrame, days: int) -> DataFrame:
    """Per category and band: incidents, repeats, the repeats expected if place and time had no bearing, and p_value.

    p_value is the share of runs, the true one included, with at least as many repeats as the true one.
    """
    pairs = lambda n: n * (n - 1) / 2
    around = Window.partitionBy(_KIND).orderBy("day").rangeBetween(-days, days)
    daily = found.groupBy(_KIND, "day").agg(F.count("*").alias("n"))
    daily = daily.withColumn("met", F.col("n") * F.sum("n").over(around))
    kinds = daily.groupBy(_KIND).agg(F.sum("n").alias("incidents"), ((F.sum("met") - F.sum("n")) / 2).alias("in_time"))
    at_one = found.groupBy(_KIND, *KEY).agg(F.count("*").alias("n")).groupBy(_KIND).agg(F.sum(pairs(F.col("n"))).alias("pairs"))
    at_two = near.groupBy(_KIND).agg(F.sum("pairs").cast("double").alias("pairs"))
    bands = at_one.withColumn("band", F.lit("same")).unionByName(at_two.withColumn("band", F.lit("near")))

    runs = close.select(_KIND, "run", F.inline(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("n")) for b in ("same", "near")])))
    true = F.max(F.when(F.col("run") == 0, F.col("n"))).over(Window.partitionBy(_KIND, "band"))
    tested = runs.withColumn("repeats", true).groupBy(_KIND, "band", "repeats").agg(F.avg((F.col("n") >= F.col("repeats")).cast("double")).alias("p_value"))
    several = lambda value: F.when(F.col("incidents") > 1, value)
    expected = F.coalesce("pairs", F.lit(0.0)) * F.col("in_time") / pairs(F.col("incidents"))
    return tested.join(kinds, _KIND).join(bands, [_KIND, "band"], "left").select(
        _KIND, "band", "incidents", "repeats", several(expected).alias("expected"), several(F.col("p_value")).alias("p_value")
    )
