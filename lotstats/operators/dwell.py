"""How long a newly arrived vehicle will stay: chances to leave per day on the lot, by what is known on arrival.

The hazard of a day is the chance that a vehicle which is still there leaves on it. It is estimated for
each band of days since the arrival, for every combination of what was noted when the vehicle came. A
vehicle that hasn't left yet counts for the days it has stayed so far, so long stays aren't overlooked
because they are still going on. From the hazards follow the days by which a given share has left.

Rare combinations borrow from the next coarser one, which leaves out the last of the notes: its hazard
counts like a few exits of the combination's own. One ``rollup`` gives the exits and vehicle-days of all
levels. There are as many rows as combinations of the notes' few values, however many stays there are.
"""

from __future__ import annotations

from datetime import date
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstats.functions.codes import category
from lotstats.functions.dates import as_date
from lotstats.operators.joins import broadcast_if_small

#: First days of the bands. A band ends before the next one; the last has no end.
BANDS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024, 2048)
#: What a vehicle's profile consists of, the most telling first.
PROFILE = ("lien_reported", "value_band", "damage_grade", "owner_reached", "keys_present", "category")
#: Exits that the hazard of the coarser profile counts for.
BORROWED_EXITS = 3.0
#: Shares of the vehicles that have left by the days of the prediction.
SHARES = {"lower_days": 0.1, "predicted_days": 0.5, "upper_days": 0.9}

_ENDS = (*(b - 1 for b in BANDS[1:]), 1 << 30)


def arrival_profiles(valid: DataFrame, checks: DataFrame) -> DataFrame:
    """Valid stays (with ``receipt_id``) and their ``PROFILE`` as text, ``unknown`` where nothing was noted.

    ``checks`` are the notes taken on arrival. The value band is the whole part of the value's binary logarithm.
    """
    first_code = F.when(F.col("change_date").isNotNull(), F.col("original_pickup_code")).otherwise(F.col("pickup_code"))
    value = F.col("estimated_value")
    noted = checks.select("receipt_id", "damage_grade", F.floor(F.log2(F.when(value > 0, value))).alias("value_band"), "keys_present", "owner_reached", "lien_reported")
    stays = valid.select("receipt_id", "arrival_date", "release_date", "release_open", category(first_code).alias("category")).join(noted, "receipt_id", "left")
    return stays.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in PROFILE})


def observed(profiles: DataFrame, until: date) -> DataFrame:
    """Stays that began by ``until``, as known then: ``days`` on the lot so far, and whether the vehicle has ``left``."""
    last = F.lit(as_date(until))
    left = ~F.col("release_open") & (F.col("release_date") <= last)
    days = F.datediff(F.when(left, F.col("release_date")).otherwise(last), F.col("arrival_date")) + 1
    return profiles.withColumns({"left": left, "days": days}).filter("days >= 1")


def days_until(hazards: np.ndarray, share: float) -> np.ndarray:
    """Whole days by which ``share`` of the vehicles has left, for each row of hazards per band."""
    lengths = np.array(_ENDS) - np.array(BANDS) + 1
    hazards = -np.log1p(-np.minimum(hazards, 1 - 1e-12))  # so that days add up
    before = np.concatenate([np.zeros((len(hazards), 1)), np.cumsum(hazards * lengths, 1)], 1)
    wanted, rows = -log(1 - share), np.arange(len(hazards))
    band = np.minimum((before[:, 1:] < wanted).sum(1), len(BANDS) - 1)
    return np.maximum(1, np.ceil(np.array(BANDS)[band] - 1 + (wanted - before[rows, band]) / np.maximum(hazards[rows, band], 1e-12))).clip(max=_ENDS[-1]).astype(int)


def fit_dwell(stays: DataFrame) -> DataFrame:
    """``(level, *PROFILE, stays, *SHARES)`` from :func:`observed` stays: a prediction for every profile, and every coarser one.

    ``level`` is how many of the profile's parts count; the others are null. Without stays the table is empty.
    """
    days = F.col("days")
    spent = [F.sum(F.greatest(F.lit(0), F.least(days, F.lit(b)) - a + 1)) for a, b in zip(BANDS, _ENDS)]
    exits = [F.count_if(F.col("left") & days.between(a, b)) for a, b in zip(BANDS, _ENDS)]
    cells = stays.rollup(*PROFILE).agg(F.grouping_id(*PROFILE).alias("gid"), F.count(F.lit(1)).alias("stays"), F.array(*exits).alias("exits"), F.array(*spent).alias("spent"))
    rows = sorted(cells.filter("stays > 0").collect(), key=lambda r: -r.gid)  # the coarsest first
    spark, schema = stays.sparkSession, "level int, " + ", ".join(f"{c} string" for c in PROFILE) + ", stays long, " + ", ".join(f"{c} int" for c in SHARES)
    if not rows:
        return spark.createDataFrame([], schema)
    level = [len(PROFILE) - int(r.gid).bit_length() for r in rows]  # the columns rolled up are the last ones
    known = {}
    for n, row in zip(level, rows):
        own, (left, spent_days) = tuple(row[c] for c in PROFILE[:n]), (np.array(row[c], float) for c in ("exits", "spent"))
        if n:
            coarser = np.maximum(known[own[:-1]], 1e-9)
            known[own] = (left + BORROWED_EXITS) / (spent_days + BORROWED_EXITS / coarser)
        else:
            known[own] = left / np.maximum(spent_days, 1)
    hazards = np.array([known[tuple(r[c] for c in PROFILE[:n])] for n, r in zip(level, rows)])
    found = np.stack([days_until(hazards, share) for share in SHARES.values()], 1).tolist()
    return spark.createDataFrame([(n, *(r[c] for c in PROFILE), r.stays, *f) for n, r, f in zip(level, rows, found)], schema)


def predict_dwell(model: DataFrame, profiles: DataFrame) -> DataFrame:
    """``profiles`` with the days of ``SHARES``, from the finest level at which the model knows the profile."""
    scored = profiles
    for n in range(len(PROFILE) + 1):
        own = model.filter(F.col("level") == n).select(*PROFILE[:n], F.struct(*SHARES).alias(f"_{n}"))
        scored = scored.join(broadcast_if_small(own), list(PROFILE[:n]), "left") if n else scored.join(F.broadcast(own), how="left")
    best = F.coalesce(*[F.col(f"_{n}") for n in reversed(range(len(PROFILE) + 1))])
    return scored.withColumns({c: best[c] for c in SHARES}).drop(*[f"_{n}" for n in range(len(PROFILE) + 1)])
