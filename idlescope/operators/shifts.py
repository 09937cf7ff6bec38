"""When an action appears, vanishes or changes its share of all events."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTS = "action_name string, changed_on date, share_before double, share_after double"


def _surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """part * ln(part / whole), 0 where part is."""
    return part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, whole, 1))


def best_cuts(own: np.ndarray, all_events: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of daily counts so that periods of steady share cost least in total.

    A period costs -2 times the logarithm of its likelihood at its own share, a cut the penalty. For
    each day the best division up to it is found from those of all earlier days."""
    k, n = (np.concatenate([[0], np.cumsum(x, dtype=float)]) for x in (own, all_events))
    cost, cut = np.full(len(k), -penalty), np.zeros(len(k), int)
    for end in range(1, len(k)):
        inside, events = k[end] - k[:end], n[end] - n[:end]
        total = cost[:end] - 2 * (_surprise(inside, events) + _surprise(events - inside, events)) + penalty
        cut[end] = np.argmin(total)
        cost[end] = total[cut[end]]
    cuts, at = [], len(own)
    while cut[at]:
        at = int(cut[at])
        cuts.append(at)
    return cuts[::-1]


def action_shifts(events: DataFrame, least: float = 20.0, per_event: float = 1e-4) -> DataFrame:
    """One row for each change of an action's share: its first day, and the share before and after.

    events: event_id, action_name and event_date; copies count once. A change must be worth `least`
    and `per_event` for each of all events. One task works on one action's daily counts, which the
    calendar bounds; days without any event are skipped."""
    single = events.groupBy("event_id").agg(F.min(F.struct("action_name", "event_date")).alias("e")).select("e.*")
    counts = single.groupBy("action_name", "event_date").agg(F.count(F.lit(1)).alias("n"))
    daily = counts.groupBy("event_date").agg(F.sum("n").alias("n")).orderBy("event_date").collect()
    days, totals = [row["event_date"] for row in daily], np.array([row["n"] for row in daily], float)
    penalty = least + per_event * float(totals.sum())

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        held = dict(zip(rows["event_date"], rows["n"]))
        own = np.array([held.get(day, 0) for day in days], float)
        cuts = best_cuts(own, totals, penalty)
        edges = [0, *cuts, len(days)]
        shares = [own[a:b].sum() / totals[a:b].sum() for a, b in zip(edges, edges[1:])]
        found = [(rows["action_name"].iloc[0], days[at], shares[i], shares[i + 1]) for i, at in enumerate(cuts)]
        return pd.DataFrame(found, columns=["action_name", "changed_on", "share_before", "share_after"])

    return counts.groupBy("action_name").applyInPandas(shifts, SHIFTS)
