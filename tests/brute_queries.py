"""Brute-force versions of the poll-side queries, built on the plain-Python decoder."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from brute_decode import decode

FUEL_COLS = {"gas": "fuel_gas_perc", "nuclear": "fuel_nuclear_perc", "wind": "fuel_wind_perc", "solar": "fuel_solar_perc"}


def load(folder: str):
    rows = duckdb.sql(f"SELECT poll_id, series_id, fetched_at, intensity_json, generation_json "
                      f"FROM read_parquet('{folder}/polls.parquet')").fetchall()
    polls = {}
    for pid, sid, fa, ij, gj in rows:
        polls[pid] = decode(pid, sid, fa.astimezone(timezone.utc), ij, gj)
    return polls, rows


def stored_hours(folder: str):
    rows = duckdb.sql(f"SELECT series_id, \"timestamp\" FROM read_parquet('{folder}/grid_telemetry.parquet')").fetchall()
    return {(s, t.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)) for s, t in rows}


def first_per_hour(polls):
    groups = defaultdict(list)
    for p in polls.values():
        if p["reject_reason"] is None:
            groups[(p["series_id"], p["hour"])].append(p)
    out = {}
    for key, ps in groups.items():
        w = min(ps, key=lambda p: p["poll_id"])
        out[key] = (w, len(ps))
    return out


def telemetry_row(p):
    return (p["poll_id"], p["series_id"], p["hour"], p["date"], p["overall_intensity"],
            p["gas"], p["nuclear"], p["wind"], p["solar"], p["quality_ok"], tuple(p["quality_errors"]),
            p["is_stale"], p["ts_defaulted"])


def dec3(x):
    return Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def hourly_mix(polls):
    out = []
    for (sid, hour), (w, _) in first_per_hour(polls).items():
        shares = [dec3(w[f]) for f in ("gas", "nuclear", "wind", "solar")]
        out.append((sid, hour, w["overall_intensity"], *[float(s) for s in shares],
                    float(Decimal(100) - sum(shares)), w["quality_ok"]))
    return out


def outcomes(polls, taken):
    fph = first_per_hour(polls)
    winners = {w["poll_id"] for key, (w, _) in fph.items() if key not in taken}
    out = []
    for p in polls.values():
        if p["reject_reason"] is not None:
            out.append((p["poll_id"], p["series_id"], "failure", 0, "Pipeline failed: " + p["reject_reason"], None))
        elif p["poll_id"] in winners:
            out.append((p["poll_id"], p["series_id"], "success", 1, None, tuple(p["quality_errors"])))
        else:
            out.append((p["poll_id"], p["series_id"], "skipped", 0, None, tuple(p["quality_errors"])))
    return out


def hours(td: timedelta) -> float:
    return td / timedelta(hours=1)
