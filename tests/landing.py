"""Helpers that split a polls table into landing files in poll_id order."""

from __future__ import annotations

import time
from pathlib import Path

import duckdb


def split_polls(folder: str, target: Path, parts: int, repeat_last_of_each: bool = False) -> list[Path]:
    """Write ``parts`` Parquet files of polls, each a poll_id range, oldest first.

    With ``repeat_last_of_each`` every file after the first also carries a
    copy of the previous file's last rows, as a redelivery would.
    """
    target.mkdir(parents=True, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = f"read_parquet('{folder}/polls.parquet')"
    cuts = con.execute(f"SELECT quantile_disc(poll_id, [{', '.join(str(i / parts) for i in range(1, parts))}]) FROM {src}").fetchone()[0]
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = " AND ".join(c for c in [f"poll_id > {lo}" if lo is not None else "", f"poll_id <= {hi}" if hi is not None else ""] if c) or "TRUE"
        sql = f"SELECT * FROM {src} WHERE {cond}"
        if repeat_last_of_each and lo is not None:
            sql += f" UNION ALL (SELECT * FROM {src} WHERE poll_id <= {lo} ORDER BY poll_id DESC LIMIT 5)"
        path = target / f"polls-{i:03d}.parquet"
        con.execute(f"COPY ({sql} ORDER BY poll_id) TO '{path}' (FORMAT parquet)")
        files.append(path)
        time.sleep(1.1)
    return files
