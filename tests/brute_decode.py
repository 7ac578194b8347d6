"""Plain-Python decoder of one poll, used as an independent check of the Spark jobs.

It follows the documented rules one record at a time, with the standard
library only, so that its mistakes are unlikely to match the Spark
expressions' mistakes.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

_MISSING = object()
_NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_WINDOW = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})$")
FUELS = ("gas", "nuclear", "wind", "solar")


def _strict(text):
    if text is None:
        return _MISSING
    def bad(_):
        raise ValueError("non-finite")
    try:
        return json.loads(text, parse_constant=bad)
    except ValueError:
        return _MISSING


def parsed(text):
    """A document as Python values; only for texts that are strict JSON."""
    return _strict(text)


def _kind(v):
    if v is _MISSING:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _get(obj, key):
    return obj.get(key, _MISSING) if isinstance(obj, dict) else _MISSING


def _empty(v):
    return v is _MISSING or v is None or v == [] or v == {}


def _num_text(s):
    return float(s) if isinstance(s, str) and _NUMERIC.fullmatch(s) else None


def parse_window(s):
    if not isinstance(s, str) or not _WINDOW.match(s):
        return None
    try:
        return datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def decode(poll_id, series_id, fetched_at, intensity_json, generation_json):
    """Everything the jobs derive from one poll, as a dict."""
    out = {"poll_id": poll_id, "series_id": series_id, "fetched_at": fetched_at}
    reason = None
    idoc = _strict(intensity_json)
    rec = it = _MISSING
    if idoc is _MISSING:
        reason = "intensity unreadable"
    else:
        data = _get(idoc, "data")
        if _empty(data):
            reason = "No intensity data returned"
        elif not isinstance(data, list) or not isinstance(data[0], dict):
            reason = "intensity malformed"
        else:
            rec = data[0]
            it = rec.get("intensity", _MISSING)
            if it is not _MISSING and not isinstance(it, dict):
                reason = "intensity malformed"
    out["intensity_decoded"] = reason is None
    if reason is None:
        f = rec.get("from", _MISSING)
        t = rec.get("to", _MISSING)
        out["from_text"] = f if isinstance(f, str) else None
        out["to_text"] = t if isinstance(t, str) else None
        a = _get(it, "actual") if it is not _MISSING else _MISSING
        fc = _get(it, "forecast") if it is not _MISSING else _MISSING
        out["actual_kind"], out["forecast_kind"] = _kind(a), _kind(fc)
        out["actual"] = float(a) if _kind(a) == "number" else None
        out["actual_text"] = a if isinstance(a, str) else None
        out["forecast"] = float(fc) if _kind(fc) == "number" else None
        a_falsy = _kind(a) in ("null", "absent") or (_kind(a) == "number" and a == 0) or a == "" or a is False
        chosen = fc if a_falsy else a
        out["used_forecast"] = a_falsy
        out["chosen_kind"] = _kind(chosen)
        if _kind(chosen) == "number":
            out["chosen_value"] = float(chosen)
        elif _kind(chosen) == "string":
            out["chosen_value"] = _num_text(chosen)
        else:
            out["chosen_value"] = None

    gdoc = _strict(generation_json)
    g_reason = None
    entries = []
    present = False
    if gdoc is _MISSING:
        g_reason = "generation unreadable"
    else:
        data = _get(gdoc, "data")
        if _empty(data):
            g_reason = "No generation data returned"
        else:
            present = True
            grec = data[0] if isinstance(data, list) else data
            if not isinstance(grec, dict):
                g_reason = "generation malformed"
            else:
                mix = grec.get("generationmix", [])
                if not isinstance(mix, list):
                    g_reason = "generation malformed"
                else:
                    for pos, e in enumerate(mix):
                        fuel = _get(e, "fuel")
                        perc = _get(e, "perc")
                        pk = _kind(perc)
                        pv = float(perc) if pk == "number" else (_num_text(perc) if pk == "string" else None)
                        entries.append({"pos": pos, "fuel": fuel if isinstance(fuel, str) else None,
                                        "perc": pv, "perc_kind": pk, "raw": e})
                    shares = {}
                    for name in FUELS:
                        shares[name] = 0.0
                        for ent in entries:
                            e = ent["raw"]
                            if not isinstance(e, dict):
                                g_reason = "generation malformed"
                                break
                            fuel = e.get("fuel", "")
                            if not isinstance(fuel, str):
                                g_reason = "generation malformed"
                                break
                            if fuel.lower() == name:
                                if ent["perc_kind"] != "absent" and ent["perc"] is None:
                                    g_reason = "generation malformed"
                                shares[name] = ent["perc"] if ent["perc"] is not None else 0.0
                                break
                        if g_reason:
                            break
                    out.update(shares)
    out["generation_present"] = present
    out["generation_decoded"] = g_reason is None
    out["entries"] = [{k: v for k, v in e.items() if k != "raw"} for e in entries] if gdoc is not _MISSING and present else []
    out["reject_reason"] = reason or g_reason
    if out["reject_reason"] is None:
        out["mix_entries"] = len(entries)
        out["mix_total"] = sum(e["perc"] for e in entries if e["perc"] is not None)
        from_ts = parse_window(out["from_text"])
        out["from_ts"] = from_ts
        out["to_ts"] = parse_window(out["to_text"])
        out["ts_defaulted"] = from_ts is None
        out["start_ts"] = from_ts or fetched_at
        if from_ts is not None:
            hour = datetime.strptime(out["from_text"][:13], "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
        else:
            hour = fetched_at.replace(minute=0, second=0, microsecond=0)
        out["hour"] = hour
        out["date"] = hour.date()
        out["age_hours"] = (fetched_at - hour) / timedelta(hours=1)
        out["is_stale"] = out["age_hours"] > 2
        cv = out["chosen_value"]
        ok_i = out["chosen_kind"] == "number" and cv is not None and not math.isnan(cv) and 0 <= cv <= 1000
        out["intensity_ok"] = ok_i
        if ok_i:
            out["intensity_reason"] = None
        elif out["chosen_kind"] in ("null", "absent"):
            out["intensity_reason"] = "null"
        elif out["chosen_kind"] != "number":
            out["intensity_reason"] = "type"
        else:
            out["intensity_reason"] = "range"
        flags = {"intensity": ok_i, "timestamp": True}
        for name in FUELS:
            flags[name] = 0 <= out[name] <= 100
            out[f"{name}_ok"] = flags[name]
        out["quality_errors"] = [n for n in ("intensity", "timestamp") + FUELS if not flags[n]]
        out["quality_ok"] = not out["quality_errors"]
        if cv is None:
            out["overall_intensity"] = None
        else:
            r = round(cv)
            out["overall_intensity"] = r if -2**31 <= r < 2**31 else None
    return out
