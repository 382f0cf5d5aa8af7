"""The conform evaluator against a plain-Python reading of the conform language, feature by
feature, over the runnable entries of the sample and odd tables."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from addrforge.operators import catalog as cat
from addrforge.plans import conform_jobs
from addrforge.tables import read_table

ATTRS = ("number", "street", "unit", "city", "district", "region", "postcode", "id")
UNIT = re.compile(r"\s((?:unit|apartment|apt|suite|ste|building|bldg|lot)\b.*|#.*)$", re.I | re.S)
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
POINT = re.compile(rf"^\s*POINT\s*\(\s*({NUM})\s+({NUM})\s*\)\s*$", re.I)
POLYGON = re.compile(r"^\s*POLYGON\s*\((.*)\)\s*$", re.I | re.S)
R = 6378137.0


def clean(v):
    return "" if v is None else str(v).strip()


def remove_postfix(v, p):
    return v[: len(v) - len(p)].strip() if p and v.endswith(p) else v


def fmt(values, template):
    pieces = re.findall(r"(.*?)\$([0-9]+)", template, re.S)
    trailing = re.sub(r"^(?s:.*\$[0-9]+)", "", template) if pieces else template
    out = ""
    for lit, n in pieces:
        n = int(n)
        v = values[n - 1] if 0 < n <= len(values) else ""
        out += lit + v if v else ""
    if pieces and trailing:
        n = int(pieces[-1][1])
        out += trailing if (values[n - 1] if 0 < n <= len(values) else "") else ""
    elif trailing:
        out += trailing
    return out.strip()


def step(fn_obj, get):
    if isinstance(fn_obj, str):
        return get(fn_obj)
    if isinstance(fn_obj, list):
        return " ".join(v for v in (get(f) for f in fn_obj) if v)
    fn = fn_obj.get("function")
    fields = fn_obj.get("fields") or ([fn_obj["field"]] if "field" in fn_obj else [])
    values = [get(f) for f in fields]
    a = values[0] if values else ""
    if fn == "prefixed_number":
        m = re.match(r"^([0-9]+)", a)
        return m.group(1) if m else ""
    if fn == "postfixed_unit":
        m = UNIT.search(a)
        return m.group(1).strip() if m else ""
    if fn == "postfixed_street":
        s = re.sub(r"^[0-9]+", "", a).strip()
        if fn_obj.get("may_contain_units"):
            m = UNIT.search(a)
            s = remove_postfix(s, m.group(1).strip() if m else "")
        return s
    if fn == "regexp":
        pattern, replace = fn_obj["pattern"], fn_obj.get("replace")
        if replace is not None:
            return re.sub(pattern, re.sub(r"\$(\d+)", r"\\g<\1>", replace), a)
        m = re.search(pattern, a)
        if not m:
            return ""
        return "".join(g or "" for g in m.groups()) if m.re.groups else m.group(0)
    if fn == "join":
        return fn_obj.get("separator", " ").join(v for v in values if v)
    if fn == "format":
        return fmt(values, fn_obj.get("format", ""))
    if fn == "first_non_empty":
        return next((v for v in values if v), "")
    if fn == "constant":
        return clean(fn_obj.get("value"))
    if fn == "remove_prefix":
        p = get(fn_obj.get("field_to_remove"))
        return a[len(p):].strip() if p and a.startswith(p) else a
    if fn == "remove_postfix":
        return remove_postfix(a, get(fn_obj.get("field_to_remove")))
    raise NotImplementedError(fn)


def centroid(rings):
    ox, oy = rings[0][0]
    total = mx = my = 0.0
    for k, ring in enumerate(rings):
        s = cx = cy = 0.0
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            ax, ay, bx, by = ax - ox, ay - oy, bx - ox, by - oy
            c = ax * by - bx * ay
            s, cx, cy = s + c, cx + (ax + bx) * c, cy + (ay + by) * c
        w = 1.0 if k == 0 else -1.0
        sign = math.copysign(1.0, s) if s else 0.0
        total, mx, my = total + w * abs(s) / 2, mx + w * sign * cx / 6, my + w * sign * cy / 6
    return (ox + mx / total, oy + my / total) if total else (None, None)


def coordinates(conform, props, wkt, srs):
    if conform.get("format") == "csv":
        xs, ys = clean(props.get(conform.get("lon"))), clean(props.get(conform.get("lat")))
        x = float(xs) if DECIMAL.fullmatch(xs) else None
        y = float(ys) if DECIMAL.fullmatch(ys) else None
    else:
        x = y = None
        m = POINT.match(wkt or "")
        if m:
            x, y = float(m.group(1)), float(m.group(2))
        else:
            m = POLYGON.match(wkt or "")
            if m:
                rings = [[tuple(float(t) for t in pair.split()) for pair in body.split(",")]
                         for body in re.findall(r"\(([^()]*)\)", m.group(1))]
                if rings and all(len(p) == 2 for r in rings for p in r):
                    x, y = centroid(rings)
    if x is None or y is None or math.isnan(x) or math.isnan(y) or math.isinf(x) or math.isinf(y):
        return None, None
    if (conform.get("srs") or srs) == "EPSG:3857":
        x, y = math.degrees(x / R), math.degrees(2 * math.atan(math.exp(y / R)) - math.pi / 2)
    return x, y


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_conform_matches_python_reading(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    runnable = cat.runnable_entries(read_table(spark, data_dir, "manifests")).select("path", "layer_name", "entry_json")
    specs = {(r["path"], r["layer_name"]): json.loads(r["entry_json"])["conform"] for r in runnable.collect()}
    got = {r["feature_id"]: r for r in conform_jobs.conformed_addresses(spark, data_dir).collect()}
    seen = set()
    checked = 0
    for f in pq.read_table(os.path.join(data_dir, "source_features.parquet")).to_pylist():
        conform = specs.get((f["source_path"], f["layer_name"]))
        if conform is None or f["feature_id"] in seen:
            continue
        seen.add(f["feature_id"])
        props = dict(f["props"] or {})
        row = got[f["feature_id"]]
        for a in ATTRS:
            want = step(conform[a], lambda k: clean(props.get(k))) if a in conform else ""
            assert row[a] == want, (f["feature_id"], a, row[a], want)
        acc = conform.get("accuracy", 5)
        assert row["accuracy"] == (acc if isinstance(acc, int) else 5)
        x, y = coordinates(conform, props, f["geom_wkt"], f["srs"])
        if x is None:
            assert row["lon"] is None and row["lat"] is None, f["feature_id"]
        else:
            assert abs(row["lon"] - x) <= 1e-7 and abs(row["lat"] - y) <= 1e-7, (f["feature_id"], row["lon"], x)
        checked += 1
    assert checked == len(got)
