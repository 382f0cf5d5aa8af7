"""Reports built on conformed addresses against plain-Python computations over the same
conformed rows."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from addrforge.plans import conform_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = [r.asDict() for r in conform_jobs.conformed_addresses(spark, data_dir).collect()]
    return data_dir, rows


def test_sorted_export(spark, setup):
    data_dir, rows = setup
    got = [tuple(r) for r in conform_jobs.sorted_export(spark, data_dir).collect()]
    ordered = sorted(rows, key=lambda r: (r["postcode"], r["street"], r["feature_id"]))
    want = [(i + 1, r["feature_id"], r["postcode"], r["street"], r["number"]) for i, r in enumerate(ordered)]
    assert sorted(got) == want


def test_conflate_addresses(spark, setup):
    data_dir, rows = setup
    groups = defaultdict(list)
    for r in rows:
        if r["number"] != "" and r["street"] != "":
            key = tuple((r[c] or "").lower() if r[c] is not None else None
                        for c in ("number", "street", "unit", "city", "region", "postcode"))
            groups[key].append(r)
    want = set()
    for members in groups.values():
        w = min(members, key=lambda r: (r["accuracy"], r["source_path"], r["id"], r["feature_id"]))
        want.add((w["feature_id"], w["source_path"], len(members), len({m["source_path"] for m in members})))
    got = {tuple(r) for r in conform_jobs.conflate_addresses(spark, data_dir).collect()}
    assert got == want


def test_source_quality_report(spark, setup):
    data_dir, rows = setup
    raw = pq.read_table(os.path.join(data_dir, "source_features.parquet")).to_pylist()
    stats = defaultdict(lambda: [0, set(), 0, 0, 0, 0])
    for f in raw:
        s = stats[f["source_path"]]
        s[0] += 1
        s[1].add(f["feature_id"])
    for r in rows:
        s = stats[r["source_path"]]
        s[2] += 1
        s[3] += r["number"] != ""
        s[4] += r["street"] != ""
        s[5] += r["lon"] is not None and r["lat"] is not None
    want = {(p, s[0], len(s[1]), s[2], s[3], s[4], s[5], (s[5] / s[2] * 100.0) if s[2] else None)
            for p, s in stats.items()}
    got = {tuple(r) for r in conform_jobs.source_quality_report(spark, data_dir).collect()}
    def norm(found):
        return {r[:7] + ((round(r[7], 9) if r[7] is not None else None),) for r in found}
    assert norm(got) == norm(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_snapshot_addresses(spark, data_root, folder):
    import datetime
    import re

    from addrforge.plans import register_jobs

    data_dir = os.path.join(data_root, folder)
    at = datetime.datetime(2024, 1, 1)

    def naive(t):
        return t.astimezone(datetime.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t

    def table(name):
        return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    best = {}
    for v in table("unit_versions"):
        vf, vt = naive(v["valid_from"]), naive(v["valid_to"])
        if vf <= at and (vt is None or at < vt) and v["registered_to"] is None and v["status"] == "active":
            if v["unit_id"] not in best or vf > naive(best[v["unit_id"]]["valid_from"]):
                best[v["unit_id"]] = v
    houses = {h["house_id"]: h for h in table("house_numbers")}
    streets = {}
    for s in table("streets"):
        streets.setdefault((s["municipality_code"], s["street_code"]), s["name"])
    point = re.compile(r"^\s*POINT\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+"
                       r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$", re.I)
    want = set()
    for u, v in best.items():
        h = houses.get(v["house_id"])
        number = street = postcode = place = lon = lat = None
        if h is not None:
            n = h["number_text"].strip()
            number = None if n == "" or n.lower() in ("0", "n/a") else n
            street = streets.get((h["municipality_code"], h["street_code"]))
            postcode, place = h["postcode"], h["place_name"]
            m = point.match(h["point_wkt"] or "")
            lon, lat = (float(m.group(1)), float(m.group(2))) if m else (None, None)
        parts = [p.strip() for p in (v["floor"], v["door"]) if p is not None and p.strip() != ""]
        unit = " ".join(parts) if parts else None
        want.add((u, v["house_id"], number, street, unit, postcode, place, lon, lat))
    got = {tuple(r) for r in register_jobs.register_snapshot_addresses(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_by_gazetteer(spark, data_root, folder):
    from addrforge.plans import register_jobs

    data_dir = os.path.join(data_root, folder)

    def table(name):
        return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    names = {}
    for loc in table("localities"):
        names.setdefault(loc["name"].lower(), loc["name"])
    streets = {}
    for s in table("streets"):
        streets.setdefault((s["municipality_code"], s["street_code"]), s["name"])
    want = set()
    for h in table("house_numbers"):
        name = streets.get((h["municipality_code"], h["street_code"]))
        if name is None:
            continue
        text = name if h["place_name"] is None else f"{name} {h['place_name']}"
        words = text.split(" ")
        best = None
        for k in range(1, len(words)):
            suffix, prefix = " ".join(words[k:]), " ".join(words[:k])
            if suffix.lower() in names and prefix.strip() and (best is None or len(suffix) > len(best[1])):
                best = (prefix.strip(), suffix)
        want.add((h["house_id"], best[0], best[1]) if best else (h["house_id"], text, None))
    got = {tuple(r) for r in register_jobs.split_by_gazetteer(spark, data_dir).collect()}
    got_loc = {(h, s, (l.lower() if l else None)) for h, s, l in got}
    assert got_loc == {(h, s, (l.lower() if l else None)) for h, s, l in want}
