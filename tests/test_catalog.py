"""Manifest rules against a plain-Python reading of them, on the sample and odd tables."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from addrforge.operators import catalog as cat
from addrforge.tables import read_table

ALLOWED = {"name", "data", "protocol", "conform", "compression", "request", "website", "email", "license",
           "contact", "attribution", "language", "note", "year", "skip", "test"}
LAYERS = ("addresses", "parcels", "buildings", "centerlines")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def violations(path, body):
    try:
        doc = json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return {(path, "", "parse")}
    out = set()
    if not isinstance(doc, dict):
        return {(path, "/schema", "schema"), (path, "/coverage", "required")}
    schema = doc.get("schema")
    if not (isinstance(schema, (int, float)) and not isinstance(schema, bool) and schema == 2):
        out.add((path, "/schema", "schema"))
    cov = doc.get("coverage")
    if not (isinstance(cov, dict) and "country" in cov):
        out.add((path, "/coverage", "required"))
    layers = doc.get("layers")
    if not isinstance(layers, dict):
        return out
    for layer, entries in layers.items():
        if layer not in LAYERS or not isinstance(entries, list):
            continue
        for i, e in enumerate(entries):
            if not isinstance(e, dict):
                continue
            p = f"/layers/{layer}/{i}"
            if not all(k in e for k in ("name", "data", "protocol")):
                out.add((path, p, "required"))
            if "protocol" in e and e["protocol"] not in ("http", "ftp", "ESRI"):
                out.add((path, p + "/protocol", "enum"))
            if "email" in e and not (isinstance(e["email"], str) and re.search(r"^[^@\s]+@[^@\s]+\.[^@\s.]+$", e["email"])):
                out.add((path, p + "/email", "format"))
            if "compression" in e and e["compression"] != "zip":
                out.add((path, p + "/compression", "enum"))
            if "language" in e and not (isinstance(e["language"], str) and re.search(r"^[A-Za-z]{2,3}$", e["language"])):
                out.add((path, p + "/language", "pattern"))
            conform = e.get("conform")
            if isinstance(conform, dict):
                if "accuracy" in conform:
                    a = conform["accuracy"]
                    ok = isinstance(a, (int, float)) and not isinstance(a, bool) and a == int(a) and 1 <= a <= 5
                    if not ok:
                        out.add((path, p + "/conform/accuracy", "range"))
                if "srs" in conform and not (isinstance(conform["srs"], str) and re.search(r"^EPSG:[0-9]+$", conform["srs"])):
                    out.add((path, p + "/conform/srs", "pattern"))
            for k in e:
                if k not in ALLOWED:
                    out.add((path, p + "/" + k.replace("~", "~0").replace("/", "~1"), "additional"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_catalog_violations(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = set()
    for r in pq.read_table(os.path.join(data_dir, "manifests.parquet")).to_pylist():
        if r["snapshot"] == "current":
            want |= violations(r["path"], r["body"])
    got = {tuple(r) for r in cat.catalog_violations(read_table(spark, data_dir, "manifests")).collect()}
    assert got == want


def entries(body):
    try:
        doc = json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return None, []
    if not isinstance(doc, dict) or not isinstance(doc.get("layers"), dict):
        return doc, []
    out = []
    for layer, items in doc["layers"].items():
        if layer in LAYERS and isinstance(items, list):
            out += [(layer, e) for e in items if isinstance(e, dict)]
    return doc, out


def compact(v):
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def text(v):
    return None if v is None else (v if isinstance(v, str) else compact(v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_catalog(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = []
    for r in pq.read_table(os.path.join(data_dir, "manifests.parquet")).to_pylist():
        if r["snapshot"] != "current":
            continue
        doc, items = entries(r["body"])
        cov = doc.get("coverage") if isinstance(doc, dict) and isinstance(doc.get("coverage"), dict) else {}
        for layer, e in items:
            conform = e.get("conform")
            lic = e.get("license")
            if isinstance(lic, dict) and isinstance(lic.get("attribution"), bool):
                attribution = lic["attribution"]
            else:
                attribution = isinstance(lic, dict) and any(k.startswith("attribution") and k != "attribution" for k in lic)
            want.append((r["path"], layer, text(e.get("name")), text(cov.get("country")), text(cov.get("state")),
                         text(e.get("protocol")), text(e.get("data")),
                         text(conform.get("format")) if isinstance(conform, dict) else None,
                         isinstance(conform, dict), e["skip"] if isinstance(e.get("skip"), bool) else False,
                         text(e.get("language")), attribution, text(e.get("frequency")) or "weekly", compact(e)))
    got = [tuple(r) for r in cat.read_catalog(read_table(spark, data_dir, "manifests")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_changed_entries(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    snaps = {"current": {}, "previous": {}}
    for r in pq.read_table(os.path.join(data_dir, "manifests.parquet")).to_pylist():
        _, items = entries(r["body"])
        for layer, e in items:
            snaps[r["snapshot"]].setdefault((r["path"], layer, text(e.get("name"))), []).append(compact(e))
    want = {}
    for key, jsons in snaps["current"].items():
        prev = snaps["previous"].get(key)
        changed = [j for j in jsons if prev is None or j not in prev]
        if changed:
            want[key] = ("new" if prev is None else "changed", set(changed))
    got = {tuple(r[:3]): (r["change"], r["entry_json"]) for r in cat.changed_entries(read_table(spark, data_dir, "manifests")).collect()}
    assert got.keys() == want.keys()
    for key, (change, j) in got.items():
        assert change == want[key][0] and j in want[key][1]


def _features(data_dir):
    counts, filled = {}, {}
    for f in pq.read_table(os.path.join(data_dir, "source_features.parquet")).to_pylist():
        key = (f["source_path"], f["layer_name"])
        counts.setdefault(key, set()).add(f["feature_id"])
        any_value = any(v not in (None, "") for v in dict(f["props"] or {}).values())
        filled[key] = filled.get(key, False) or any_value
    return counts, filled
