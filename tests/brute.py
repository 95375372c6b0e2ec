"""Plain-Python twins of the landing jobs, used as brute-force checks on small tables."""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq

WHOLE = re.compile(r"^[+-]?[0-9]+$")


def landing(folder: str) -> list[tuple[str, bytes, int]]:
    t = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    return sorted((r["file_path"], r["body"], r["size_bytes"]) for r in t)


def under(files, prefix):
    return [f for f in files if f[0].startswith(prefix)]


def csv_rows(body: bytes, charset: str = "utf-8") -> list[list[str]]:
    text = body.decode(charset, errors="replace")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]


def strip_int(v):
    if v is None:
        return None
    s = v.replace(" ", "")
    return int(s) if WHOLE.match(s) else None


def blank(v):
    return None if v is None or v == "" else v


def get(row, i):
    return row[i] if i < len(row) else None


def clean_name(name, pos):
    words = [w for w in name.split(" ") if w and w.isalpha()]
    return "_".join(words) or f"col_{pos}"


def cleaned_customers(files):
    out, names = [], None
    for path, body, _ in under(files, "mall/full/"):
        rows = csv_rows(body)
        if not rows:
            continue
        if names is None:
            names = [clean_name(h, i + 1) for i, h in enumerate(rows[0])]
        for r in rows[1:]:
            vals = []
            for i, n in enumerate(names):
                v = get(r, i)
                v = v.strip(" ") if v is not None else None
                vals.append(blank(v) if n == "Gender" else strip_int(v))
            out.append(tuple(vals))
    return names, out


def profile_spend(files):
    def side(prefix):
        rows = []
        for _, body, _ in under(files, prefix):
            rs = csv_rows(body)
            if not rs:
                continue
            head = [h.strip().lower() for h in rs[0]]
            k = head.index("customerid")
            for r in rs[1:]:
                rows.append(([blank(x.strip(" ")) for x in r], k))
        return rows
    prof = side("mall/profile/")
    spend = side("mall/spend/")
    by_key = {}
    for r, k in spend:
        key = get(r, k)
        if key is not None:
            by_key.setdefault(key, []).append(r)
    out = []
    for r, k in prof:
        key = get(r, k)
        for s in by_key.get(key, []) if key is not None else []:
            out.append((int(key) if WHOLE.match(key) else None, get(r, 1), get(r, 2), get(s, 1), get(s, 2)))
    return out


def kv_store(files):
    store = {}
    for _, body, _ in under(files, "export/kv/"):
        text = body.decode("utf-8", errors="replace")
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for ln in lines:
            ln = ln.rstrip("\r")
            if not ln.strip():
                continue
            try:
                item = json.loads(ln).get("Item")
            except (ValueError, AttributeError):
                continue
            if not isinstance(item, dict):
                continue
            key = item.get("CustomerID") or {}
            kv = key.get("N") if isinstance(key, dict) else None
            try:
                kv = int(kv) if kv is not None and WHOLE.match(kv) else None
            except TypeError:
                kv = None
            if kv is not None:
                store[kv] = item
    return store


def kv_typed(store):
    def attr(item, name, kind):
        v = item.get(name)
        v = v.get(kind) if isinstance(v, dict) else None
        if kind == "N":
            return int(v) if v is not None and WHOLE.match(v) else None
        return v
    return [(k, attr(i, "Gender", "S"), attr(i, "Age", "N"), attr(i, "Annual_Income", "N"), attr(i, "Spending_Score", "N"))
            for k, i in store.items()]


def kv_loaded(files):
    latest = {}
    for _, body, _ in under(files, "mall/full/"):
        rows = csv_rows(body)
        for r in rows[1:]:
            key = strip_int(get(r, 0).strip(" ") if get(r, 0) is not None else None)
            if key is None:
                continue
            cell = [blank(x.strip(" ")) if x is not None else None for x in (get(r, 1), get(r, 2), get(r, 3), get(r, 4))]
            latest[key] = (key, cell[0], strip_int(cell[1]), strip_int(cell[2]), strip_int(cell[3]))
    return list(latest.values())
