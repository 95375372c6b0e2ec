"""Landing-bucket jobs against plain-Python twins on the small and the odd tables."""

from collections import Counter

import pytest

from quayside.plans import landing, migration

from . import brute
from .compare import norm
from .conftest import tables

DATA = ["sf0.001", "odd"]


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("data", DATA)
def test_customer_csv_to_parquet(spark, data):
    names, expected = brute.cleaned_customers(brute.landing(tables(data)))
    got = landing.customer_csv_to_parquet(spark, tables(data))
    assert got.columns == names
    assert rows(got) == Counter(set(expected))


@pytest.mark.parametrize("data", DATA)
def test_profile_spend_report(spark, data):
    got = landing.profile_spend_report(spark, tables(data))
    assert rows(got) == Counter(brute.profile_spend(brute.landing(tables(data))))


@pytest.mark.parametrize("data", DATA)
def test_kv_items_sorted_export(spark, data):
    got = landing.kv_items_sorted_export(spark, tables(data))
    assert rows(got) == Counter(brute.kv_typed(brute.kv_store(brute.landing(tables(data)))))


@pytest.mark.parametrize("data", DATA)
def test_kv_load_from_csv(spark, data):
    got = landing.kv_load_from_csv(spark, tables(data))
    assert rows(got) == Counter(brute.kv_loaded(brute.landing(tables(data))))


@pytest.mark.parametrize("data", DATA)
def test_kv_spend_join_append(spark, data):
    files = brute.landing(tables(data))
    items = {k: (g, a) for k, g, a, _, _ in brute.kv_typed(brute.kv_store(files))}
    expected = []
    for _, body, _ in brute.under(files, "mall/spend/"):
        for r in brute.csv_rows(body)[1:]:
            key = brute.strip_int(brute.get(r, 0).strip(" "))
            if key is not None and key in items:
                expected.append((key, *items[key], brute.strip_int(brute.get(r, 1)), brute.strip_int(brute.get(r, 2))))
    got = landing.kv_spend_join_append(spark, tables(data))
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_migration_reconcile(spark, data):
    files = brute.landing(tables(data))
    src = {r[0]: r[1:] for r in brute.kv_typed(brute.kv_store(files))}
    tgt = {r[0]: r[1:] for r in brute.kv_loaded(files)}
    expected = []
    for k in set(src) | set(tgt):
        if k not in tgt:
            expected.append((k, "missing"))
        elif k not in src:
            expected.append((k, "extra"))
        else:
            expected.append((k, "equal" if src[k] == tgt[k] else "changed"))
    got = migration.migration_reconcile(spark, tables(data))
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_catalog_sort_export(spark, data):
    expected = []
    for _, body, _ in brute.under(brute.landing(tables(data)), "mall/full/"):
        for r in brute.csv_rows(body)[1:]:
            vals = [brute.get(r, i) for i in range(6)]
            vals = [v.strip(" ") if v is not None else None for v in vals]
            expected.append((brute.strip_int(vals[0]), vals[1], *[brute.strip_int(v) for v in vals[2:]]))
    got = landing.catalog_sort_export(spark, tables(data))
    assert got.columns == ["customerid", "gender", "age", "annual_income", "spending_score", "note_1"]
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_customer_table_clean_export(spark, data):
    cells = []
    for _, body, _ in brute.under(brute.landing(tables(data)), "mall/full/"):
        for r in brute.csv_rows(body)[1:]:
            cells.append([brute.blank(brute.get(r, i).replace("\r", "").strip()) if brute.get(r, i) is not None else None
                          for i in range(6)])
    integer = [all(c[i] is None or (c[i].isascii() and c[i].isdigit()) for c in cells) for i in range(6)]
    expected = [tuple(str(int(v)) if (v is not None and integer[i]) else v for i, v in enumerate(c)) for c in cells]
    got = landing.customer_table_clean_export(spark, tables(data))
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_merge_csv_folders(spark, data):
    schema = landing.ORDER_COLUMNS
    expected = []
    for path, body, _ in brute.under(brute.landing(tables(data)), "orders/"):
        rs = brute.csv_rows(body)
        if not rs or sorted(rs[0]) != sorted(schema):
            continue
        idx = [rs[0].index(c) for c in schema]
        folder = path.split("status=")[1].split("/")[0]
        expected += [tuple(brute.get(r, i) for i in idx) + (folder,) for r in rs[1:]]
    got = landing.merge_csv_folders(spark, tables(data))
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_connections_upsert(spark, data):
    import json

    table = {}
    for _, body, _ in brute.under(brute.landing(tables(data)), "config/"):
        pairs = json.loads(body.decode("utf-8"), object_pairs_hook=lambda p: p)
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            continue
        for k, rec in pairs:
            rec = dict(rec) if rec is not None else {}

            def text(v):
                return None if v is None else (v if isinstance(v, str) else json.dumps(v))
            port = rec.get("port")
            port = int(port) if isinstance(port, int) or (isinstance(port, str) and port.strip().lstrip("-").isdigit()) else None
            table[k] = (k, *[text(rec.get(f)) for f in ["conn_type", "description", "host", "login", "password", "schema"]],
                        port, text(rec.get("extra")))
    got = landing.connections_upsert(spark, tables(data))
    assert rows(got) == Counter(table.values())


def split_lines(text):
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines]


@pytest.mark.parametrize("data", DATA)
def test_drop_matching_lines(spark, data, scratch):
    expected = []
    for path, body, _ in brute.under(brute.landing(tables(data)), "text/"):
        for i, ln in enumerate(split_lines(body.decode("utf-8", errors="replace")), 1):
            if "test" not in ln:
                expected.append((path, i, ln))
    got = landing.drop_matching_lines(spark, tables(data), out_dir=scratch)
    assert rows(got) == Counter(expected)
    # The rewritten files hold exactly the kept lines.
    for path, _, _ in brute.under(brute.landing(tables(data)), "text/"):
        kept = [ln for p, _, ln in sorted(expected) if p == path]
        with open(f"{scratch}/files/{path}", encoding="utf-8") as fh:
            assert split_lines(fh.read()) == kept


@pytest.mark.parametrize("data", DATA)
def test_transcode_to_utf8(spark, data, scratch):
    expected = []
    for path, body, _ in brute.under(brute.landing(tables(data)), "mall/legacy_euckr/"):
        for i, ln in enumerate(split_lines(body.decode("euc-kr")), 1):
            expected.append((path, i, ln))
    got = landing.transcode_to_utf8(spark, tables(data), out_dir=scratch)
    assert rows(got) == Counter(expected)
    assert all("�" not in ln for _, _, ln in expected)


@pytest.mark.parametrize("data", DATA)
def test_profile_csv_validate(spark, data):
    expected = []
    for path, body, _ in brute.under(brute.landing(tables(data)), "mall/profile/"):
        for n, r in enumerate(brute.csv_rows(body)[1:], 1):
            key = (brute.get(r, 0) or "").strip()
            age = (brute.get(r, 2) or "").strip() if len(r) > 2 else None
            gender = brute.blank((brute.get(r, 1) or "").strip()) if len(r) > 1 else None
            key_ok = key.isascii() and key.isdigit() and int(key) < 2**63
            age_ok = age is None or age == "" or (age.isascii() and age.isdigit() and int(age) < 2**31)
            reason = "field_count" if len(r) != 3 else ("bad_key" if not key_ok else ("bad_age" if not age_ok else None))
            valid = reason is None
            expected.append((path, n, int(key) if valid else None, gender,
                             int(age) if valid and age else None, valid, reason))
    got = landing.profile_csv_validate(spark, tables(data))
    assert rows(got) == Counter(expected)


@pytest.mark.parametrize("data", DATA)
def test_split_columns_joins_back(spark, data):
    parts = landing.split_columns(spark, tables(data)).collect()
    names, expected = brute.cleaned_customers(brute.landing(tables(data)))
    distinct = set(r[:5] for r in expected)
    prof = [r for r in parts if r["part"] == "profile"]
    spend = [r for r in parts if r["part"] == "spend"]
    assert len(prof) == len(spend) == len(distinct)
    ids = Counter(r["CustomerID"] for r in prof)
    unique = {k for k, c in ids.items() if c == 1 and k is not None}
    by_id = {r["CustomerID"]: r for r in spend if r["CustomerID"] in unique}
    rebuilt = {(r["CustomerID"], r["Gender"], r["Age"], by_id[r["CustomerID"]]["Annual_Income"],
                by_id[r["CustomerID"]]["Spending_Score"]) for r in prof if r["CustomerID"] in unique}
    assert rebuilt == {r for r in distinct if r[0] in unique}
