"""A plain-Python model of the response jobs, written record by record from their definitions.

It runs on small tables only and serves as the brute-force answer the Spark jobs are checked
against.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

PREFERRED = ["data", "rows", "result", "items", "list"]
DMY = re.compile(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parse_json(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def good(r):
    return r["http_status"] == 200 and parse_json(r["body"])[1]


def parse_date(text):
    if not isinstance(text, str):
        return None
    m = DMY.fullmatch(text)
    try:
        if m:
            h, mi, s = (int(x) if x else 0 for x in m.group(4, 5, 6))
            return dt.datetime(int(m.group(3)), int(m.group(2)), int(m.group(1)), h, mi, s)
        m = ISO.fullmatch(text)
        if m:
            return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return None


def envelope(doc, entity):
    """Where the records are: a bare array, or the array under the best-ranked key of an object.

    The entity's own name ranks first, then the usual names, then any other key by its place.
    """
    if not isinstance(doc, dict):
        return ("array", doc) if isinstance(doc, list) else (None, None)
    ranked = [entity, *PREFERRED]
    arrays = {key: place for place, key in enumerate(doc) if type(doc[key]) is list}
    best = min(arrays, default=None,
               key=lambda key: ranked.index(key) if key in ranked else len(ranked) + arrays[key])
    return best, doc.get(best)


def distinct_responses(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def slot(r):
    return (r["filial_id"], r["run_date"], r["entity"], r["window_no"])


def answers(rows):
    best = {}
    for r in rows:
        if not good(r):
            continue
        k = slot(r)
        if k not in best or (r["requested_at"], r["response_id"]) > (best[k]["requested_at"], best[k]["response_id"]):
            best[k] = r
    return list(best.values())


def records(ans_rows, objects_only=True):
    out = []
    for a in ans_rows:
        doc, _ = parse_json(a["body"])
        _, arr = envelope(doc, a["entity"])
        for pos, el in enumerate(arr or []):
            if objects_only and not isinstance(el, dict):
                continue
            out.append(dict(a, pos=pos, rec=el))
    return out


def jtext(v):
    return json.dumps(v, ensure_ascii=False)


def unwrap_records(rows):
    goods = [r for r in distinct_responses(rows) if good(r)]
    return [(r["response_id"], r["entity"], r["filial_id"], r["run_date"], r["window_no"], r["pos"], jtext(r["rec"]))
            for r in records(goods, objects_only=False)]


def envelope_census(rows):
    agg = defaultdict(lambda: [0, 0])
    for r in distinct_responses(rows):
        if not good(r):
            continue
        key, arr = envelope(parse_json(r["body"])[0], r["entity"])
        a = agg[(r["entity"], key or "none")]
        a[0] += 1
        a[1] += len(arr or [])
    return [(e, k, n, m) for (e, k), (n, m) in agg.items()]


def failure(r):
    if r["http_status"] is None:
        return "timeout"
    if r["http_status"] != 200:
        return "http_error"
    if not parse_json(r["body"])[1]:
        return "malformed"
    return None


def land_responses(rows):
    out = []
    for r in distinct_responses(rows):
        f = failure(r)
        if f in ("timeout", "http_error"):
            out.append((r["response_id"], r["entity"], "failed", 0))
        elif f == "malformed":
            out.append((r["response_id"], r["entity"], "malformed", 0))
        else:
            key, arr = envelope(parse_json(r["body"])[0], r["entity"])
            if key is None:
                out.append((r["response_id"], r["entity"], "no_array", 0))
            elif not arr:
                out.append((r["response_id"], r["entity"], "empty", 0))
            else:
                out.append((r["response_id"], r["entity"], "ok", len(arr)))
    return out


def retry_resolution(rows):
    groups = defaultdict(list)
    for r in distinct_responses(rows):
        groups[slot(r)].append(r)
    out = []
    for k, rs in groups.items():
        goods = [r for r in rs if good(r)]
        ans = max(goods, key=lambda r: (r["requested_at"], r["response_id"])) if goods else None
        first = min(rs, key=lambda r: (r["requested_at"], r["response_id"]))
        outcome = "first_try" if good(first) else ("after_retry" if goods else "unanswered")
        out.append((*k, len(rs), ans["response_id"] if ans else None, outcome))
    return out


def bad_responses(rows):
    dist = distinct_responses(rows)
    out = []
    for r in dist:
        f = failure(r)
        if f is None:
            continue
        rec = any(good(o) and slot(o) == slot(r) and o["requested_at"] > r["requested_at"] for o in dist)
        out.append((r["response_id"], r["entity"], r["filial_id"], r["run_date"], r["window_no"], f, rec))
    return out


def first_keys(recs):
    """Per (filial, entity, run): (first record, count)."""
    runs = defaultdict(list)
    for r in recs:
        runs[(r["filial_id"], r["entity"], r["run_date"])].append(r)
    out = {}
    for k, rs in runs.items():
        rs.sort(key=lambda r: (r["window_no"], r["pos"]))
        first = rs[0]["rec"]
        cands = [f"{k[1]}_id", "order_id", "deal_id", "id", "code"]
        key = next((c for c in cands if c in first), None)
        out[k] = (key, len(rs), rs)
    return out


def resolve_dedup_keys(rows):
    recs = records([a for a in answers(rows) if a["window_no"] is not None])
    return [(*k, key, n) for k, (key, n, _) in first_keys(recs).items()]


def first_record_per_key(rows):
    dated = [a for a in answers(rows) if a["window_no"] is not None]
    keys = first_keys(records(dated))
    allrecs = defaultdict(list)
    for r in records(dated, objects_only=False):
        allrecs[(r["filial_id"], r["entity"], r["run_date"])].append(r)
    out = []
    for k, (key, _, _) in keys.items():
        if key is None:
            continue
        seen = {}
        for r in sorted(allrecs[k], key=lambda r: (r["window_no"], r["pos"])):
            v = r["rec"].get(key) if isinstance(r["rec"], dict) else None
            kv = None if v is None else jtext(v)
            seen.setdefault(kv, r)
        for kv, r in seen.items():
            out.append((*k, kv, r["window_no"], r["pos"], jtext(r["rec"])))
    return out


def distinct_keyless_records(rows):
    dated = [a for a in answers(rows) if a["window_no"] is not None]
    keys = first_keys(records(dated))
    allrecs = defaultdict(list)
    for r in records(dated, objects_only=False):
        allrecs[(r["filial_id"], r["entity"], r["run_date"])].append(r)
    out = []
    for k, (key, _, _) in keys.items():
        if key is not None:
            continue
        seen = {}
        for r in sorted(allrecs[k], key=lambda r: (r["window_no"], r["pos"])):
            text = json.dumps(r["rec"], ensure_ascii=False, separators=(",", ":"))
            if text in seen:
                seen[text][2] += 1
            else:
                seen[text] = [r["window_no"], r["pos"], 1]
        for text, (w, p, c) in seen.items():
            out.append((*k, text, w, p, c))
    return out


def jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def latest_run_records(rows):
    run = max(r["run_date"] for r in rows)
    return records([a for a in answers(rows) if a["run_date"] == run])


def null_profile_entities(rows):
    recs = latest_run_records(rows)
    n = defaultdict(int)
    fields = defaultdict(lambda: defaultdict(int))
    for r in recs:
        n[r["entity"]] += 1
        for f, v in r["rec"].items():
            fields[r["entity"]][f] += 0 if v is None else 1
    return [(e, f, n[e], n[e] - p, (n[e] - p) / n[e]) for e, fs in fields.items() for f, p in fs.items()]


def shape_profile_entities(rows):
    recs = latest_run_records(rows)
    stats = defaultdict(lambda: [0, False, False, 0])
    for r in recs:
        for f, v in r["rec"].items():
            s = stats[(r["entity"], f)]
            if v is None:
                continue
            s[0] += 1
            s[1] |= isinstance(v, list)
            s[2] |= isinstance(v, dict)
            s[3] += isinstance(v, str)
    return [(e, f, n, a, o, n > 0 and s == n) for (e, f), (n, a, o, s) in stats.items()]


def record_field_census(rows):
    stats = {}
    for r in records(answers(rows)):
        for f, v in r["rec"].items():
            s = stats.setdefault((r["entity"], f), [0, r["run_date"], r["run_date"], set()])
            s[0] += 1
            s[1] = min(s[1], r["run_date"])
            s[2] = max(s[2], r["run_date"])
            s[3].add(jtype(v))
    return [(e, f, n, a, b, tuple(sorted(t))) for (e, f), (n, a, b, t) in stats.items()]


def form_class(v):
    if v is None:
        return "null"
    if not isinstance(v, str):
        return "non_string"
    if v == "":
        return "empty"
    if parse_date(v) is None:
        return "invalid"
    if ISO.fullmatch(v):
        return "iso"
    return "dmy_time" if DMY.fullmatch(v).group(4) else "dmy"


def date_format_census(rows, docs):
    recs = records(answers(rows))
    fields = defaultdict(set)
    for r in recs:
        fields[r["entity"]].update(f for f in r["rec"] if "date" in f.lower())
    counts = defaultdict(int)
    for r in recs:
        for f in fields[r["entity"]]:
            counts[(r["entity"], f, form_class(r["rec"].get(f)))] += 1
    seen = set()
    for d in docs:
        k = (d["filial_id"], d["run_date"], d["window_no"], d["pos"])
        if k in seen:
            continue
        seen.add(k)
        for f in ("deal_date", "delivery_date"):
            counts[("order", f, form_class(d[f]))] += 1
    return [(*k, n) for k, n in counts.items() if n > 0]


def records_outside_window(rows):
    recs = records([a for a in answers(rows) if a["window_no"] is not None])
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for r in recs:
        d = None
        for f, v in r["rec"].items():
            if "date" in f.lower() and isinstance(v, str) and parse_date(v) is not None:
                d = parse_date(v).date()
                break
        b = parse_date(r["date_begin"]) if r["date_begin"] and DMY.fullmatch(r["date_begin"]) else None
        e = parse_date(r["date_end"]) if r["date_end"] and DMY.fullmatch(r["date_end"]) else None
        s = stats[(r["filial_id"], r["entity"], r["run_date"])]
        s[0] += 1
        if d is None:
            s[1] += 1
        else:
            s[2] += b is not None and d < b.date()
            s[3] += e is not None and d > e.date()
    return [(*k, *v) for k, v in stats.items()]


def current(recs, key):
    best = {}
    for r in recs:
        if not isinstance(r["rec"], dict) or r["rec"].get(key) is None:
            continue
        k = (r["filial_id"], r["rec"][key])
        v = (r["run_date"], r["window_no"] if r["window_no"] is not None else -1, r["pos"])
        if k not in best or v > best[k][0]:
            best[k] = (v, r)
    return [r for _, r in best.values()]


def active(state):
    return isinstance(state, str) and state.upper() == "A"


def cents(x):
    if x is None:
        return 0
    from decimal import ROUND_HALF_UP, Decimal
    return int(Decimal(repr(float(x) * 100)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def cashin_by_payment_kind(rows):
    cur = current(records([a for a in answers(rows) if a["entity"] == "cashin"]), "cashin_id")
    agg = defaultdict(lambda: [0, 0])
    for r in cur:
        if not active(r["rec"].get("state")):
            continue
        for p in r["rec"].get("payments") or []:
            if isinstance(p, dict):
                a = agg[(r["filial_id"], r["rec"].get("currency_code"), p.get("kind"))]
                a[0] += 1
                a[1] += cents(p.get("amount"))
    return [(*k, n, c) for k, (n, c) in agg.items()]


def stocktaking_discrepancies(rows):
    cur = current(records([a for a in answers(rows) if a["entity"] == "stocktaking"]), "stocktaking_id")
    agg = defaultdict(lambda: [0, 0.0, 0.0])
    for r in cur:
        for line in r["rec"].get("lines") or []:
            if isinstance(line, dict):
                a = agg[(r["filial_id"], r["rec"].get("warehouse_code"), line.get("product_id"))]
                a[0] += 1
                a[1] += line.get("counted") or 0.0
                a[2] += line.get("expected") or 0.0
    return [(*k, n, c, e, c - e) for k, (n, c, e) in agg.items()]


def stock_balance_latest(rows):
    recs = records([a for a in answers(rows) if a["entity"] == "stock_balance"])
    best = {}
    for r in recs:
        x = r["rec"]
        ts = parse_date(x.get("balance_date"))
        if ts is None or x.get("warehouse_code") is None or x.get("product_code") is None:
            continue
        k = (r["filial_id"], x["warehouse_code"], x["product_code"])
        v = (ts, r["run_date"], r["window_no"], r["pos"])
        if k not in best or v > best[k][0]:
            best[k] = (v, x.get("quantity"))
    return [(*k, v[0].date(), q) for k, (v, q) in best.items()]


def visits_per_agent_day(rows):
    recs = records([a for a in answers(rows) if a["entity"] == "visit"])
    groups = defaultdict(set)
    for r in recs:
        x = r["rec"]
        d = parse_date(x.get("visit_date"))
        groups[(r["filial_id"], x.get("agent_id"), d.date() if d else None)].add(json.dumps(x, sort_keys=True))
    return [(*k, len(v)) for k, v in groups.items()]


def response_failure_rates(rows):
    dist = distinct_responses(rows)
    per = defaultdict(lambda: [0, 0, 0, 0, set(), set()])
    for r in dist:
        a = per[r["entity"]]
        a[0] += 1
        f = failure(r)
        a[1] += f == "timeout"
        a[2] += f == "http_error"
        a[3] += f == "malformed"
        a[4].add(slot(r))
        if f is None:
            a[5].add(slot(r))
    return [(e, n, t, h, m, len(s), len(s - g), (t + h + m) / n) for e, (n, t, h, m, s, g) in per.items()]


def entity_volume_by_run(rows, docs):
    ans = {slot(a): a for a in answers(rows)}
    out = []
    for k in {slot(r) for r in rows}:
        a = ans.get(k)
        n = None
        if a is not None:
            _, arr = envelope(parse_json(a["body"])[0], a["entity"])
            n = len(arr or [])
        out.append((k[0], k[2], k[1], k[3], n))
    seen = defaultdict(set)
    for d in docs:
        seen[(d["filial_id"], d["run_date"], d["window_no"])].add(d["pos"])
    out += [(f, "order", r, w, len(p)) for (f, r, w), p in seen.items()]
    return out


def snapshot_records_latest(rows):
    snaps = [a for a in answers(rows) if a["window_no"] is None]
    latest = {}
    for a in snaps:
        k = (a["filial_id"], a["entity"])
        if k not in latest or a["run_date"] > latest[k]["run_date"]:
            latest[k] = a
    return [(r["filial_id"], r["entity"], r["run_date"], r["pos"], jtext(r["rec"]))
            for r in records(list(latest.values()), objects_only=False)]


def windowed_records_skip_failed(rows):
    recs = records([a for a in answers(rows) if a["window_no"] is not None], objects_only=False)
    runs = defaultdict(list)
    for r in recs:
        runs[(r["filial_id"], r["entity"], r["run_date"])].append(r)
    out = []
    for rs in runs.values():
        rs.sort(key=lambda r: (r["window_no"], r["pos"]))
        out += [(r["filial_id"], r["entity"], r["run_date"], r["window_no"], r["pos"], i + 1, jtext(r["rec"]))
                for i, r in enumerate(rs)]
    return out


def last_record_per_key_snapshot(rows):
    ans = [a for a in answers(rows) if a["entity"] == "legal_person" and a["window_no"] is None]
    out = []
    for a in ans:
        recs = [r for r in records([a])]
        if any(active(r["rec"].get("state")) for r in recs):
            recs = [r for r in recs if active(r["rec"].get("state"))]
        last = {}
        for r in recs:
            last[r["rec"].get("legal_person_id")] = r
        out += [(a["filial_id"], a["run_date"], k, r["pos"], r["rec"].get("name"), r["rec"].get("state"))
                for k, r in last.items()]
    return out


def current_orders(docs):
    best = {}
    for d in docs:
        v = (d["run_date"], d["window_no"], d["pos"])
        if d["deal_id"] not in best or v > best[d["deal_id"]][0]:
            best[d["deal_id"]] = (v, d)
    return [d for _, d in best.values()]


def order_lines(d):
    return [x for x in (d["products"] or []) if x is not None]


def customer_receivables(rows, docs):
    billed, paid = defaultdict(int), defaultdict(int)
    for d in current_orders(docs):
        if active(d["state"]) and d["currency_code"] == "UZS" and d["person_id"] is not None:
            billed[(d["filial_id"], d["person_id"])] += sum(cents(x["amount"]) for x in order_lines(d))
    for r in current(records([a for a in answers(rows) if a["entity"] == "cashin"]), "cashin_id"):
        x = r["rec"]
        if active(x.get("state")) and x.get("currency_code") == "UZS" and x.get("person_id") is not None:
            paid[(r["filial_id"], x["person_id"])] += cents(x.get("amount"))
    keys = set(billed) | set(paid)
    return [(*k, billed[k], paid[k], billed[k] - paid[k]) for k in keys]


def return_rate_by_product(rows, docs):
    ordered, returned = defaultdict(float), defaultdict(float)
    for d in current_orders(docs):
        if active(d["state"]):
            for x in order_lines(d):
                if x["product_id"] is not None:
                    ordered[x["product_id"]] += x["quantity"] or 0.0
    for r in current(records([a for a in answers(rows) if a["entity"] == "return"]), "return_id"):
        if active(r["rec"].get("state")):
            for x in r["rec"].get("products") or []:
                if isinstance(x, dict) and x.get("product_id") is not None:
                    returned[x["product_id"]] += x.get("quantity") or 0.0
    keys = set(ordered) | set(returned)
    return [(k, ordered[k], returned[k], returned[k] / ordered[k] if ordered[k] else None) for k in keys]


def orphan_return_orders(rows, docs):
    deals = {d["deal_id"] for d in docs}
    out = []
    for r in current(records([a for a in answers(rows) if a["entity"] == "return"]), "return_id"):
        oid = r["rec"].get("order_id")
        if oid is None or oid not in deals:
            out.append((r["filial_id"], r["rec"]["return_id"], oid))
    return out


def latest_snapshot(rows, entity):
    latest = {}
    for a in answers(rows):
        if a["entity"] == entity and a["window_no"] is None:
            if a["filial_id"] not in latest or a["run_date"] > latest[a["filial_id"]]["run_date"]:
                latest[a["filial_id"]] = a
    return latest


def orphan_order_customers(rows, docs):
    snap = latest_snapshot(rows, "legal_person")
    ids = {f: {r["rec"].get("legal_person_id") for r in records([a])} for f, a in snap.items()}
    counts = defaultdict(int)
    for d in current_orders(docs):
        if d["person_id"] is not None and d["person_id"] not in ids.get(d["filial_id"], set()):
            counts[(d["filial_id"], d["person_id"])] += 1
    return [(*k, n) for k, n in counts.items()]


def legal_person_history(rows):
    by_filial = defaultdict(dict)
    for a in answers(rows):
        if a["entity"] == "legal_person" and a["window_no"] is None:
            by_filial[a["filial_id"]][a["run_date"]] = a
    out = []
    for f, runs in by_filial.items():
        open_versions = {}
        for run in sorted(runs):
            people = {}
            for r in records([runs[run]]):
                people[r["rec"].get("legal_person_id")] = r["rec"]
            for pid in list(open_versions):
                v = open_versions[pid]
                if pid not in people or people[pid] != v["rec"]:
                    out.append((f, pid, v["from"], run, v["rec"].get("name"), v["rec"].get("state")))
                    del open_versions[pid]
            for pid, rec in people.items():
                if pid not in open_versions:
                    open_versions[pid] = {"from": run, "rec": rec}
        out += [(f, pid, v["from"], None, v["rec"].get("name"), v["rec"].get("state")) for pid, v in open_versions.items()]
    return out


def product_price_changes(rows):
    by_filial = defaultdict(dict)
    for a in answers(rows):
        if a["entity"] == "product_price" and a["window_no"] is None:
            by_filial[a["filial_id"]][a["run_date"]] = a
    out = []
    for f, runs in by_filial.items():
        last = {}
        for run in sorted(runs):
            prices = {}
            for r in records([runs[run]]):
                for p in r["rec"].get("prices") or []:
                    if isinstance(p, dict):
                        prices[(r["rec"].get("product_id"), p.get("price_type_id"))] = p.get("price")
            for k, price in prices.items():
                if k not in last or last[k] != price:
                    out.append((f, k[0], k[1], run, last.get(k), price))
                last[k] = price
    return out


def product_group_paths(rows):
    out = []
    for f, a in latest_snapshot(rows, "product_group").items():
        groups = {}
        for r in records([a]):
            if r["rec"].get("product_group_id") is not None:
                groups[r["rec"]["product_group_id"]] = r["rec"]
        for gid in groups:
            chain, cur, ok = [], gid, True
            while True:
                if cur in chain:
                    ok = False
                    break
                chain.append(cur)
                parent = groups[cur].get("parent_id")
                if parent is None or parent not in groups:
                    break
                cur = parent
            if ok:
                names = [groups[g].get("name") for g in reversed(chain)]
                path = " / ".join(n for n in names if n is not None)
                out.append((f, gid, len(chain) - 1, chain[-1], path))
            else:
                out.append((f, gid, None, None, None))
    return out


def leaf_paths(rec, prefix=""):
    for k, v in rec.items():
        p = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield from leaf_paths(v, p)
        else:
            yield p, v


def normalize_field_names(rows, order_paths):
    paths = defaultdict(set)
    for r in records(answers(rows)):
        paths[r["entity"]].update(p for p, _ in leaf_paths(r["rec"]))
    paths["order"].update(order_paths)
    out = []
    for e, ps in paths.items():
        names = defaultdict(int)
        for p in ps:
            names[re.sub(r"[ \-.]", "_", p.lower())] += 1
        out += [(e, p, re.sub(r"[ \-.]", "_", p.lower()), names[re.sub(r"[ \-.]", "_", p.lower())] > 1) for p in ps]
    return out


def scalar_array_fields(rows, docs):
    stats = defaultdict(lambda: [False, False, 0])
    for r in records(answers(rows)):
        for p, v in leaf_paths(r["rec"]):
            if isinstance(v, list):
                s = stats[(r["entity"], p)]
                s[0] = True
                s[1] |= any(isinstance(x, dict) for x in v)
                s[2] += len(v) > 0
    seen = set()
    for d in docs:
        k = (d["filial_id"], d["run_date"], d["window_no"], d["pos"])
        if k in seen:
            continue
        seen.add(k)
        for p in ("products", "tags"):
            v = d[p]
            if isinstance(v, list):
                s = stats[("order", p)]
                s[0] = True
                s[1] |= any(isinstance(x, dict) for x in v)
                s[2] += len(v) > 0
    return [(e, p, n) for (e, p), (arr, obj, n) in stats.items() if arr and not obj]


def nearest_rank(values, q):
    import math as _m
    s = sorted(values)
    return s[max(0, _m.ceil(q * len(s)) - 1)]


def current_active_lines(docs):
    return [(d, x) for d in current_orders(docs) if active(d["state"]) for x in order_lines(d)]


def sync_counts(rows, entity, dated, scope_first=True):
    """Rows of the root and its direct object-array children after the daily sync's cleaning."""
    run = max(r["run_date"] for r in rows)
    recs = [r for r in records([a for a in answers(rows) if a["entity"] == entity and a["run_date"] == run])]
    by_filial = defaultdict(list)
    for r in recs:
        by_filial[r["filial_id"]].append(r)
    kept_all = []
    for f, rs in by_filial.items():
        rs.sort(key=lambda r: (r["window_no"] or 0, r["pos"]))
        if dated and rs:
            cands = [f"{entity}_id", "order_id", "deal_id", "id", "code"]
            key = next((c for c in cands if c in rs[0]["rec"]), None)
            seen, kept = set(), []
            for r in rs:
                v = ("k", jtext(r["rec"].get(key))) if key else ("r", json.dumps(r["rec"], separators=(",", ":")))
                if v not in seen:
                    seen.add(v)
                    kept.append(r)
            rs = kept
        if any(active(r["rec"].get("state")) for r in rs):
            rs = [r for r in rs if active(r["rec"].get("state"))]
        key = next((c for c in (f"{entity}_id", "id") if any(c in r["rec"] for r in rs)), None)
        if key:
            last = {}
            for r in rs:
                last[jtext(r["rec"].get(key))] = r
            rs = sorted(last.values(), key=lambda r: (r["window_no"] or 0, r["pos"]))
        kept_all += rs
    counts = {entity: len(kept_all)}
    for r in kept_all:
        for k, v in r["rec"].items():
            if isinstance(v, list):
                n = sum(isinstance(x, dict) for x in v)
                if n:
                    counts[f"{entity}_{k}"] = counts.get(f"{entity}_{k}", 0) + n
    return {k: v for k, v in counts.items() if v}


def orders_of_inactive_customers(rows, docs):
    states = {}
    for f, a in latest_snapshot(rows, "legal_person").items():
        for r in records([a]):
            pid = r["rec"].get("legal_person_id")
            if pid is not None:
                states[(f, pid)] = r["rec"].get("state")
    agg = {}
    for d in current_orders(docs):
        k = (d["filial_id"], d["person_id"])
        if active(d["state"]) and d["person_id"] is not None and k in states and not active(states[k]):
            n, c = agg.get(k, (0, 0))
            agg[k] = (n + 1, c + sum(cents(x["amount"]) for x in order_lines(d)))
    return [(f, p, states[(f, p)], n, c) for (f, p), (n, c) in agg.items()]
