"""A plain-Python, one-change-at-a-time type-2 merge, used to check the set-based one."""

from __future__ import annotations

TRACKED = ("name", "email")


def apply_sequentially(dim_rows: list[dict], update_rows: list[dict]) -> list[dict]:
    dim = [dict(r) for r in dim_rows]
    updates = {u["update_id"]: u for u in update_rows}.values()
    changes = set()
    for u in updates:
        fields = tuple(sorted(set(u["changed_fields"])))
        values = tuple(u[f] if f in fields else None for f in TRACKED)
        changes.add((u["customer_id"], u["change_date"], fields, values, u["close_date"]))
    per_key_date: dict = {}
    for ch in changes:
        per_key_date.setdefault((ch[0], ch[1]), []).append(ch)
    conflicted = {k for (k, _d), chs in per_key_date.items() if len(chs) > 1}
    by_key: dict = {}
    for ch in changes:
        if ch[0] not in conflicted:
            by_key.setdefault(ch[0], []).append(ch)

    next_sk = max((r["customer_sk"] for r in dim), default=0) + 1
    added = []
    for key, chs in by_key.items():
        candidates = [r for r in dim if r["customer_id"] == key and r["is_active"] == "Y"]
        current = max(candidates, key=lambda r: (r["effective_date"], r["customer_sk"]), default=None)
        values = {f: (current[f] if current else None) for f in TRACKED}
        for _key, date, fields, new_values, close in sorted(chs, key=lambda c: c[1]):
            proposed = dict(zip(TRACKED, new_values))
            if current is not None:
                if date <= current["effective_date"]:
                    continue
                if all(values[f] == proposed[f] for f in fields):
                    continue
                current["end_date"] = close or date
                current["is_active"] = "N"
            for f in fields:
                values[f] = proposed[f]
            version = {"customer_sk": None, "customer_id": key, **values, "effective_date": date,
                       "end_date": None, "is_active": "Y"}
            added.append(version)
            current = version
    for version in sorted(added, key=lambda v: (v["effective_date"], v["customer_id"])):
        version["customer_sk"] = next_sk
        next_sk += 1
    return dim + added


def backfill_sequentially(dim_rows: list[dict], update_rows: list[dict]) -> list[dict]:
    """Apply late changes one at a time to the version valid on their day."""
    dim = [dict(r) for r in dim_rows]
    opened = {}
    for r in dim:
        if r["is_active"] == "Y":
            opened[r["customer_id"]] = max(opened.get(r["customer_id"], r["effective_date"]), r["effective_date"])
    changes = {(u["customer_id"], u["change_date"], tuple(sorted(set(u["changed_fields"]))),
                tuple(u[f] if f in u["changed_fields"] else None for f in TRACKED)) for u in update_rows}
    late = [c for c in changes if c[0] in opened and c[1] < opened[c[0]]]
    dates = [c[:2] for c in late]
    untouched = {key for key, day in dates if dates.count((key, day)) > 1}

    next_sk = max((r["customer_sk"] for r in dim), default=0) + 1
    for key, day, fields, values in sorted((c for c in late if c[0] not in untouched), key=lambda c: (c[1], c[0])):
        new = {f: v for f, v in zip(TRACKED, values) if f in fields}
        own = [r for r in dim if r["customer_id"] == key]
        valid = [r for r in own if r["effective_date"] <= day and (r["end_date"] is None or day < r["end_date"])]
        if valid:
            old = max(valid, key=lambda r: (r["effective_date"], r["customer_sk"]))
            if all(old[f] == v for f, v in new.items()):
                continue
            added = old | new | {"effective_date": day}
            old.update(end_date=day, is_active="N")
        else:
            end = min(r["effective_date"] for r in own if r["effective_date"] > day)
            added = {"customer_id": key, "name": None, "email": None, "effective_date": day, "end_date": end,
                     "is_active": "N"} | new
        dim.append(added | {"customer_sk": next_sk})
        next_sk += 1
    return dim
