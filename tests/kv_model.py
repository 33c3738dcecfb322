"""A one-command-at-a-time model of the key-value store, for checking the Spark jobs.

It applies the snapshot, then every command in ``seq`` order, exactly as the
rules read; it is deliberately simple and slow.
"""

from __future__ import annotations

import re

INT64_MAX = 2**63 - 1
INT64_MIN = -(2**63)
_INT = re.compile(r"-?[0-9]+")


def as_int(text):
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if INT64_MIN <= v <= INT64_MAX else None


def replay(snapshot, commands, lifetimes: bool):
    """Final store and failures.

    ``snapshot``: iterable of (key, field, value, expires_at); ``commands``:
    iterable of (seq, ts, op, key, field, arg) with ts as epoch microseconds
    and expires_at likewise. Returns (store, deadlines, errors, clock) where
    store maps key -> ("string", value) or ("hash", {field: value}).
    """
    store: dict = {}
    deadline: dict = {}
    for key, field, value, expires_at in snapshot:
        if field is None:
            store[key] = ("string", value)
        else:
            store.setdefault(key, ("hash", {}))[1][field] = value
        if expires_at is not None:
            deadline[key] = expires_at
    errors = []
    seen = set()
    clock = None
    for seq, ts, op, key, field, arg in sorted(commands, key=lambda c: c[0]):
        if seq in seen:
            continue
        seen.add(seq)
        op = (op or "").upper()
        if lifetimes:
            clock = ts if clock is None else max(clock, ts)
            for k in [k for k, d in deadline.items() if d <= clock]:
                store.pop(k, None)
                deadline.pop(k, None)
        kind, cur = store.get(key, (None, None))
        if op == "SET":
            store[key] = ("string", arg)
            deadline.pop(key, None)
        elif op == "DEL":
            store.pop(key, None)
            deadline.pop(key, None)
        elif op == "INCRBY":
            inc = as_int(arg)
            if inc is None:
                errors.append((seq, op, key, "not_integer"))
            elif kind == "hash":
                errors.append((seq, op, key, "wrong_type"))
            else:
                base = 0 if kind is None else as_int(cur)
                if base is None:
                    errors.append((seq, op, key, "not_integer"))
                elif not INT64_MIN <= base + inc <= INT64_MAX:
                    errors.append((seq, op, key, "overflow"))
                else:
                    store[key] = ("string", str(base + inc))
        elif op in ("HSET", "HINCRBY"):
            inc = as_int(arg) if op == "HINCRBY" else 0
            if op == "HINCRBY" and inc is None:
                errors.append((seq, op, key, "not_integer"))
            elif kind == "string":
                errors.append((seq, op, key, "wrong_type"))
            elif op == "HSET":
                store.setdefault(key, ("hash", {}))[1][field] = arg
            else:
                fields = cur or {}
                base = as_int(fields[field]) if field in fields else 0
                if base is None:
                    errors.append((seq, op, key, "not_integer"))
                elif not INT64_MIN <= base + inc <= INT64_MAX:
                    errors.append((seq, op, key, "overflow"))
                else:
                    store.setdefault(key, ("hash", {}))[1][field] = str(base + inc)
        elif op == "EXPIRE":
            if not lifetimes:
                continue
            secs = as_int(arg)
            if secs is None or secs <= 0:
                errors.append((seq, op, key, "not_integer"))
            elif key in store:
                deadline[key] = ts + secs * 1_000_000
    if lifetimes and clock is not None:
        for k in [k for k, d in deadline.items() if d <= clock]:
            store.pop(k, None)
            deadline.pop(k, None)
    return store, deadline, errors, clock


def strings(store):
    return {k: v for k, (kind, v) in store.items() if kind == "string"}


def fields(store):
    return {(k, f): v for k, (kind, h) in store.items() if kind == "hash" for f, v in h.items()}
