"""A one-change-at-a-time model of the user table, for checking the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

OPS = ("insert", "update", "delete")


def apply_transactions(users, changes):
    """Apply the change feed transaction by transaction, each all or nothing.

    ``users``: iterable of (id, name, nickname); ``changes``: iterable of
    (change_id, txn_id, op, id, name, nickname). Returns (table dict id ->
    (name, nickname), {txn_id: (changes, applied)}); ids given to inserts
    without one are negative placeholders, numbered in order.
    """
    table = {u[0]: (u[1], u[2]) for u in users}
    txns = defaultdict(list)
    order = []
    for c in sorted(changes, key=lambda c: c[0]):
        if c[1] not in txns:
            order.append(c[1])
        txns[c[1]].append(c)
    result = {}
    fresh = 0
    for t in order:
        rows = txns[t]
        work = dict(table)
        ok = True
        for change_id, _txn, op, uid, name, nickname in rows:
            if op not in OPS:
                ok = False
                break
            if op == "insert":
                if uid is None:
                    fresh -= 1
                    work[("new", fresh)] = (name, nickname)
                elif uid in work:
                    ok = False
                    break
                else:
                    work[uid] = (name, nickname)
            elif op == "update":
                if uid in work:
                    old = work[uid]
                    work[uid] = (name if name is not None else old[0], nickname if nickname is not None else old[1])
            else:
                if uid is not None:
                    work.pop(uid, None)
                elif name is not None:
                    for k in [k for k, v in work.items() if v[0] == name]:
                        del work[k]
        if ok:
            table = work
        result[t] = (len(rows), ok)
    return table, result
