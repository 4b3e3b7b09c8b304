"""Brute-force replays of the changing payment-account join, message by message.

They state the rules in the plainest way (a loop over the merged logs with two
dictionaries) and serve as the expected results for the distributed jobs.
"""

from __future__ import annotations

import math
from collections import defaultdict

ACCOUNT_VALUES = ("surname", "lastname", "street", "city")


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["partition_id"], r["log_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def merged(payments, accounts):
    """Both logs in merged order: time, account log first, partition, offset."""
    msgs = [("A", r) for r in _distinct(accounts)] + [("P", r) for r in _distinct(payments)]
    return sorted(msgs, key=lambda m: (m[1]["ts"], 0 if m[0] == "A" else 1,
                                       m[1]["partition_id"], m[1]["log_offset"]))


def replay(payments, accounts):
    """Yield (kind, message, changes, emissions) per message.

    changes are the emitted and removed pairs; emissions are what an additive sum adds.
    """
    acct, pay = {}, {}
    live = defaultdict(set)
    changes, emissions = [], []
    for kind, m in merged(payments, accounts):
        if kind == "A":
            a = m["accountId"]
            trig = ("account_log", m["partition_id"], m["log_offset"])
            if m["deleted"]:
                if a in acct:
                    for pid in sorted(live[a]):
                        changes.append(trig + (pid, None, None, None, None, None, None, None, None, True))
                acct.pop(a, None)
            else:
                acct[a] = {c: m[c] for c in ACCOUNT_VALUES}
                for pid in sorted(live[a]):
                    p = pay[pid]
                    row = (pid, a, *[acct[a][c] for c in ACCOUNT_VALUES], p["cardNumber"], p["cardType"], p["amount"])
                    changes.append(trig + row + (False,))
                    emissions.append((a, p["amount"], dict(acct[a])))
        else:
            pid = m["id"]
            trig = ("payments", m["partition_id"], m["log_offset"])
            old = pay.get(pid)
            had_pair = old is not None and old["accountId"] in acct
            if old is not None:
                live[old["accountId"]].discard(pid)
                del pay[pid]
            new_pair = None
            if not m["deleted"]:
                pay[pid] = m
                if m["accountId"] is not None:
                    live[m["accountId"]].add(pid)
                if m["accountId"] in acct:
                    a = m["accountId"]
                    new_pair = (pid, a, *[acct[a][c] for c in ACCOUNT_VALUES], m["cardNumber"], m["cardType"], m["amount"])
                    emissions.append((a, m["amount"], dict(acct[a])))
            if new_pair is not None:
                changes.append(trig + new_pair + (False,))
            elif had_pair:
                changes.append(trig + (pid, None, None, None, None, None, None, None, None, True))
    return changes, emissions


def additive_balances(payments, accounts):
    from decimal import Decimal

    _, emissions = replay(payments, accounts)
    total, last = {}, {}
    for a, amount, account in emissions:
        ok = amount is not None and not (isinstance(amount, float) and math.isnan(amount))
        total[a] = total.get(a, Decimal(0)) + (Decimal(repr(amount)) if ok else Decimal(0))
        last[a] = account
    return [(a, *[last[a][c] for c in ACCOUNT_VALUES], float(total[a])) for a in total]


def balance_history(payments, accounts):
    """Per payment message, each affected account's live sum and count after it."""
    from decimal import Decimal

    pay = {}
    total = defaultdict(lambda: Decimal(0))
    count = defaultdict(int)

    def usable(m):
        a = m["amount"]
        return a is not None and not (isinstance(a, float) and math.isnan(a))

    rows = []
    for kind, m in merged(payments, accounts):
        if kind != "P":
            continue
        touched = []
        old = pay.pop(m["id"], None)
        if old is not None and old["accountId"] is not None:
            total[old["accountId"]] -= Decimal(repr(old["amount"])) if usable(old) else 0
            count[old["accountId"]] -= 1
            touched.append(old["accountId"])
        if not m["deleted"]:
            pay[m["id"]] = m
            if m["accountId"] is not None:
                total[m["accountId"]] += Decimal(repr(m["amount"])) if usable(m) else 0
                count[m["accountId"]] += 1
                touched.append(m["accountId"])
        for a in dict.fromkeys(touched):
            rows.append((a, m["ts"], m["partition_id"], m["log_offset"], float(total[a]), count[a]))
    return rows


def current_balance_history(payments, accounts):
    """Per message and account it concerns, the balance of the account's current payments after it."""
    from decimal import Decimal

    def place(m):
        return m["log_offset"], m["partition_id"]

    pay, acct, rows = {}, {}, []
    for kind, m in merged(payments, accounts):
        concerned, table, key = {m["accountId"]}, acct, m["accountId"]
        if kind == "P":
            table, key = pay, m["id"]
            if key in pay and not pay[key]["deleted"]:
                concerned.add(pay[key]["accountId"])
        if key not in table or place(m) > place(table[key]):
            table[key] = m
        for a in concerned - {None}:
            amounts = [Decimal(repr(p["amount"])) for p in pay.values()
                       if p["accountId"] == a and not p["deleted"] and p["amount"] is not None and not math.isnan(p["amount"])]
            known = a in acct and not acct[a]["deleted"]
            rows.append((a, "account_log" if kind == "A" else "payments", m["partition_id"], m["log_offset"], m["ts"],
                         float(sum(amounts)) if known and amounts else None))
    return rows
