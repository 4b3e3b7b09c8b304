"""Small hand-made logs for boundary tests.  All rows are made up for the tests;
``t`` is seconds after 2024-01-01 00:00:00 UTC."""

import datetime as dt

from tidemark import schemas

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1_000_000))


def payments_frame(spark, rows):
    """rows: (id, accountId, cardType, amount, t[, deleted[, partition, offset]]) in log order."""
    out = []
    for i, r in enumerate(rows):
        pid, acc, ctype, amount, t = r[:5]
        deleted = r[5] if len(r) > 5 else False
        part = r[6] if len(r) > 6 else 0
        off = r[7] if len(r) > 7 else i
        card = None if deleted else 4000000000000000 + sum(map(ord, acc or ""))
        out.append((pid, None if deleted else acc, card, None if deleted else ctype,
                    None if deleted else amount, deleted, at(t), part, off))
    return spark.createDataFrame(out, schemas.PAYMENTS)


def accounts_frame(spark, rows):
    """rows: (accountId, surname, lastname, street, city, t[, deleted[, partition, offset]])."""
    out = []
    for i, r in enumerate(rows):
        acc, sur, last, street, city, t = r[:6]
        deleted = r[6] if len(r) > 6 else False
        part = r[7] if len(r) > 7 else 0
        off = r[8] if len(r) > 8 else i
        vals = (None, None, None, None) if deleted else (sur, last, street, city)
        out.append((acc, *vals, deleted, at(t), part, off))
    return spark.createDataFrame(out, schemas.ACCOUNT_LOG)


def parents_frame(spark, rows):
    """rows: (id, t[, count])."""
    out = [(pid, r[2] if len(r) > 2 else 1, at(r[1]), "", at(r[1]), 0, i) for i, r in enumerate(rows) for pid in [r[0]]]
    return spark.createDataFrame(out, schemas.PARENTS)


def children_frame(spark, rows):
    """rows: (parent_id, value, t[, index])."""
    out = [(r[0], r[3] if len(r) > 3 else 0, r[1], at(r[2]), 0, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, schemas.CHILDREN)
