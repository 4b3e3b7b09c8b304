"""Hand-made logs with known results for the account and event reports.  All rows are made up."""

import datetime as dt

from fixtures import accounts_frame, at, payments_frame
from tidemark import schemas
from tidemark.operators.groups import linked_groups
from tidemark.plans import codecs, history


def _utc(time):
    return time.replace(tzinfo=None) if time else None


def test_account_spans_and_details_at_the_time_of_payment(spark):
    accounts = accounts_frame(spark, [
        ("1", "Ann", "Fischer", "A", "Bern", 10), ("1", "Ann", "Fischer", "A", "Bern", 20), ("1", "Ann", "Fischer", "B", "Bern", 30),
        ("1", None, None, None, None, 40, True), ("1", "Ann", "Fischer", "B", "Bern", 50), ("1", "Ann", "Fischer", "C", "Bern", 50)])
    spans = history.account_history_of(accounts).select("street", "valid_from", "valid_to").collect()
    seconds = {at(s).replace(tzinfo=None): s for s in range(0, 60, 10)}
    assert sorted((r[0], seconds[_utc(r[1])], seconds.get(_utc(r[2]))) for r in spans) == [("A", 10, 30), ("B", 30, 40), ("C", 50, None)]
    payments = payments_frame(spark, [("p", "1", "Debit", 1.0, t) for t in (5, 10, 35, 45, 50)] + [("q", None, "Debit", 1.0, 35)])
    joined = history.payments_with_account_at_time_of(payments, accounts).orderBy("log_offset").collect()
    assert [(r["known"], r["street"]) for r in joined] == [
        (False, None), (True, "A"), (True, "B"), (False, None), (True, "C"), (False, None)]


def test_ledger_books_corrections_on_their_own_day(spark):
    day = 86_400
    payments = payments_frame(spark, [("p", "1", "Debit", 10.0, 0), ("q", "1", "Debit", 0.1, 1), ("p", "2", "Debit", 7.0, day),
                                      ("q", None, None, None, 2 * day, True)])
    rows = history.daily_account_ledger_of(payments).orderBy("accountId", "day").collect()
    first = dt.date(2024, 1, 1)
    assert [(r[0], (r[1] - first).days, *r[2:]) for r in rows] == [
        ("1", 0, 0.0, 10.1, 0.0, 10.1), ("1", 1, 10.1, 0.0, -10.0, 0.1), ("1", 2, 0.1, 0.0, -0.1, 0.0), ("2", 1, 0.0, 0.0, 7.0, 7.0)]


def test_links_cross_a_long_chain_and_a_shared_hub(spark):
    chain = [(f"{i * 37 % 101:03d}", step) for i in range(101) for step in (i, i + 1)]
    hub = [(f"hub{i}", 1000) for i in range(50)]
    groups = linked_groups(spark.createDataFrame(chain + hub + [("alone", 2000), (None, 1)], "m string, v int"), "m", "v")
    found = {r["m"]: r["group_id"] for r in groups.collect()}
    assert found == {**{m: "000" for m, _ in chain}, **{m: "hub0" for m, _ in hub}}


def test_event_feed_report_sets_bad_messages_aside(spark, tmp_path):
    bodies = [("demo", '{"id":"a","count":2}'), ("demo", '{"id":"b"}'), ("demo", '{"count":1}'), ("demo", '{"id":"c","count":"1"}'),
              ("demo-related", '{"parent_id":"a","index":0,"value":4}'), ("demo-related", '{"parent_id":"a","index":1}'),
              ("demo-related", '{"parent_id":"a","index":1}{}')]
    rows = [(None, body.encode(), topic, 0, i, at(i)) for i, (topic, body) in enumerate(bodies)]
    messages = spark.createDataFrame(rows + rows[4:5], schemas.MESSAGES)
    stored = codecs.write_sorted_messages(messages, str(tmp_path / "feed"))
    report = codecs.event_feed_report_of(stored).orderBy("log_offset").collect()
    assert [tuple(r)[1:6] for r in report] == [(0, "a", 2, 2, 4.0), (1, "b", None, 0, None)]
    rejected = stored.where("outcome = 'quarantine'").orderBy("log_offset").collect()
    assert [bytes(r["body"]).decode() for r in rejected] == [bodies[i][1] for i in (2, 3, 6)]
