"""Each job equals its DuckDB statement on the sample logs and on the odd logs
(nulls, NaN, repeated rows and keys)."""

import pytest

from sqlcheck import compare, duckdb_rows, spark_rows
from tidemark.plans import assembly, codecs, codecs_sql, erasure, events, events_sql, history, history_sql, payments, payments_sql, risk
from tidemark.streaming import jobs as streams

TABLES = ["payments", "account_log", "parents", "children", "messages"]

CASES = {
    "latest_payments": (payments.latest_payments, payments_sql.LATEST_PAYMENTS_SQL),
    "latest_accounts": (payments.latest_accounts, payments_sql.LATEST_ACCOUNTS_SQL),
    "account_balances": (payments.account_balances, payments_sql.ACCOUNT_BALANCES_SQL),
    "large_payment_balances": (payments.large_payment_balances, payments_sql.LARGE_PAYMENT_BALANCES_SQL),
    "payments_with_accounts": (payments.payments_with_accounts, payments_sql.PAYMENTS_WITH_ACCOUNTS_SQL),
    "payments_by_lastname": (payments.payments_by_lastname, payments_sql.PAYMENTS_BY_LASTNAME_SQL),
    "city_totals": (payments.city_totals, payments_sql.CITY_TOTALS_SQL),
    "large_payments": (payments.large_payments, payments_sql.LARGE_PAYMENTS_SQL),
    "rounded_payments": (payments.rounded_payments, payments_sql.ROUNDED_PAYMENTS_SQL),
    "routed_payments": (payments.routed_payments, payments_sql.ROUTED_PAYMENTS_SQL),
    "card_type_counts": (payments.card_type_counts, payments_sql.CARD_TYPE_COUNTS_SQL),
    "account_totals": (payments.account_totals, payments_sql.ACCOUNT_TOTALS_SQL),
    "routed_account_totals": (payments.routed_account_totals, payments_sql.ROUTED_ACCOUNT_TOTALS_SQL),
    "account_totals_per_minute": (payments.account_totals_per_minute, payments_sql.ACCOUNT_TOTALS_PER_MINUTE_SQL),
    "account_card_consistency": (payments.account_card_consistency, payments_sql.ACCOUNT_CARD_CONSISTENCY_SQL),
    "corrected_payments": (payments.corrected_payments, payments_sql.CORRECTED_PAYMENTS_SQL),
    "late_dropped_payments": (payments.late_dropped_payments, payments_sql.LATE_DROPPED_PAYMENTS_SQL),
    "card_type_counts_per_minute": (payments.card_type_counts_per_minute,
                                    payments_sql.CARD_TYPE_COUNTS_PER_MINUTE_SQL),
    "card_type_totals_per_minute": (payments.card_type_totals_per_minute,
                                    payments_sql.CARD_TYPE_TOTALS_PER_MINUTE_SQL),
    "windowed_count_keys": (payments.windowed_count_keys, payments_sql.WINDOWED_COUNT_KEYS_SQL),
    "round_cents": (payments.round_cents_job, payments_sql.ROUND_CENTS_SQL),
    "account_total_history": (None, payments_sql.ACCOUNT_TOTAL_HISTORY_SQL),
    "card_type_count_history": (None, payments_sql.CARD_TYPE_COUNT_HISTORY_SQL),
    "parents_with_children": (events.parents_with_children, events_sql.PARENTS_WITH_CHILDREN_SQL),
    "time_bucket_pairs": (events.time_bucket_pairs, events_sql.TIME_BUCKET_PAIRS_SQL),
    "child_stats_in_window": (events.child_stats_in_window, events_sql.CHILD_STATS_IN_WINDOW_SQL),
    "child_stats_in_window_exact": (events.child_stats_in_window_exact, events_sql.CHILD_STATS_IN_WINDOW_EXACT_SQL),
    "child_stats_all_parents": (events.child_stats_all_parents, events_sql.CHILD_STATS_ALL_PARENTS_SQL),
    "event_rate_histogram": (events.event_rate_histogram, events_sql.EVENT_RATE_HISTOGRAM_SQL),
    "event_rate_histogram_all": (events.event_rate_histogram_all, events_sql.EVENT_RATE_HISTOGRAM_ALL_SQL),
    "union_tagged_events": (events.union_tagged_events, events_sql.UNION_TAGGED_EVENTS_SQL),
    "child_count_mismatch": (events.child_count_mismatch, events_sql.CHILD_COUNT_MISMATCH_SQL),
    "orphan_children": (events.orphan_children, events_sql.ORPHAN_CHILDREN_SQL),
    "hot_parent_keys": (events.hot_parent_keys, events_sql.HOT_PARENT_KEYS_SQL),
    "recent_parents": (events.recent_parents, events_sql.RECENT_PARENTS_SQL),
    "adjusted_parent_times": (events.adjusted_parent_times, events_sql.ADJUSTED_PARENT_TIMES_SQL),
    "parent_content_mismatch": (events.parent_content_mismatch, events_sql.PARENT_CONTENT_MISMATCH_SQL),
    "avro_payment_round_trip": (codecs.avro_payment_round_trip, codecs_sql.AVRO_PAYMENT_ROUND_TRIP_SQL),
    "tap_payment_metrics": (codecs.tap_payment_metrics, codecs_sql.TAP_PAYMENT_METRICS_SQL),
    "redelivered_records": (codecs.redelivered_records, codecs_sql.REDELIVERED_RECORDS_SQL),
    "metadata_archive": (streams.metadata_archive, codecs_sql.METADATA_ARCHIVE_SQL),
    "ingest_payments": (streams.ingest_payments, codecs_sql.INGEST_PAYMENTS_SQL),
    "payment_correction_deltas": (history.payment_correction_deltas, history_sql.PAYMENT_CORRECTION_DELTAS_SQL),
    "account_activity_sessions": (history.account_activity_sessions, history_sql.ACCOUNT_ACTIVITY_SESSIONS_SQL),
    "parent_completion_latency": (history.parent_completion_latency, history_sql.PARENT_COMPLETION_LATENCY_SQL),
    "account_balance_history": (history.account_balance_history, history_sql.ACCOUNT_BALANCE_HISTORY_SQL),
    "account_balances_additive": (None, history_sql.ACCOUNT_BALANCES_ADDITIVE_SQL),
    "account_payment_changes": (None, history_sql.ACCOUNT_PAYMENT_CHANGES_SQL),
    "account_history": (history.account_history, history_sql.ACCOUNT_HISTORY_SQL),
    "payments_with_account_at_time": (history.payments_with_account_at_time,
                                      history_sql.PAYMENTS_WITH_ACCOUNT_AT_TIME_SQL),
    "daily_account_ledger": (history.daily_account_ledger, history_sql.DAILY_ACCOUNT_LEDGER_SQL),
    "accounts_linked_by_card": (history.accounts_linked_by_card, history_sql.ACCOUNTS_LINKED_BY_CARD_SQL),
    "assembled_parent_events": (assembly.assembled_parent_events, assembly.ASSEMBLED_PARENT_EVENTS_SQL),
    "erase_closed_accounts": (erasure.erase_closed_accounts, erasure.ERASE_CLOSED_ACCOUNTS_SQL),
    "payment_risk_features": (risk.payment_risk_features, risk.PAYMENT_RISK_FEATURES_SQL),
    "late_arrivals": (history.late_arrivals, history_sql.LATE_ARRIVALS_SQL),
}


def _job(name):
    job, sql = CASES[name]
    if job is None:
        from tidemark.plans import changes
        job = getattr(changes, name)
    return job, sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_statement(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    job, sql = _job(name)
    problems = compare(spark_rows(job(spark, base)), duckdb_rows(sql, base, TABLES))
    assert not problems, "\n".join(problems)
