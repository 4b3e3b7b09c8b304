"""Command line: run one job over stored logs and write its result.

    python -m tidemark list
    python -m tidemark run account_balances --logs /data/logs --out /data/out

Batch jobs write their result as Parquet to ``<out>/<output name>`` (the
name of the output log the job feeds, such as ``sum-transactions-per-account``),
which must not exist yet, as nothing is ever overwritten. Jobs that feed a
message log append to it. For a stream, ``--out`` receives a copy of its
present result in a new folder per run.
Stream jobs keep their checkpoints and outputs below ``spark.checkpoint.dir``
and are restartable: run the same command again to resume.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from tidemark.plans import assembly, changes, codecs, erasure, events, history, payments, risk
from tidemark.session import shared_root
from tidemark.sources.logs import read_log
from tidemark.streaming import jobs as streams
from tidemark.streaming import event_joins, offset_log, stateful

# Job name -> (function of (spark, logs folder), name of the output it feeds).
JOBS = {
    "latest_payments": (payments.latest_payments, "payments-table"),
    "latest_accounts": (payments.latest_accounts, "accounts-table"),
    "account_balances": (payments.account_balances, "sum-transactions-per-account"),
    "account_balances_additive": (changes.account_balances_additive, "sum-transactions-per-account"),
    "large_payment_balances": (payments.large_payment_balances, "large-transactions-per-account"),
    "payments_with_accounts": (payments.payments_with_accounts, "joined-transactions"),
    "payments_by_lastname": (payments.payments_by_lastname, "filtered-join"),
    "city_totals": (payments.city_totals, "city-totals"),
    "large_payments": (payments.large_payments, "filtered-transactions"),
    "rounded_payments": (payments.rounded_payments, "rounded-transactions"),
    "routed_payments": (payments.routed_payments, "routed-transactions"),
    "card_type_counts": (payments.card_type_counts, "grouped-transactions"),
    "account_totals": (payments.account_totals, "total-of-transactions"),
    "routed_account_totals": (payments.routed_account_totals, "routed-totals"),
    "account_totals_per_minute": (payments.account_totals_per_minute, "totals-per-minute"),
    "account_card_consistency": (payments.account_card_consistency, "card-consistency"),
    "corrected_payments": (payments.corrected_payments, "corrected-transactions"),
    "late_dropped_payments": (payments.late_dropped_payments, "late-transactions"),
    "card_type_counts_per_minute": (payments.card_type_counts_per_minute, "transactions-last-minute"),
    "card_type_totals_per_minute": (payments.card_type_totals_per_minute, "revenue-per-minute"),
    "windowed_count_keys": (payments.windowed_count_keys, "transactions-last-minute-keyed"),
    "distinct_accounts_per_minute_approx": (payments.distinct_accounts_per_minute_approx, "accounts-per-minute"),
    "round_cents": (payments.round_cents_job, "rounded-cents"),
    "account_payment_changes": (changes.account_payment_changes, "join-changes"),
    "account_total_history": (changes.account_total_history, "total-history"),
    "card_type_count_history": (changes.card_type_count_history, "count-history"),
    "parents_with_children": (events.parents_with_children, "parents-with-children"),
    "time_bucket_pairs": (events.time_bucket_pairs, "time-bucket-pairs"),
    "child_stats_in_window": (events.child_stats_in_window, "child-stats"),
    "child_stats_in_window_exact": (events.child_stats_in_window_exact, "child-stats-exact"),
    "child_stats_all_parents": (events.child_stats_all_parents, "child-stats-all"),
    "event_rate_histogram": (events.event_rate_histogram, "event-rate"),
    "event_rate_histogram_all": (events.event_rate_histogram_all, "event-rate-all"),
    "union_tagged_events": (events.union_tagged_events, "tagged-events"),
    "child_count_mismatch": (events.child_count_mismatch, "child-count-mismatch"),
    "orphan_children": (events.orphan_children, "orphan-children"),
    "hot_parent_keys": (events.hot_parent_keys, "hot-parent-keys"),
    "recent_parents": (events.recent_parents, "recent-parents"),
    "adjusted_parent_times": (events.adjusted_parent_times, "adjusted-parent-times"),
    "parent_content_mismatch": (events.parent_content_mismatch, "parent-content-mismatch"),
    "child_lag_quantiles": (events.child_lag_quantiles, "child-lag-quantiles"),
    "decode_demo_messages": (codecs.decode_demo_messages, "decoded-messages"),
    "publish_payment_messages": (codecs.publish_payment_messages, "payment-messages"),
    "encode_parent_messages": (codecs.encode_parent_messages, "parent-messages"),
    "redelivered_records": (codecs.redelivered_records, "redelivered-records"),
    "tap_payment_metrics": (codecs.tap_payment_metrics, "tapped-payments"),
    "avro_payment_round_trip": (codecs.avro_payment_round_trip, None),
    "metadata_archive": (streams.metadata_archive, None),
    "ingest_payments": (streams.ingest_payments, None),
    "upsert_payment_table": (streams.upsert_payment_table, None),
    "upsert_account_table": (streams.upsert_account_table, None),
    "stream_large_payments": (streams.stream_large_payments, None),
    "stream_rounded_payments": (streams.stream_rounded_payments, None),
    "stream_routed_payments": (streams.stream_routed_payments, None),
    "stream_card_type_counts": (streams.stream_card_type_counts, None),
    "stream_account_totals": (streams.stream_account_totals, None),
    "stream_event_rate_histogram": (streams.stream_event_rate_histogram, None),
    "stream_decode_demo_messages": (streams.stream_decode_demo_messages, None),
    "stream_card_type_counts_per_minute": (stateful.stream_card_type_counts_per_minute, None),
    "stream_account_balances": (stateful.stream_account_balances, None),
    "stream_account_balances_additive": (stateful.stream_account_balances_additive, None),
    "stream_payments_by_lastname": (stateful.stream_payments_by_lastname, None),
    "stream_child_stats_in_window": (event_joins.stream_child_stats_in_window, None),
    "stream_parents_with_children": (event_joins.stream_parents_with_children, None),
    "stream_adjusted_parent_times": (stateful.stream_adjusted_parent_times, None),
    "payment_correction_deltas": (history.payment_correction_deltas, "correction-deltas"),
    "account_activity_sessions": (history.account_activity_sessions, "account-sessions"),
    "account_balance_history": (history.account_balance_history, "balance-history"),
    "parent_completion_latency": (history.parent_completion_latency, "parent-completion"),
    "late_arrivals": (history.late_arrivals, "late-arrivals"),
    "account_history": (history.account_history, "account-history"),
    "payments_with_account_at_time": (history.payments_with_account_at_time, "transactions-with-account-at-time"),
    "account_balance_history_current": (history.account_balance_history_current, "current-balance-history"),
    "daily_account_ledger": (history.daily_account_ledger, "daily-ledger"),
    "accounts_linked_by_card": (history.accounts_linked_by_card, "linked-accounts"),
    "event_feed_report": (codecs.event_feed_report, "event-feed-report"),
    "assembled_parent_events": (assembly.assembled_parent_events, "assembled-events"),
    "erase_closed_accounts": (erasure.erase_closed_accounts, "erased-accounts"),
    "payment_risk_features": (risk.payment_risk_features, "risk-features"),
    "mirror_event_feed": (offset_log.mirror_event_feed, None),
}

# Jobs that add messages to an output log.
APPENDING = ("large_payments", "rounded_payments", "publish_payment_messages")


def run_job(spark, name: str, logs: str, out: str | None, work: str | None = None) -> None:
    """Run one job; a stream keeps its progress in ``work`` and resumes from there."""
    job, output = JOBS[name]
    target = f"{out}/{output or name}"
    observed = []
    if "work" in inspect.signature(job).parameters:
        result = job(spark, logs, work=work or f"{shared_root(spark)}/tidemark/jobs/{name}")
        target += f"/{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}"
    elif out and "out" in inspect.signature(job).parameters:    # such a job writes its own files
        job(spark, logs, out=target)
        return
    elif name == "decode_demo_messages" and out:
        # One pass stores parents, children and, with the raw body, the quarantine.
        codecs.write_sorted_messages(read_log(spark, logs, "messages", distinct=False), target)
        return
    elif name == "tap_payment_metrics":
        result = job(spark, logs, report=observed.append)
    else:
        result = job(spark, logs)
    if out is None:
        result.show(20, truncate=False)
        return
    writer = result.write.mode("append" if name in APPENDING else "errorifexists")
    if name == "routed_payments":
        writer = writer.partitionBy("route")
    writer.parquet(target)
    for metrics in observed:
        print(metrics.get)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--logs", required=True, help="folder holding payments, account_log, parents, children, messages")
    run.add_argument("--out", help="folder for the job's output; printed when omitted")
    run.add_argument("--work", help="folder for a stream's progress and state, by default one per job "
                                    "below spark.checkpoint.dir; the same folder resumes the stream")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, (job, output) in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:38s} {doc}")
        return 0
    from tidemark.session import build_session

    spark = build_session()
    run_job(spark, args.job, args.logs, args.out, args.work)
    return 0


if __name__ == "__main__":
    sys.exit(main())
