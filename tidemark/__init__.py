"""tidemark: keyed event logs and their history as Spark DataFrame jobs.

The package turns decoded message logs (a payment changelog, an account
changelog, a parent/child event feed and its raw envelopes) into tables:
latest-value views, foreign-key joins and their change streams, running and
windowed aggregates with per-partition late-data rules, bucketed time joins,
and JSON / Avro codecs.  Every job is a DataFrame plan; batch and Structured
Streaming forms share the same operators.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session", "schemas"]
