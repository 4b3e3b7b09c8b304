"""DuckDB SQL statements of the message-level jobs, over the stored
logs registered as views under their table names."""

from tidemark.plans.payments_sql import _PAYMENT_MESSAGES

METADATA_ARCHIVE_SQL = """WITH
m AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY topic, partition_id, log_offset) = 1),
t AS (SELECT *, TRY(decode(body)) AS s FROM m WHERE topic = 'demo'),
u AS (SELECT *, CASE WHEN starts_with(s, chr(65279)) THEN substr(s, 2) ELSE s END AS j FROM t)
SELECT {'topic': topic, 'partition': partition_id, 'offset': log_offset,
        'key': TRY(decode(message_key)), 'enqueued_time': enqueued_time} AS myEHPropertiesRecord
FROM u WHERE j IS NOT NULL AND json_valid(j) AND json_type(j::JSON) = 'OBJECT'"""

INGEST_PAYMENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset, deleted FROM p
WHERE id IS NOT NULL AND (
  (deleted AND accountId IS NULL AND cardNumber IS NULL AND cardType IS NULL AND amount IS NULL)
  OR (NOT deleted AND accountId IS NOT NULL AND cardNumber IS NOT NULL AND cardType IS NOT NULL
      AND amount IS NOT NULL AND isfinite(amount) AND amount BETWEEN 0 AND 1001))"""

AVRO_PAYMENT_ROUND_TRIP_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, accountId, cardNumber, cardType, amount, deleted, ts, partition_id, log_offset FROM p"""

TAP_PAYMENT_METRICS_SQL = """SELECT id, accountId, cardNumber, cardType, amount, deleted, ts, partition_id, log_offset
FROM payments"""

REDELIVERED_RECORDS_SQL = """
SELECT 'payments' AS source, 'payments' AS topic, partition_id, log_offset, count(*) AS copies
FROM payments GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'account_log', 'account_log', partition_id, log_offset, count(*) FROM account_log GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'parents', 'parents', partition_id, log_offset, count(*) FROM parents GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'children', 'children', partition_id, log_offset, count(*) FROM children GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'messages', topic, partition_id, log_offset, count(*) FROM messages GROUP BY ALL HAVING count(*) >= 2"""
