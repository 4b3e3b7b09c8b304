"""DuckDB SQL statements of the payment jobs, over the stored logs
registered as views under their table names.  Tests compare each job with
its statement here; the SQL spells the rule out row by row, the jobs compute
it at scale.
"""

# One row per stored payment message; copies of a message kept once.
_PAYMENT_MESSAGES = """
p AS (SELECT * FROM payments
      QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1)"""

_CURRENT = _PAYMENT_MESSAGES + """,
cp AS (SELECT * FROM p
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, partition_id DESC) = 1),
cur_p AS (SELECT * FROM cp WHERE NOT deleted),
a AS (SELECT * FROM account_log
      QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1),
ca AS (SELECT * FROM a
       QUALIFY row_number() OVER (PARTITION BY accountId ORDER BY log_offset DESC, partition_id DESC) = 1),
cur_a AS (SELECT * FROM ca WHERE NOT deleted)"""

_LATE = _PAYMENT_MESSAGES + """,
f AS (SELECT *,
             max(ts) OVER (PARTITION BY partition_id ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts,
             make_timestamp(epoch_us(ts) - (epoch_us(ts) % 60000000)) AS window_start,
             make_timestamp(epoch_us(ts) - (epoch_us(ts) % 60000000) + 60000000) AS window_end
      FROM p),
k AS (SELECT *, coalesce(window_end <= make_timestamp(epoch_us(high_ts)), false) AS late FROM f)"""

LATEST_PAYMENTS_SQL = f"""WITH {_CURRENT}
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset FROM cur_p"""

LATEST_ACCOUNTS_SQL = f"""WITH {_CURRENT}
SELECT accountId, surname, lastname, street, city, ts, partition_id, log_offset FROM cur_a"""

ACCOUNT_BALANCES_SQL = f"""WITH {_CURRENT}
SELECT a.accountId, a.surname, a.lastname, a.street, a.city,
       CAST(sum(CAST(p.amount AS DECIMAL(38,10))) AS DOUBLE) AS balance
FROM cur_p p JOIN cur_a a ON p.accountId = a.accountId
WHERE p.amount IS NOT NULL AND NOT isnan(p.amount)
GROUP BY ALL"""

LARGE_PAYMENT_BALANCES_SQL = f"""WITH {_CURRENT}
SELECT a.accountId, a.surname, a.lastname, a.street, a.city,
       CAST(sum(CAST(p.amount AS DECIMAL(38,10))) AS DOUBLE) AS balance
FROM cur_p p JOIN cur_a a ON p.accountId = a.accountId
WHERE p.amount > 500 AND NOT isnan(p.amount)
GROUP BY ALL"""

PAYMENTS_WITH_ACCOUNTS_SQL = f"""WITH {_CURRENT}
SELECT a.accountId, a.surname, a.lastname, a.street, a.city, p.id AS transactionId,
       p.cardNumber, p.cardType, p.amount
FROM cur_p p JOIN cur_a a ON p.accountId = a.accountId"""

PAYMENTS_BY_LASTNAME_SQL = PAYMENTS_WITH_ACCOUNTS_SQL + "\nWHERE a.lastname = 'Fischer'"

CITY_TOTALS_SQL = f"""WITH {_CURRENT}
SELECT a.city, CAST(sum(CAST(p.amount AS DECIMAL(38,10))) AS DOUBLE) AS total,
       count(DISTINCT a.accountId) AS accounts, count(*) AS payments
FROM cur_p p JOIN cur_a a ON p.accountId = a.accountId
WHERE p.amount IS NOT NULL AND NOT isnan(p.amount)
GROUP BY a.city"""

LARGE_PAYMENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset
FROM p WHERE NOT deleted AND amount > 500 AND NOT isnan(amount)"""

ROUNDED_PAYMENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, accountId, cardNumber, cardType,
       CASE WHEN amount IS NULL OR isnan(amount) THEN amount ELSE ceil(amount) + 0.0 END AS amount,
       ts, partition_id, log_offset
FROM p WHERE NOT deleted"""

ROUTED_PAYMENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset,
       CASE WHEN cardType = 'Debit' THEN 'debit' WHEN cardType = 'Credit' THEN 'credit'
            ELSE 'undefined' END AS route
FROM p WHERE NOT deleted"""

CARD_TYPE_COUNTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT cardType, count(*) AS count FROM p
WHERE NOT deleted AND cardType IS NOT NULL GROUP BY cardType"""

ACCOUNT_TOTALS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT accountId, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total FROM p
WHERE NOT deleted AND accountId IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY accountId"""

ROUTED_ACCOUNT_TOTALS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT CASE WHEN cardType = 'Debit' THEN 'debit' WHEN cardType = 'Credit' THEN 'credit'
            ELSE 'undefined' END AS route,
       accountId, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total, count(*) AS payments
FROM p
WHERE NOT deleted AND accountId IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY ALL"""

ACCOUNT_TOTALS_PER_MINUTE_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT accountId,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % 60000000)) AS window_start,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % 60000000) + 60000000) AS window_end,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total, count(*) AS payments
FROM p
WHERE NOT deleted AND accountId IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY ALL"""

ACCOUNT_CARD_CONSISTENCY_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT accountId, count(DISTINCT cardNumber) AS card_numbers, count(DISTINCT cardType) AS card_types
FROM p WHERE NOT deleted AND accountId IS NOT NULL
GROUP BY accountId
HAVING count(DISTINCT cardNumber) > 1 OR count(DISTINCT cardType) > 1"""

CORRECTED_PAYMENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT id, count(*) AS versions,
       arg_min_null(amount, (log_offset, partition_id)) AS first_amount,
       arg_max_null(amount, (log_offset, partition_id)) AS last_amount,
       arg_max_null(deleted, (log_offset, partition_id)) AS last_deleted
FROM p GROUP BY id HAVING count(*) >= 2"""

LATE_DROPPED_PAYMENTS_SQL = f"""WITH {_LATE}
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset, window_start, high_ts
FROM k WHERE NOT deleted AND cardType IS NOT NULL AND late"""

CARD_TYPE_COUNTS_PER_MINUTE_SQL = f"""WITH {_LATE}
SELECT cardType, window_start, window_end, count(*) AS count
FROM k WHERE NOT deleted AND cardType IS NOT NULL AND NOT late
GROUP BY ALL"""

CARD_TYPE_TOTALS_PER_MINUTE_SQL = f"""WITH {_LATE}
SELECT cardType, window_start, window_end, count(*) AS count,
       coalesce(CAST(sum(CASE WHEN amount IS NOT NULL AND NOT isnan(amount)
                              THEN CAST(amount AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS total
FROM k WHERE NOT deleted AND cardType IS NOT NULL AND NOT late
GROUP BY ALL"""

WINDOWED_COUNT_KEYS_SQL = f"""WITH {_LATE}
SELECT cardType, window_start, window_end, count(*) AS count,
       encode(cardType) || unhex(lpad(to_hex(epoch_ms(window_start)), 16, '0')) AS message_key
FROM k WHERE NOT deleted AND cardType IS NOT NULL AND NOT late
GROUP BY ALL"""

ROUND_CENTS_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT partition_id, log_offset, amount,
       CASE WHEN isnan(amount) THEN amount ELSE floor(amount * 100.0 + 0.5) / 100.0 END AS rounded
FROM p WHERE amount IS NOT NULL"""

ACCOUNT_TOTAL_HISTORY_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT accountId, partition_id, log_offset, ts,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) OVER (PARTITION BY accountId ORDER BY ts, partition_id, log_offset
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total
FROM p WHERE NOT deleted AND accountId IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)"""

CARD_TYPE_COUNT_HISTORY_SQL = f"""WITH {_PAYMENT_MESSAGES}
SELECT cardType, partition_id, log_offset, ts,
       count(*) OVER (PARTITION BY cardType ORDER BY ts, partition_id, log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM p WHERE NOT deleted AND cardType IS NOT NULL"""
