"""DuckDB SQL statements of the history jobs, over the stored logs
registered as views under their table names."""

from tidemark.plans.events_sql import _MESSAGES
from tidemark.plans.payments_sql import _PAYMENT_MESSAGES

PAYMENT_CORRECTION_DELTAS_SQL = f"""WITH {_PAYMENT_MESSAGES},
v AS (SELECT *, lag(accountId) OVER w AS previous_accountId, lag(amount) OVER w AS previous_amount,
             lag(deleted) OVER w AS previous_deleted, row_number() OVER w AS n
      FROM p WINDOW w AS (PARTITION BY id ORDER BY log_offset, partition_id))
SELECT id, partition_id, log_offset, previous_accountId, accountId, previous_amount, amount,
       CASE WHEN amount IS NULL OR isnan(amount) OR previous_amount IS NULL OR isnan(previous_amount) THEN NULL
            ELSE CAST(CAST(amount AS DECIMAL(38,10)) - CAST(previous_amount AS DECIMAL(38,10)) AS DOUBLE) END
         AS amount_change,
       accountId IS DISTINCT FROM previous_accountId AS moved, previous_deleted, deleted
FROM v WHERE n > 1"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = f"""WITH {_PAYMENT_MESSAGES},
l AS (SELECT *, lag(ts) OVER (PARTITION BY accountId ORDER BY ts, partition_id, log_offset) AS prev_ts
      FROM p WHERE NOT deleted AND accountId IS NOT NULL),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 END AS s FROM l),
n AS (SELECT *, count(s) OVER (PARTITION BY accountId ORDER BY ts, partition_id, log_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT accountId, session, min(ts) AS session_start, max(ts) AS session_end, count(*) AS payments,
       coalesce(CAST(sum(CASE WHEN amount IS NOT NULL AND NOT isnan(amount)
                              THEN CAST(amount AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS total
FROM n GROUP BY accountId, session"""

PARENT_COMPLETION_LATENCY_SQL = f"""WITH {_MESSAGES},
first AS (SELECT parent_id, index, min(enqueued_time) AS t FROM c GROUP BY ALL),
j AS (SELECT p.id, p.partition_id, p.log_offset, p.count, p.enqueued_time, count(*) AS d, max(f.t) AS completed_at
      FROM p JOIN first f ON f.parent_id = p.id AND f.index >= 0 AND f.index < p.count
      GROUP BY ALL)
SELECT id, partition_id, log_offset, count, enqueued_time, completed_at,
       (epoch_us(completed_at) - epoch_us(enqueued_time)) / 1e6 AS latency_seconds
FROM j WHERE d = count"""

# Both logs in merged order (time, account log first, partition, offset), ranked.
_MERGED = f"""{_PAYMENT_MESSAGES},
a AS (SELECT * FROM account_log QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1),
m AS (SELECT 'P' AS kind, id, accountId, amount, deleted, NULL AS surname, NULL AS lastname, NULL AS street,
             NULL AS city, ts, 1 AS side, partition_id, log_offset FROM p
      UNION ALL
      SELECT 'A', NULL, accountId, NULL, deleted, surname, lastname, street, city, ts, 0, partition_id, log_offset
      FROM a),
o AS (SELECT *, row_number() OVER (ORDER BY ts, side, partition_id, log_offset) AS o FROM m),
pv AS (SELECT *, lead(o) OVER (PARTITION BY id ORDER BY o) AS o_end,
              lag(accountId) OVER (PARTITION BY id ORDER BY o) AS prev_acc,
              lag(deleted) OVER (PARTITION BY id ORDER BY o) AS prev_deleted,
              lag(amount) OVER (PARTITION BY id ORDER BY o) AS prev_amount
       FROM o WHERE kind = 'P'),
av AS (SELECT *, lead(o) OVER (PARTITION BY accountId ORDER BY o) AS o_end FROM o WHERE kind = 'A')"""

ACCOUNT_BALANCES_ADDITIVE_SQL = f"""WITH {_MERGED},
by_payment AS (
  SELECT pv.accountId, pv.o, pv.amount, av.surname, av.lastname, av.street, av.city
  FROM pv JOIN av ON av.accountId = pv.accountId AND av.o < pv.o AND (av.o_end IS NULL OR av.o_end > pv.o)
  WHERE NOT pv.deleted AND NOT av.deleted),
by_account AS (
  SELECT av.accountId, av.o, pv.amount, av.surname, av.lastname, av.street, av.city
  FROM av JOIN pv ON pv.accountId = av.accountId AND pv.o < av.o AND (pv.o_end IS NULL OR pv.o_end > av.o)
  WHERE NOT av.deleted AND NOT pv.deleted),
e AS (SELECT * FROM by_payment UNION ALL SELECT * FROM by_account)
SELECT accountId, arg_max_null(surname, o) AS surname, arg_max_null(lastname, o) AS lastname,
       arg_max_null(street, o) AS street,
       arg_max_null(city, o) AS city,
       coalesce(CAST(sum(CASE WHEN amount IS NOT NULL AND NOT isnan(amount)
                              THEN CAST(amount AS DECIMAL(38,10)) END) AS DOUBLE), 0.0) AS balance
FROM e GROUP BY accountId"""

ACCOUNT_BALANCE_HISTORY_SQL = f"""WITH {_MERGED},
d AS (SELECT accountId, o, ts, partition_id, log_offset,
             CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(38,10)) ELSE 0 END AS delta,
             1 AS n, 1 AS step
      FROM pv WHERE NOT deleted AND accountId IS NOT NULL
      UNION ALL
      SELECT prev_acc, o, ts, partition_id, log_offset,
             -(CASE WHEN prev_amount IS NOT NULL AND NOT isnan(prev_amount)
                    THEN CAST(prev_amount AS DECIMAL(38,10)) ELSE 0 END), -1, 0
      FROM pv WHERE prev_acc IS NOT NULL AND NOT prev_deleted),
r AS (SELECT *, sum(delta) OVER w AS s, sum(n) OVER w AS live FROM d
      WINDOW w AS (PARTITION BY accountId ORDER BY o, step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT accountId, ts, partition_id AS trigger_partition, log_offset AS trigger_offset,
       CAST(arg_max(s, step) AS DOUBLE) AS balance, CAST(arg_max(live, step) AS BIGINT) AS live_payments
FROM r GROUP BY accountId, o, ts, partition_id, log_offset"""

ACCOUNT_PAYMENT_CHANGES_SQL = f"""WITH {_MERGED},
av2 AS (SELECT *, lag(deleted) OVER (PARTITION BY accountId ORDER BY o) AS prev_a_deleted FROM av),
pvx AS (SELECT pv.*, lag(cardNumber) OVER (PARTITION BY pv.id ORDER BY pv.o) AS prev_cn,
               lag(cardType) OVER (PARTITION BY pv.id ORDER BY pv.o) AS prev_ct
        FROM (SELECT pv.*, p.cardNumber, p.cardType FROM pv
              JOIN p ON p.partition_id = pv.partition_id AND p.log_offset = pv.log_offset) pv),
newp AS (SELECT x.*, a.surname AS n_sur, a.lastname AS n_last, a.street AS n_street, a.city AS n_city,
                (a.o IS NOT NULL AND NOT a.deleted AND NOT x.deleted) AS has_new
         FROM pvx x LEFT JOIN av a ON a.accountId = x.accountId AND a.o < x.o AND (a.o_end IS NULL OR a.o_end > x.o)),
both_ AS (SELECT n.*, b.surname AS o_sur, b.lastname AS o_last, b.street AS o_street, b.city AS o_city,
                 (n.prev_acc IS NOT NULL AND NOT n.prev_deleted AND b.o IS NOT NULL AND NOT b.deleted) AS has_old
          FROM newp n LEFT JOIN av b ON b.accountId = n.prev_acc AND b.o < n.o AND (b.o_end IS NULL OR b.o_end > n.o)),
pay_rows AS (
  SELECT 'payments' AS trigger_topic, partition_id AS trigger_partition, log_offset AS trigger_offset,
         id AS transactionId, accountId, n_sur AS surname, n_last AS lastname, n_street AS street, n_city AS city,
         cardNumber, cardType, amount, false AS deleted
  FROM both_
  WHERE has_new
  UNION ALL
  SELECT 'payments', partition_id, log_offset, id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true
  FROM both_ WHERE NOT coalesce(has_new, false) AND coalesce(has_old, false)),
acct_rows AS (
  SELECT 'account_log' AS trigger_topic, a.partition_id AS trigger_partition, a.log_offset AS trigger_offset,
         v.id AS transactionId,
         CASE WHEN a.deleted THEN NULL ELSE a.accountId END AS accountId,
         CASE WHEN a.deleted THEN NULL ELSE a.surname END AS surname,
         CASE WHEN a.deleted THEN NULL ELSE a.lastname END AS lastname,
         CASE WHEN a.deleted THEN NULL ELSE a.street END AS street,
         CASE WHEN a.deleted THEN NULL ELSE a.city END AS city,
         CASE WHEN a.deleted THEN NULL ELSE v.cardNumber END AS cardNumber,
         CASE WHEN a.deleted THEN NULL ELSE v.cardType END AS cardType,
         CASE WHEN a.deleted THEN NULL ELSE v.amount END AS amount,
         a.deleted
  FROM av2 a JOIN pvx v ON v.accountId = a.accountId AND v.o < a.o AND (v.o_end IS NULL OR v.o_end > a.o)
  WHERE NOT v.deleted AND (NOT a.deleted OR a.prev_a_deleted = false))
SELECT * FROM pay_rows UNION ALL SELECT * FROM acct_rows"""


def _late(table: str, time_col: str) -> str:
    return f"""SELECT '{table}' AS source, partition_id, count(*) AS messages,
       count(*) FILTER (WHERE t < high) AS late_messages,
       max(CASE WHEN t < high THEN (epoch_us(high) - epoch_us(t)) / 1e6 END) AS max_lateness_seconds
FROM (SELECT partition_id, {time_col} AS t,
             max({time_col}) OVER (PARTITION BY partition_id ORDER BY log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1))
GROUP BY partition_id"""


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    _late(t, c) for t, c in (("payments", "ts"), ("account_log", "ts"), ("parents", "enqueued_time"),
                             ("children", "enqueued_time")))

PAYMENTS_WITH_ACCOUNT_AT_TIME_SQL = f"""WITH {_PAYMENT_MESSAGES},
a AS (SELECT accountId AS acc, deleted AS gone, surname, lastname, street, city, ts AS since, log_offset AS o,
             partition_id AS n FROM account_log),
j AS (SELECT * FROM p LEFT JOIN a ON acc = accountId AND since <= ts WHERE NOT deleted
      QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY since DESC NULLS LAST, o DESC, n DESC) = 1)
SELECT id, accountId, cardNumber, cardType, amount, ts, partition_id, log_offset, coalesce(NOT gone, false) AS known,
       CASE WHEN NOT gone THEN surname END AS surname, CASE WHEN NOT gone THEN lastname END AS lastname,
       CASE WHEN NOT gone THEN street END AS street, CASE WHEN NOT gone THEN city END AS city
FROM j"""

ACCOUNT_HISTORY_SQL = """WITH
m AS (SELECT accountId, ts, NOT deleted AS here, CASE WHEN NOT deleted THEN surname END AS surname,
             CASE WHEN NOT deleted THEN lastname END AS lastname, CASE WHEN NOT deleted THEN street END AS street,
             CASE WHEN NOT deleted THEN city END AS city
      FROM account_log
      QUALIFY row_number() OVER (PARTITION BY accountId, ts ORDER BY log_offset DESC, partition_id DESC) = 1),
s AS (SELECT *, row(here, surname, lastname, street, city) AS state FROM m),
c AS (SELECT * FROM s WINDOW w AS (PARTITION BY accountId ORDER BY ts)
      QUALIFY lag(ts) OVER w IS NULL OR CAST(state AS VARCHAR) <> CAST(lag(state) OVER w AS VARCHAR)),
e AS (SELECT *, lead(ts) OVER (PARTITION BY accountId ORDER BY ts) AS valid_to FROM c)
SELECT accountId, surname, lastname, street, city, ts AS valid_from, valid_to FROM e WHERE here"""

DAILY_ACCOUNT_LEDGER_SQL = f"""WITH {_PAYMENT_MESSAGES},
v AS (SELECT id, accountId, CAST(ts AS DATE) AS day, row_number() OVER w AS n, lead(CAST(ts AS DATE)) OVER w AS next_day,
             CASE WHEN NOT deleted AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(38,10)) END AS amount
      FROM p WINDOW w AS (PARTITION BY id ORDER BY log_offset, partition_id)),
b AS (SELECT accountId, day, CASE WHEN n = 1 THEN amount ELSE 0 END AS fresh, CASE WHEN n > 1 THEN amount ELSE 0 END AS fix
      FROM v WHERE accountId IS NOT NULL AND amount IS NOT NULL
      UNION ALL
      SELECT accountId, next_day, 0, -amount FROM v
      WHERE accountId IS NOT NULL AND amount IS NOT NULL AND next_day IS NOT NULL),
d AS (SELECT accountId, day, sum(fresh) AS fresh, sum(fix) AS fix FROM b GROUP BY ALL),
r AS (SELECT *, sum(fresh + fix) OVER (PARTITION BY accountId ORDER BY day) AS closing FROM d)
SELECT accountId, day, CAST(closing - fresh - fix AS DOUBLE) AS opening, CAST(fresh AS DOUBLE) AS new_payments,
       CAST(fix AS DOUBLE) AS corrections, CAST(closing AS DOUBLE) AS closing
FROM r"""

ACCOUNTS_LINKED_BY_CARD_SQL = """WITH RECURSIVE
e AS (SELECT DISTINCT accountId AS a, cardNumber AS card FROM payments
      WHERE NOT deleted AND accountId IS NOT NULL AND cardNumber IS NOT NULL),
link AS (SELECT DISTINCT x.a, y.a AS b FROM e x JOIN e y USING (card)),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b),
g AS (SELECT a, min(b) AS group_id, count(*) AS accounts FROM reach GROUP BY a HAVING count(*) > 1),
k AS (SELECT group_id, count(DISTINCT card) AS cards FROM g JOIN e USING (a) GROUP BY group_id)
SELECT a AS accountId, group_id, accounts, cards FROM g JOIN k USING (group_id)"""
