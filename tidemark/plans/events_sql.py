"""DuckDB SQL statements of the parent/child event jobs, over the
stored logs registered as views under their table names.  ``now`` is the
latest enqueue time of the logs a job reads, as in the jobs' defaults.
"""

_MESSAGES = """
p AS (SELECT * FROM parents QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1),
c AS (SELECT * FROM children QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset) = 1),
nw AS (SELECT max(t) AS now FROM (SELECT max(enqueued_time) AS t FROM p
                                  UNION ALL SELECT max(enqueued_time) FROM c))"""


def _pairs(recent: bool, exact: bool) -> str:
    where = "WHERE enqueued_time > (SELECT now FROM nw) - INTERVAL 1 MINUTE" if recent else ""
    extra = ("AND epoch_us(c.enqueued_time) - epoch_us(p.enqueued_time) BETWEEN 0 AND 2000000"
             if exact else "")
    return f"""
pairs AS (
  SELECT p.id, c.value, p.enqueued_time AS Timestamp, c.enqueued_time AS RelatedTimestamp,
         make_timestamp(p.pb) AS TimeKey, p.partition_id AS p_partition, p.log_offset AS p_offset,
         c.partition_id AS c_partition, c.log_offset AS c_offset
  FROM (SELECT *, epoch_us(enqueued_time) - epoch_us(enqueued_time) % 1000000 AS pb FROM p {where}) p
  JOIN (SELECT *, epoch_us(enqueued_time) - epoch_us(enqueued_time) % 1000000 AS cb FROM c) c
    ON c.parent_id = p.id AND c.cb - p.pb BETWEEN 0 AND 2000000 {extra})"""


_STATS = """
SELECT id, avg(value) AS Average, count(*) AS Count, min(RelatedTimestamp) AS FirstEvent,
       max(RelatedTimestamp) AS LastEvent
FROM pairs GROUP BY id"""

PARENTS_WITH_CHILDREN_SQL = f"""WITH {_MESSAGES}
SELECT p.id, p.count, p.date, p.content, p.enqueued_time, p.partition_id, p.log_offset,
       c.parent_id, c.index, c.value, c.enqueued_time AS enqueued_time1,
       c.partition_id AS partition_id1, c.log_offset AS log_offset1
FROM p LEFT JOIN c ON c.parent_id = p.id"""

TIME_BUCKET_PAIRS_SQL = f"WITH {_MESSAGES}, {_pairs(True, False)}\nSELECT * FROM pairs"

CHILD_STATS_IN_WINDOW_SQL = f"WITH {_MESSAGES}, {_pairs(True, False)}{_STATS}"

CHILD_STATS_IN_WINDOW_EXACT_SQL = f"WITH {_MESSAGES}, {_pairs(True, True)}{_STATS}"

CHILD_STATS_ALL_PARENTS_SQL = f"WITH {_MESSAGES}, {_pairs(False, False)}{_STATS}"

_EVENTS = """,
e AS (SELECT 'Object' AS Type, enqueued_time AS t FROM p
      UNION ALL SELECT 'Related', enqueued_time FROM c)"""

EVENT_RATE_HISTOGRAM_SQL = f"""WITH {_MESSAGES}{_EVENTS}
SELECT Type, make_timestamp(epoch_us(t) - epoch_us(t) % 20000000) AS timestamp, count(*) AS EventCount
FROM e WHERE t > (SELECT now FROM nw) - INTERVAL 20 MINUTE GROUP BY ALL"""

EVENT_RATE_HISTOGRAM_ALL_SQL = f"""WITH {_MESSAGES}{_EVENTS}
SELECT Type, make_timestamp(epoch_us(t) - epoch_us(t) % 20000000) AS timestamp, count(*) AS EventCount
FROM e GROUP BY ALL"""

UNION_TAGGED_EVENTS_SQL = f"""WITH {_MESSAGES}
SELECT 'Object' AS Type, CAST(NULL AS VARCHAR) AS parent_id, enqueued_time AS timestamp, id,
       partition_id, log_offset FROM p
UNION ALL
SELECT 'Related', parent_id, enqueued_time, CAST(NULL AS VARCHAR), partition_id, log_offset FROM c"""

CHILD_COUNT_MISMATCH_SQL = f"""WITH {_MESSAGES},
m AS (SELECT p.id, p.partition_id, p.log_offset, p.count,
             (SELECT count(DISTINCT c.index) FROM c
              WHERE c.parent_id = p.id AND c.index >= 0 AND c.index < p.count) AS delivered,
             (SELECT count(*) FROM c
              WHERE c.parent_id = p.id AND (c.index < 0 OR c.index >= p.count)) AS unexpected
      FROM p)
SELECT * FROM m WHERE delivered < count OR unexpected > 0"""

ORPHAN_CHILDREN_SQL = f"""WITH {_MESSAGES}
SELECT parent_id, count(*) AS children, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id = c.parent_id)
GROUP BY parent_id"""

HOT_PARENT_KEYS_SQL = f"""WITH {_MESSAGES}
SELECT parent_id, count(*) AS children, count(*) / (SELECT count(*) FROM c)::DOUBLE AS share
FROM c GROUP BY parent_id HAVING count(*) > 20"""

RECENT_PARENTS_SQL = f"""WITH {_MESSAGES}
SELECT id, count, date, content, enqueued_time, partition_id, log_offset FROM p
WHERE enqueued_time > (SELECT max(enqueued_time) FROM p) - INTERVAL 1 MINUTE"""

ADJUSTED_PARENT_TIMES_SQL = f"""WITH {_MESSAGES},
t AS (SELECT *, greatest(coalesce(date, enqueued_time), enqueued_time - INTERVAL 5 SECOND) AS t1 FROM p)
SELECT id, partition_id, log_offset, date, enqueued_time,
       greatest(t1, max(t1) OVER (PARTITION BY partition_id ORDER BY log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS adjusted_time
FROM t"""

PARENT_CONTENT_MISMATCH_SQL = f"""WITH {_MESSAGES},
x AS (SELECT *, regexp_replace(regexp_replace(
                  strftime(date AT TIME ZONE 'Europe/Zurich', '%d-%m-%Y %H:%M:%S.%g'), '0+$', ''),
                  '[.]$', '') AS expected
      FROM p)
SELECT id, partition_id, log_offset, date, content, expected FROM x
WHERE content IS DISTINCT FROM expected"""

PARENTS_WITH_CHILDREN_WITHIN_MINUTE_SQL = f"""WITH {_MESSAGES}
SELECT p.id, p.count, p.date, p.content, p.enqueued_time, p.partition_id, p.log_offset,
       c.parent_id, c.index, c.value, c.enqueued_time AS enqueued_time1,
       c.partition_id AS partition_id1, c.log_offset AS log_offset1
FROM p LEFT JOIN c ON c.parent_id = p.id
 AND abs(epoch_us(c.enqueued_time) - epoch_us(p.enqueued_time)) <= 60000000"""
