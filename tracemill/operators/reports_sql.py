"""Reference SQL (DuckDB) for the reports and lookups, used to test the jobs."""

from tracemill.operators.enrich_sql import ENRICHMENT_CTE
from tracemill.sources.traces_sql import CLASSIFIED_CTE, instant_us_sql, latency_sql

_HOUR_OF_DATE = f"make_timestamp((({instant_us_sql('date')}) // 3600000000) * 3600000000) AT TIME ZONE 'UTC'"
_DATE_TS = f"make_timestamp({instant_us_sql('date')}) AT TIME ZONE 'UTC'"

LATENCY_BY_TOPIC_GROUP_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, groupId, count(*) AS consumes, min(durationMs) AS min_ms, max(durationMs) AS max_ms,
  avg(durationMs) AS avg_ms, count(*) FILTER (WHERE durationMs < 0) AS negative
FROM current WHERE type = 'CONSUME' AND durationMs IS NOT NULL GROUP BY topic, groupId"""

ACK_LATENCY_BY_PRODUCER_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, clientId, count(*) AS acks, min(durationMs) AS min_ms, max(durationMs) AS max_ms, avg(durationMs) AS avg_ms
FROM current WHERE type = 'ACK' AND durationMs IS NOT NULL GROUP BY topic, clientId"""

COMMIT_LATENCY_BY_GROUP_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT groupId, count(*) AS commits, count(durationMs) AS matched, count(*) - count(durationMs) AS unmatched,
  avg(durationMs) AS avg_ms, max(durationMs) AS max_ms
FROM committed GROUP BY groupId"""

HOURLY_LATENCY_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, groupId, {_HOUR_OF_DATE} AS hour, count(*) AS consumes, avg(durationMs) AS avg_ms, max(durationMs) AS max_ms
FROM current WHERE type = 'CONSUME' AND durationMs IS NOT NULL GROUP BY ALL"""

SLOWEST_DELIVERIES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, rank, id, groupId, clientId, correlationId, "partition", "offset", durationMs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY durationMs DESC, id ASC) AS INTEGER) AS rank
  FROM current WHERE type = 'CONSUME' AND durationMs IS NOT NULL) WHERE rank <= 10"""

MESSAGE_JOURNEYS_SQL = f"""WITH {ENRICHMENT_CTE},
sends AS (SELECT topic, "partition", "offset", min(correlationId) AS correlationId, min({instant_us_sql('date')}) AS send_us
          FROM current WHERE type = 'SEND' GROUP BY ALL),
acks AS (SELECT topic, "partition", "offset", min(durationMs) AS ack_ms FROM current WHERE type = 'ACK' GROUP BY ALL),
cons AS (SELECT topic, "partition", "offset", groupId, count(*) AS consumes,
           first(durationMs ORDER BY {instant_us_sql('date')}, id) AS first_consume_ms
         FROM current WHERE type = 'CONSUME' GROUP BY ALL),
coms AS (SELECT topic, "partition", "offset", groupId, first(durationMs ORDER BY {instant_us_sql('date')}, id) AS commit_ms
         FROM current WHERE type = 'COMMIT' AND durationMs IS NOT NULL GROUP BY ALL)
SELECT c.topic, c."partition", c."offset", c.groupId, s.correlationId, make_timestamp(s.send_us) AT TIME ZONE 'UTC' AS send_date,
  a.ack_ms, c.consumes, c.first_consume_ms, k.commit_ms
FROM cons c JOIN sends s ON c.topic = s.topic AND c."partition" = s."partition" AND c."offset" = s."offset"
LEFT JOIN acks a ON c.topic = a.topic AND c."partition" = a."partition" AND c."offset" = a."offset"
LEFT JOIN coms k ON c.topic = k.topic AND c."partition" = k."partition" AND c."offset" = k."offset" AND c.groupId IS NOT DISTINCT FROM k.groupId"""

CONSUMER_LAG_SQL = f"""WITH {ENRICHMENT_CTE},
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
com AS (SELECT groupId, topic, "partition", max("offset") AS committed_offset FROM decoded
        WHERE type = 'COMMIT' AND "offset" >= 0 GROUP BY ALL)
SELECT c.groupId, c.topic, c."partition", c.committed_offset,
  (SELECT max(p."offset") FROM pos p WHERE p.topic = c.topic AND p."partition" = c."partition") AS end_offset,
  (SELECT count(*) FROM pos p WHERE p.topic = c.topic AND p."partition" = c."partition" AND p."offset" > c.committed_offset) AS lag
FROM com c"""

DELIVERY_COMPLETENESS_SQL = f"""WITH {ENRICHMENT_CTE},
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ck AS (SELECT DISTINCT topic, groupId, "partition", "offset" FROM decoded WHERE type = 'CONSUME')
SELECT topic, groupId, messages, consumed, messages - consumed AS missing FROM (
SELECT g.topic, g.groupId,
  (SELECT count(*) FROM pos p WHERE p.topic = g.topic) AS messages,
  (SELECT count(*) FROM ck JOIN pos p ON ck.topic = p.topic AND ck."partition" = p."partition" AND ck."offset" = p."offset"
     WHERE ck.topic IS NOT DISTINCT FROM g.topic AND ck.groupId IS NOT DISTINCT FROM g.groupId) AS consumed
FROM (SELECT DISTINCT topic, groupId FROM ck) g)"""

UNCONSUMED_MESSAGES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT m.topic, m."partition", m."offset", m.ts, c.correlationId
FROM distinct_messages m LEFT JOIN correlations c ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" = c."offset"
WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE d.type = 'CONSUME' AND d.topic = m.topic AND d."partition" = m."partition" AND d."offset" = m."offset")"""

CLIENT_TOPIC_MAP_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, type, clientId, groupId, count(*) AS traces,
  make_timestamp(min({instant_us_sql('date')})) AT TIME ZONE 'UTC' AS first_date,
  make_timestamp(max({instant_us_sql('date')})) AT TIME ZONE 'UTC' AS last_date
FROM decoded GROUP BY ALL"""

ORPHAN_SENDS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, date, topic, correlationId, clientId, ts, src_partition, src_offset,
  CASE WHEN correlationId IS NULL THEN 'no_correlation_id' ELSE 'no_message_in_window' END AS reason
FROM decoded s WHERE type = 'SEND'
  AND NOT EXISTS (SELECT 1 FROM located l WHERE l.src_partition = s.src_partition AND l.src_offset = s.src_offset)"""

DROPPED_ACKS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, date, topic, "partition", "offset", clientId, ts, src_partition, src_offset,
  EXISTS (SELECT 1 FROM located l WHERE l.topic = a.topic AND l."partition" = a."partition" AND l."offset" = a."offset") AS has_send
FROM decoded a WHERE type = 'ACK'
  AND NOT EXISTS (SELECT 1 FROM acked k WHERE k.src_partition = a.src_partition AND k.src_offset = a.src_offset)"""

UNLINKED_CONSUMES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT topic, groupId, count(*) AS consumes,
  count(*) FILTER (WHERE durationMs IS NULL) AS unlinked,
  count(*) FILTER (WHERE durationMs IS NULL AND correlationId IS NULL) AS untraced,
  count(*) FILTER (WHERE durationMs IS NULL AND correlationId IS NOT NULL) AS unmatched
FROM current WHERE type = 'CONSUME' GROUP BY topic, groupId"""

NEGATIVE_LATENCIES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT type, clientId, count(*) FILTER (WHERE durationMs < 0) AS negatives, min(durationMs) AS min_ms, count(*) AS rows
FROM current WHERE durationMs IS NOT NULL GROUP BY type, clientId HAVING count(*) FILTER (WHERE durationMs < 0) > 0"""

DUPLICATE_TRACE_IDS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, count(*) AS records,
  count(DISTINCT (type, date, topic, "partition", "offset", correlationId, clientId, groupId)) AS variants
FROM decoded GROUP BY id HAVING count(*) > 1"""

CONSUMER_REWINDS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT groupId, topic, "partition", count(*) AS consumes, count(*) FILTER (WHERE "offset" < prior) AS rewinds FROM (
  SELECT *, max("offset") OVER (PARTITION BY groupId, topic, "partition" ORDER BY {instant_us_sql('date')}, src_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM decoded WHERE type = 'CONSUME' AND groupId IS NOT NULL AND topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL)
GROUP BY ALL HAVING count(*) FILTER (WHERE "offset" < prior) > 0"""

TRACE_COUNTS_BY_HOUR_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT hour, t AS type, count(*) AS records, CASE WHEN t = 'REJECTED' THEN NULL ELSE count(DISTINCT id) END AS distinct_ids
FROM (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, coalesce(type, 'REJECTED') AS t, id FROM classified)
GROUP BY hour, t"""

CONSUMPTION_BY_GROUP_HOUR_SQL = f"""WITH {ENRICHMENT_CTE},
c AS (SELECT groupId, {_HOUR_OF_DATE} AS hour, count(*) AS consumes, count(DISTINCT (topic, "partition", "offset")) AS messages
      FROM decoded WHERE type = 'CONSUME' GROUP BY ALL),
k AS (SELECT groupId, {_HOUR_OF_DATE} AS hour, count(*) AS commits FROM decoded WHERE type = 'COMMIT' GROUP BY ALL)
SELECT c.groupId, c.hour, c.consumes, c.messages, coalesce(k.commits, 0) AS commits
FROM c LEFT JOIN k ON c.groupId IS NOT DISTINCT FROM k.groupId AND c.hour = k.hour"""

APPROX_CONSUMED_MESSAGES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT groupId, CAST({_DATE_TS} AS DATE) AS day, count(*) AS consumes,
  count(DISTINCT (topic, "partition", "offset")) AS distinct_messages
FROM decoded WHERE type = 'CONSUME' GROUP BY ALL"""

_SEARCH_COLUMNS = 'id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, durationMs'

TRACES_OF_UNDEFINED_CORRELATION_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY {instant_us_sql('date')}, id, src_partition, src_offset) AS INTEGER) AS seq, {_SEARCH_COLUMNS}
FROM current WHERE correlationId = 'undefined'"""

COMMITS_OF_DWH_LOADER_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY {instant_us_sql('date')}, id, src_partition, src_offset) AS INTEGER) AS seq, {_SEARCH_COLUMNS}
FROM current WHERE type = 'COMMIT' AND groupId = 'dwh-loader'"""

TRACE_DASHBOARD_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT {_HOUR_OF_DATE} AS hour, type, topic, count(*) AS traces, count(durationMs) AS with_latency,
  avg(durationMs) AS avg_ms, max(durationMs) AS max_ms
FROM current GROUP BY ALL"""

MISSING_ACKS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, date, topic, "partition", "offset", correlationId, clientId, ts, src_partition, src_offset,
  EXISTS (SELECT 1 FROM decoded a WHERE a.type = 'ACK' AND a.topic = l.topic AND a."partition" = l."partition" AND a."offset" = l."offset") AS late_ack
FROM located l
WHERE NOT EXISTS (SELECT 1 FROM acked k WHERE k.topic = l.topic AND k."partition" = l."partition" AND k."offset" = l."offset")"""

COMMIT_COVERAGE_SQL = f"""WITH {CLASSIFIED_CTE},
timed AS (SELECT *, {instant_us_sql('date')} AS us FROM decoded)
SELECT c.id, c.date, c.topic, c."partition", c."offset", c.clientId, c.groupId, c.src_partition, c.src_offset,
  k.id AS commit_id, k."offset" AS commit_offset, {latency_sql('c.date', 'k.date')} AS exposed_ms
FROM (SELECT * FROM timed WHERE type = 'CONSUME') c LEFT JOIN (SELECT * FROM timed WHERE type = 'COMMIT') k
  ON c.topic = k.topic AND c."partition" = k."partition" AND c.groupId = k.groupId AND k."offset" >= c."offset" AND k.us >= c.us
QUALIFY row_number() OVER (PARTITION BY c.src_partition, c.src_offset ORDER BY k.us, k."offset", k.src_partition, k.src_offset) = 1"""

CONSUMER_BACKLOG_BY_HOUR_SQL = f"""WITH {CLASSIFIED_CTE},
pos AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS ts FROM topic_messages),
consumes AS (SELECT groupId, topic, "partition", "offset", make_timestamptz(min({instant_us_sql('date')})) AS read_at
             FROM decoded WHERE type = 'CONSUME' AND groupId IS NOT NULL GROUP BY ALL),
done AS (SELECT groupId, topic, time_bucket(INTERVAL 1 HOUR, greatest(read_at, ts)) AS hour FROM consumes JOIN pos USING (topic, "partition", "offset")),
changes AS (
  SELECT groupId, topic, hour, 0 AS w, 1 AS c FROM done
  UNION ALL SELECT groupId, topic, time_bucket(INTERVAL 1 HOUR, ts), 1, 0 FROM pos JOIN (SELECT DISTINCT groupId, topic FROM done) USING (topic))
SELECT groupId, topic, hour, sum(w) AS written, sum(c) AS consumed, sum(sum(w) - sum(c)) OVER (PARTITION BY groupId, topic ORDER BY hour) AS backlog
FROM changes GROUP BY groupId, topic, hour"""

MESSAGE_TIMELINES_SQL = f"""WITH timed AS (SELECT *, {instant_us_sql('date')} AS us FROM trace_documents),
places AS (SELECT DISTINCT correlationId, topic, "partition", "offset" FROM timed WHERE type = 'SEND' AND correlationId IS NOT NULL),
members AS (
  SELECT correlationId AS cid, * FROM timed WHERE correlationId IS NOT NULL
  UNION ALL SELECT p.correlationId, t.* FROM timed t JOIN places p USING (topic, "partition", "offset") WHERE t.correlationId IS NULL),
sent AS (SELECT *, min(CASE WHEN type = 'SEND' THEN us END) OVER (PARTITION BY cid) AS first_us FROM members)
SELECT cid AS correlationId, CAST(row_number() OVER (PARTITION BY cid ORDER BY us NULLS LAST, id) AS INTEGER) AS seq,
  id, type, date, topic, "partition", "offset", clientId, groupId, durationMs, (us - first_us) // 1000 AS since_send_ms
FROM sent"""

SERVICE_DEPENDENCIES_SQL = f"""WITH {ENRICHMENT_CTE},
sends AS (SELECT DISTINCT clientId AS producer, topic, "partition", "offset" FROM current WHERE type = 'SEND')
SELECT s.producer, c.topic, c.groupId, count(*) AS consumes, count(DISTINCT (c."partition", c."offset")) AS messages,
  avg(c.durationMs) AS avg_ms, min({_DATE_TS}) AS first_date, max({_DATE_TS}) AS last_date
FROM current c JOIN sends s USING (topic, "partition", "offset") WHERE c.type = 'CONSUME' GROUP BY ALL"""

_EXACT = "quantile_disc(durationMs, {q}) FILTER (WHERE side = '{side}')"
LATENCY_CHANGE_SQL = f"""WITH {ENRICHMENT_CTE},
both_sides AS (
  SELECT 'before' AS side, topic, groupId, durationMs, type FROM trace_documents WHERE id NOT IN (SELECT id FROM current)
  UNION ALL SELECT 'after', topic, groupId, durationMs, type FROM current)
SELECT *, after_p50_ms - before_p50_ms AS p50_change_ms, after_p95_ms - before_p95_ms AS p95_change_ms FROM (
  SELECT topic, groupId, count(*) FILTER (WHERE side = 'before') AS before_consumes, count(*) FILTER (WHERE side = 'after') AS after_consumes,
    {_EXACT.format(q=0.5, side='before')} AS before_p50_ms, {_EXACT.format(q=0.5, side='after')} AS after_p50_ms,
    {_EXACT.format(q=0.95, side='before')} AS before_p95_ms, {_EXACT.format(q=0.95, side='after')} AS after_p95_ms
  FROM both_sides WHERE type = 'CONSUME' AND durationMs IS NOT NULL GROUP BY ALL)"""
