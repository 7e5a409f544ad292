"""Reference SQL (DuckDB) for the enrichment joins, used to test the jobs."""

from tracemill.sources.messages_sql import CORRELATIONS_CTE
from tracemill.sources.traces_sql import CLASSIFIED_CTE, classified_cte, instant_us_sql, latency_sql

COLUMNS = 'id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, durationMs, ts, src_partition, src_offset'


def enrichment_cte(
    classified: str = CLASSIFIED_CTE,
    partners: str = "SELECT * FROM located",
    history: str = """SELECT *, 1 AS log, src_offset AS place, 0 AS rank FROM decoded WHERE type IN ('CONSUME', 'COMMIT')""",
) -> str:
    """SQL text: the enrichment, with the located SENDs to join and the rows of commit matching (and their order) to choose."""
    return f"""{classified},
{CORRELATIONS_CTE},
located AS (
  SELECT s.id, s.type, s.date, m.topic, m."partition", m."offset", s.correlationId, s.clientId, s.groupId,
         CAST(NULL AS BIGINT) AS durationMs, greatest(s.ts, m.ts) AS ts, s.src_partition, s.src_offset
  FROM decoded s JOIN correlations m ON s.correlationId = m.correlationId
  WHERE s.type = 'SEND' AND abs(epoch_us(s.ts) - epoch_us(m.ts)) <= 300000000
),
partners AS ({partners}),
acked AS (
  SELECT a.id, a.type, a.date, a.topic, a."partition", a."offset", l.correlationId, a.clientId, a.groupId,
         {latency_sql('l.date', 'a.date')} AS durationMs, a.ts, a.src_partition, a.src_offset
  FROM decoded a JOIN partners l ON a.topic = l.topic AND a."partition" = l."partition" AND a."offset" = l."offset"
  WHERE a.type = 'ACK' AND abs(epoch_us(a.ts) - epoch_us(l.ts)) <= 120000000
),
consumed AS (
  SELECT c.id, c.type, c.date, c.topic, c."partition", c."offset", c.correlationId, c.clientId, c.groupId,
         CASE WHEN l.date IS NOT NULL THEN {latency_sql('l.date', 'c.date')} END AS durationMs, c.ts, c.src_partition, c.src_offset
  FROM (SELECT * FROM decoded WHERE type = 'CONSUME') c
  LEFT JOIN partners l ON c.topic = l.topic AND c."partition" = l."partition" AND c."offset" = l."offset"
       AND abs(epoch_us(c.ts) - epoch_us(l.ts)) <= 86400000000
),
commit_log AS (
  SELECT *, lag(type) OVER w AS prev_type, lag(date) OVER w AS prev_date, lag(correlationId) OVER w AS prev_cid
  FROM ({history})
  WINDOW w AS (PARTITION BY topic, "partition", "offset", groupId ORDER BY log, place, rank, id, src_partition)
),
committed AS (
  SELECT id, type, date, topic, "partition", "offset",
    CASE WHEN prev_type = 'CONSUME' THEN prev_cid ELSE correlationId END AS correlationId, clientId, groupId,
    CASE WHEN prev_type = 'CONSUME' THEN {latency_sql('prev_date', 'date')} END AS durationMs, ts, src_partition, src_offset
  FROM commit_log WHERE type = 'COMMIT' AND log > 0
),
enriched AS (
  SELECT {COLUMNS} FROM located UNION ALL SELECT {COLUMNS} FROM acked
  UNION ALL SELECT {COLUMNS} FROM consumed UNION ALL SELECT {COLUMNS} FROM committed
),
current AS (
  SELECT {COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY durationMs IS NULL, ts DESC, durationMs ASC,
      topic DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST, correlationId ASC NULLS LAST) AS rn
    FROM enriched) WHERE rn = 1
)"""


ENRICHMENT_CTE = enrichment_cte()

LOCATED_SENDS_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM located"
ENRICHED_ACKS_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM acked"
ENRICHED_CONSUMES_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM consumed"
MATCHED_COMMITS_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM committed"
ENRICHED_TRACES_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM enriched"
CURRENT_TRACES_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM current"
CURRENT_CONSUMES_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM current WHERE type = 'CONSUME'"
LOCATED_SENDS_AND_ACKS_SQL = f"WITH {ENRICHMENT_CTE}\nSELECT {COLUMNS} FROM located UNION ALL SELECT {COLUMNS} FROM acked"

_MERGE = """SELECT CASE WHEN take_new THEN n.id ELSE o.id END AS id,
  CASE WHEN take_new THEN n.type ELSE o.type END AS type,
  CASE WHEN take_new THEN n.date ELSE o.date END AS date,
  CASE WHEN take_new THEN n.topic ELSE o.topic END AS topic,
  CASE WHEN take_new THEN n."partition" ELSE o."partition" END AS "partition",
  CASE WHEN take_new THEN n."offset" ELSE o."offset" END AS "offset",
  CASE WHEN take_new THEN n.correlationId ELSE o.correlationId END AS correlationId,
  CASE WHEN take_new THEN n.clientId ELSE o.clientId END AS clientId,
  CASE WHEN take_new THEN n.groupId ELSE o.groupId END AS groupId,
  CASE WHEN take_new THEN n.durationMs ELSE o.durationMs END AS durationMs
FROM (SELECT o, n, n.id IS NOT NULL AND (o.id IS NULL OR o.durationMs IS NULL OR n.durationMs IS NOT NULL) AS take_new
      FROM trace_documents o FULL OUTER JOIN current n ON o.id = n.id)"""

MERGED_CURRENT_TRACES_SQL = f"WITH {ENRICHMENT_CTE}\n{_MERGE}"

_STORED_SENDS = f"""SELECT * FROM located
  UNION ALL SELECT {COLUMNS} FROM (SELECT *, make_timestamptz({instant_us_sql('date')}) AS ts, NULL AS src_partition, NULL AS src_offset FROM trace_documents)
  WHERE type = 'SEND' AND ts IS NOT NULL AND id NOT IN (SELECT id FROM located)"""
_STORED_HISTORY = f"""
  SELECT id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, ts, src_partition, src_offset, log, src_offset AS place, 0 AS rank
  FROM classified WHERE type IN ('CONSUME', 'COMMIT')
  UNION ALL SELECT * FROM (
    SELECT id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, NULL, 0, 0, 0, {instant_us_sql('date')} AS place, CAST(type = 'COMMIT' AS INTEGER)
    FROM trace_documents WHERE type IN ('CONSUME', 'COMMIT') AND id NOT IN (SELECT id FROM decoded)) WHERE place IS NOT NULL"""
_BOTH_LOGS = "SELECT *, 1 AS log FROM trace_backlog UNION ALL SELECT *, 2 AS log FROM trace_records"

RESUMED_CURRENT_TRACES_SQL = f"WITH {enrichment_cte(classified_cte(_BOTH_LOGS), _STORED_SENDS, _STORED_HISTORY)}\n{_MERGE}"

OVER_CONSUMPTION_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT groupId, topic, "partition", "offset", count(*) AS consume_count, count(*) - 1 AS extra_count
FROM current WHERE type = 'CONSUME' AND groupId IS NOT NULL AND topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

PENDING_CONSUMES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, ts, src_partition, src_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset", groupId ORDER BY src_offset DESC, id DESC, src_partition DESC) AS rn
  FROM decoded WHERE type IN ('CONSUME', 'COMMIT')) WHERE rn = 1 AND type = 'CONSUME'"""

UNMATCHED_COMMITS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT id, date, topic, "partition", "offset", clientId, groupId, ts, src_partition, src_offset,
  CASE WHEN "offset" = -1 THEN 'empty_partition' ELSE 'no_pending_consume' END AS reason
FROM committed WHERE durationMs IS NULL"""

COUNTED_TABLES_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT 'raw' AS table_name, count(*) AS trace_count FROM decoded
UNION ALL SELECT 'rejected', count(*) FROM classified WHERE reason IS NOT NULL
UNION ALL SELECT 'current', count(*) FROM current
UNION ALL SELECT 'stored', count(*) FROM (SELECT id FROM trace_documents UNION SELECT id FROM current)"""

REENRICHED_DAYS_SQL = f"""WITH {ENRICHMENT_CTE}
SELECT {COLUMNS} FROM enriched
WHERE ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-06 00:00:00+00'"""

EXPIRED_CONSUMES_SQL = f"""WITH {CLASSIFIED_CTE},
waiting AS (
  SELECT *, lead(ts) OVER (PARTITION BY topic, "partition", "offset", groupId ORDER BY src_offset, id, src_partition) AS next_ts
  FROM decoded WHERE type IN ('CONSUME', 'COMMIT'))
SELECT id, date, topic, "partition", "offset", correlationId, clientId, groupId, ts, src_partition, src_offset, ts + INTERVAL 1 DAY AS expired_at
FROM waiting WHERE type = 'CONSUME' AND coalesce(next_ts, (SELECT max(ts) FROM decoded)) > ts + INTERVAL 1 DAY"""
