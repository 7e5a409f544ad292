"""Reference SQL (DuckDB) for correlation ids of business messages."""

from tracemill.sources.traces_sql import utf8_repair_sql

CORRELATIONS_CTE = f"""
distinct_messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS ts, value, headers
  FROM topic_messages
),
named_headers AS (
  SELECT topic, "partition", "offset", ts, list_filter(headers, lambda h: h.key = 'correlationId') AS hs
  FROM distinct_messages
),
correlations AS (
  SELECT topic, "partition", "offset", {utf8_repair_sql('hs[-1].value')} AS correlationId, ts
  FROM named_headers WHERE len(hs) > 0 AND hs[-1].value IS NOT NULL
)"""

CORRELATION_IDS_SQL = f"WITH {CORRELATIONS_CTE}\nSELECT * FROM correlations"

DUPLICATE_CORRELATION_IDS_SQL = f"""WITH {CORRELATIONS_CTE}
SELECT correlationId, count(*) AS messages, count(DISTINCT topic) AS topics, min(ts) AS first_ts, max(ts) AS last_ts
FROM correlations GROUP BY correlationId HAVING count(*) > 1"""

APPROX_DISTINCT_CORRELATION_IDS_SQL = f"""WITH {CORRELATIONS_CTE}
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages, count(DISTINCT correlationId) AS distinct_ids
FROM correlations GROUP BY ALL"""

HEADER_QUALITY_SQL = f"""WITH {CORRELATIONS_CTE},
flags AS (
  SELECT topic,
    headers IS NULL OR len(headers) = 0 AS no_headers,
    coalesce(len(list_filter(headers, lambda h: h.key = 'correlationId')), 0) AS n,
    list_filter(headers, lambda h: h.key = 'correlationId')[-1].value AS last_value,
    coalesce(len(list_filter(headers, lambda h: lower(h.key) = 'correlationid')), 0) > 0 AS any_case
  FROM distinct_messages
)
SELECT topic, count(*) AS messages,
  count(*) FILTER (WHERE no_headers) AS no_headers,
  count(*) FILTER (WHERE n > 0) AS with_header,
  count(*) FILTER (WHERE n > 1) AS multiple,
  count(*) FILTER (WHERE n > 0 AND last_value IS NULL) AS null_last,
  count(*) FILTER (WHERE n > 0 AND last_value IS NOT NULL AND try(decode(last_value)) IS NULL) AS invalid_utf8,
  count(*) FILTER (WHERE n = 0 AND any_case) AS other_case
FROM flags GROUP BY topic"""

THROUGHPUT_BY_TOPIC_HOUR_SQL = f"""WITH {CORRELATIONS_CTE}
SELECT m.topic, date_trunc('hour', m.ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
  count(*) AS messages, count(c.correlationId) AS traced,
  count(*) FILTER (WHERE m.value IS NULL) AS tombstones,
  sum(coalesce(octet_length(m.value), 0)) AS payload_bytes
FROM distinct_messages m LEFT JOIN correlations c USING (topic, "partition", "offset")
GROUP BY ALL"""
