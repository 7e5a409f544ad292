"""Reference SQL (DuckDB) for decoding the trace log, used to test the jobs.

Each statement runs over views named after the stored tables
(``trace_records``, ``topic_messages``, ``trace_documents``). The fragments
here are shared by the reference SQL of the later steps.
"""

# UTF-8 byte sequences as hex: complete well-formed sequences, then the
# longest ill-formed prefixes, then any single byte (each ill-formed token
# becomes one U+FFFD, as the Unicode standard recommends).
_UTF8_COMPLETE = (
    "[0-7][0-9A-F]|[CD][2-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_UTF8_TRUNCATED = (
    "F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
)


def utf8_repair_sql(blob_expr: str) -> str:
    """SQL text decoding a BLOB as UTF-8 with invalid sequences replaced."""
    tokens = f"regexp_extract_all(hex({blob_expr}), '(?:{_UTF8_COMPLETE}|{_UTF8_TRUNCATED}|[0-9A-F]{{2}})')"
    each = f"list_transform({tokens}, lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_COMPLETE}') THEN decode(unhex(t)) ELSE '�' END)"
    return f"CASE WHEN {blob_expr} IS NULL THEN NULL ELSE array_to_string({each}, '') END"


def instant_us_sql(date_expr: str) -> str:
    """SQL text: epoch microseconds of an ISO-8601 UTC date, NULL if not one."""
    return (
        f"CASE WHEN regexp_full_match({date_expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z') "
        f"THEN epoch_us(try_strptime(substr({date_expr}, 1, 19), '%Y-%m-%dT%H:%M:%S')) "
        f"+ CAST(rpad(regexp_extract({date_expr}, '\\.(\\d{{1,9}})Z$', 1), 6, '0') AS BIGINT) END"
    )


def latency_sql(start_date: str, end_date: str) -> str:
    return f"(({instant_us_sql(end_date)}) - ({instant_us_sql(start_date)})) // 1000"


_INT_FIELD_OK = (
    "(json_type(txt, '$.{f}') IS NULL OR json_type(txt, '$.{f}') = 'NULL' "
    "OR (json_type(txt, '$.{f}') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(txt, '$.{f}') AS {t}) IS NOT NULL))"
)
_KEY_INT_OK = (
    "(json_type(ktxt, '$.{f}') IS NULL OR json_type(ktxt, '$.{f}') = 'NULL' "
    "OR (json_type(ktxt, '$.{f}') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(ktxt, '$.{f}') AS {t}) IS NOT NULL))"
)


def classified_cte(logs: str = "SELECT *, 1 AS log FROM trace_records") -> str:
    """SQL text: the records of some logs, each log by itself, decoded or with a reason; ``logs`` numbers them."""
    return f"""
raw_records AS (
  SELECT log, "partition" AS src_partition, "offset" AS src_offset, "timestamp" AS ts, key, value,
         try(decode(value)) AS txt, try(decode(key)) AS ktxt
  FROM (SELECT DISTINCT ON (log, "partition", "offset") * FROM ({logs}))
),
checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
      WHEN txt IS NULL OR NOT coalesce(try(json_valid(txt)), false) THEN 'not_json'
      WHEN json_type(txt) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_extract_string(txt, '$.type'), '') NOT IN ('SEND', 'ACK', 'CONSUME', 'COMMIT') THEN 'bad_type'
      WHEN ({instant_us_sql("json_extract_string(txt, '$.date')")}) IS NULL THEN 'bad_date'
      WHEN NOT ({_INT_FIELD_OK.format(f='partition', t='INTEGER')} AND {_INT_FIELD_OK.format(f='offset', t='BIGINT')}) THEN 'bad_field'
    END AS reason,
    coalesce(ktxt IS NOT NULL AND coalesce(try(json_valid(ktxt)), false) AND json_type(ktxt) = 'OBJECT', false) AS key_ok
  FROM raw_records
),
classified AS (
  SELECT log, src_partition, src_offset, ts, reason,
    CASE WHEN reason IS NOT NULL THEN {utf8_repair_sql('value')} END AS raw,
    CASE WHEN reason IS NULL THEN coalesce(json_extract_string(txt, '$.id'), CAST(src_partition AS VARCHAR) || ':' || CAST(src_offset AS VARCHAR)) END AS id,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.type') END AS type,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.date') END AS date,
    CASE WHEN reason IS NULL THEN coalesce(json_extract_string(txt, '$.topic'), CASE WHEN key_ok2 THEN json_extract_string(ktxt, '$.topic') END) END AS topic,
    CASE WHEN reason IS NULL THEN coalesce(CAST(json_extract_string(txt, '$.partition') AS INTEGER), CASE WHEN key_ok2 THEN CAST(json_extract_string(ktxt, '$.partition') AS INTEGER) END) END AS "partition",
    CASE WHEN reason IS NULL THEN coalesce(CAST(json_extract_string(txt, '$.offset') AS BIGINT), CASE WHEN key_ok2 THEN CAST(json_extract_string(ktxt, '$.offset') AS BIGINT) END) END AS "offset",
    CASE WHEN reason IS NULL THEN coalesce(json_extract_string(txt, '$.correlationId'), CASE WHEN key_ok2 THEN json_extract_string(ktxt, '$.correlationId') END) END AS correlationId,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.clientId') END AS clientId,
    CASE WHEN reason IS NULL THEN coalesce(json_extract_string(txt, '$.groupId'), CASE WHEN key_ok2 THEN json_extract_string(ktxt, '$.groupId') END) END AS groupId
  FROM (SELECT *, key_ok AND {_KEY_INT_OK.format(f='partition', t='INTEGER')} AND {_KEY_INT_OK.format(f='offset', t='BIGINT')} AS key_ok2 FROM checked)
),
decoded AS (
  SELECT id, type, date, topic, "partition", "offset", correlationId, clientId, groupId, ts, src_partition, src_offset
  FROM classified WHERE reason IS NULL
)"""


CLASSIFIED_CTE = classified_cte()

DECODED_TRACES_SQL = f"WITH {CLASSIFIED_CTE}\nSELECT * FROM decoded"

QUARANTINED_RECORDS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT src_partition, src_offset, ts, reason, raw FROM classified WHERE reason IS NOT NULL"""

ARCHIVED_TRACES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM decoded"""

LATE_RECORDS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT id, type, date, topic, clientId, groupId, ts, src_partition, src_offset,
       (epoch_us(ts) - ({instant_us_sql('date')})) // 1000 AS lateness_ms
FROM decoded WHERE epoch_us(ts) - ({instant_us_sql('date')}) > 86400000000"""
