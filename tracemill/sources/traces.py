"""Decode the raw trace log into typed traces, and set aside what cannot be.

A record is accepted when its value is UTF-8 text holding one JSON object
whose ``type`` is exactly SEND, ACK, CONSUME or COMMIT, whose ``date`` is an
ISO-8601 UTC instant, and whose ``partition`` and ``offset``, when present,
are JSON integers. Everything else is rejected with the first failing check
as its reason, without stopping the job. A record delivered twice (same
trace-log partition and offset) counts once.

Both parses are plain ``from_json`` in PERMISSIVE mode with an explicit
schema; the second, lenient parse runs only for the rare records the first
one flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.text import utf8_text
from tracemill.functions.time import day_of, is_iso_instant
from tracemill.schema import (
    CORRUPT,
    TRACE_COLUMNS,
    TRACE_KEY_JSON,
    TRACE_TYPES,
    TRACE_VALUE_JSON,
    TRACE_VALUE_LENIENT_JSON,
)

_PERMISSIVE = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Reasons for rejecting a record, in the order they are checked.
REJECT_REASONS = ("null_value", "not_json", "bad_type", "bad_date", "bad_field")

QUARANTINE_COLUMNS = ["src_partition", "src_offset", "ts", "reason", "raw"]

# The key fields a value may leave null and take from the record key.
_FROM_KEY = ("topic", "partition", "offset", "groupId", "correlationId")


def _one_object(text: Column) -> Column:
    """Whether parsed text that starts with an object holds nothing after it.

    The JSON reader stops after the first value. Only text with a second
    bracket can hide more, so only that is read again, as part of an array. Nearly
    all text has one closing bracket, its last character, and needs no pattern search.
    """
    plain = F.is_valid_utf8(text) & (F.instr(text, "}") == F.length(text)) & ~F.contains(text, F.lit("]"))
    ends_there = text.rlike(r"\}[ \t\r\n]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    searched = ends_there & F.when(text.rlike(r"\}[\s\S]*\}|\]"), F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))
    return F.when(plain, F.lit(True)).otherwise(searched)


def _reason(value: Column, text: Column, strict: Column, lenient: Column) -> Column:
    is_object = (
        strict.isNotNull()
        & F.is_valid_utf8(text)
        & _one_object(text)
        & (strict[CORRUPT].isNull() | (lenient.isNotNull() & lenient[CORRUPT].isNull()))
    )
    flagged = strict[CORRUPT].isNotNull()
    type_text = F.when(flagged, lenient["type"]).otherwise(strict["type"])
    date_text = F.when(flagged, lenient["date"]).otherwise(strict["date"])
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("null_value"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
        .when(~F.coalesce(type_text.isin(*TRACE_TYPES), F.lit(False)), F.lit("bad_type"))
        .when(~is_iso_instant(date_text), F.lit("bad_date"))
        .when(flagged, F.lit("bad_field"))
    )


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once per row, however often they are used.

    The optimizer copies an expression to each place that uses the column, filters
    included, and JSON would be parsed again in each. It does not do so across a
    generator, so the columns pass through one that gives one row for each.
    """
    made = F.struct(*(c.alias(name) for name, c in columns.items()))
    return df.select("*", F.inline(F.array(made)))


def repeated_positions(records: DataFrame) -> DataFrame:
    """The log positions that were delivered more than once."""
    counted = records.groupBy(F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset")).count()
    return counted.where(F.col("count") > 1).select("r_partition", "r_offset")


def without_repeats(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every record once per log position, given its repeated positions, which must fit into each task."""
    records = records.select("key", "value", "partition", "offset", "timestamp")
    same = F.col("partition").eqNullSafe(F.col("r_partition")) & F.col("offset").eqNullSafe(F.col("r_offset"))
    again = records.join(F.broadcast(repeated), same, "left_semi").dropDuplicates(["partition", "offset"])
    return records.join(F.broadcast(repeated), same, "left_anti").unionByName(again)


def classify_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every record once per log position, decoded or with a reject reason.

    Accepted rows have ``reason`` null and the trace columns filled; rejected
    rows have a reason and ``raw``, the value as text. Repeated deliveries
    are removed first (streams do it with a watermark; see
    ``tracemill.streaming.sources``), as this shuffle also spreads the parsing
    over all cores, however few files the log has.
    """
    records = records.select("key", "value", "partition", "offset", "timestamp")
    if dedupe:
        # Dealt out first: copies are rare, and looking for them before the shuffle would sort the whole log once more.
        records = records.repartition("partition", "offset").dropDuplicates(["partition", "offset"])
    text = F.col("value").cast("string")
    strict = F.from_json(text, TRACE_VALUE_JSON, _PERMISSIVE)
    key = F.from_json(F.col("key_text"), TRACE_KEY_JSON, _PERMISSIVE)

    parsed = _once(
        records.select(
            F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
            F.col("timestamp").alias("ts"),
            F.col("value"),
            F.col("key").cast("string").alias("key_text"),
        ),
        v=strict,
        k=key,
    )
    parsed = parsed.withColumn("lv", F.when(F.col("v")[CORRUPT].isNotNull(), F.from_json(text, TRACE_VALUE_LENIENT_JSON, _PERMISSIVE)))
    # A column of its own first: inside a generator, expressions are interpreted row by row, not compiled.
    parsed = parsed.withColumn("why", _reason(F.col("value"), text, F.col("v"), F.col("lv")))
    parsed = _once(parsed, reason=F.col("why"))

    ok = F.col("reason").isNull()
    # An ill-typed field of the key is null; the others still count.
    key_ok = F.col("k").isNotNull() & F.coalesce(_one_object(F.col("key_text")), F.lit(False))

    def field(name: str) -> Column:
        own = F.col("v")[name]
        if name in _FROM_KEY:
            own = F.coalesce(own, F.when(key_ok, F.col("k")[name]))
        return F.when(ok, own).alias(name)

    default_id = F.concat_ws(":", F.col("src_partition").cast("string"), F.col("src_offset").cast("string"))
    return parsed.select(
        F.when(ok, F.coalesce(F.col("v")["id"], default_id)).alias("id"),
        *[field(c) for c in ("type", "date", "topic", "partition", "offset", "correlationId", "clientId", "groupId")],
        "ts",
        "src_partition",
        "src_offset",
        "reason",
        F.when(~ok, utf8_text(F.col("value"))).alias("raw"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    """The decoded traces of a classified log."""
    return classified.filter(F.col("reason").isNull()).select(*TRACE_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """The rejected records of a classified log, with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_traces(records: DataFrame) -> DataFrame:
    """One typed trace per accepted record of the raw trace log."""
    return accepted(classify_records(records))


def quarantine_traces(records: DataFrame) -> DataFrame:
    """One row per rejected record of the raw trace log, with the reason."""
    return rejected(classify_records(records))


def with_day(traces: DataFrame) -> DataFrame:
    """Adds ``day``, the UTC date of the broker time, for day partitioning."""
    return traces.withColumn("day", day_of("ts"))
