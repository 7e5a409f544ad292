"""How far consumer groups get, and how safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.time import hour_of, instant_micros, instant_of, micros_between_ms
from tracemill.operators.running import OFFSETS_PER_CHUNK_BITS
from tracemill.schema import POSITION
from tracemill.sources.messages import distinct_messages

_PARTITION = ["topic", "partition", "groupId"]
_PLACE = ["src_partition", "src_offset"]
_MICROS_PER_HOUR = 3_600_000_000


def consumer_backlog_by_hour(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages written, consumed and still to be consumed, for each group, topic and hour with any change.

    A group follows a topic once it has consumed one of its messages, and then has
    to consume all of them. Messages are counted by hour before they meet the
    groups, so there is never a row for each group and message.
    """
    written_at = distinct_messages(messages.select(*POSITION, "timestamp"))
    consumes = traces.where("type = 'CONSUME' and groupId is not null").groupBy("groupId", *POSITION).agg(F.min(instant_of("date")).alias("read_at"))
    done = consumes.join(written_at, POSITION).withColumn("hour", hour_of(F.greatest("read_at", "timestamp")))
    done = done.groupBy("groupId", "topic", "hour").agg(F.count("*").alias("consumed"))
    written = written_at.groupBy("topic", hour_of("timestamp").alias("hour")).agg(F.count("*").alias("written"))
    per_group = done.select("groupId", "topic").distinct().join(written, "topic")
    none = F.lit(0).cast("long")
    changes = per_group.withColumn("consumed", none).unionByName(done.withColumn("written", none)).groupBy("groupId", "topic", "hour").agg(F.sum("written").alias("written"), F.sum("consumed").alias("consumed"))
    so_far = Window.partitionBy("groupId", "topic").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("groupId", "topic", "hour", "written", "consumed", F.sum(F.col("written") - F.col("consumed")).over(so_far).alias("backlog"))


def _first_commit_beyond(rows: DataFrame) -> DataFrame:
    """Adds ``found``: of all COMMITs at a row's offset or a larger one, the earliest."""
    high_to_low = [F.desc("offset"), F.desc("is_commit")]
    chunked = rows.withColumn("_chunk", F.shiftright("offset", OFFSETS_PER_CHUNK_BITS))
    later = chunked.groupBy(*_PARTITION, "_chunk").agg(F.min("commit").alias("_least"))
    beyond = Window.partitionBy(*_PARTITION).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    later = later.select(*_PARTITION, "_chunk", F.min("_least").over(beyond).alias("_later"))
    inside = Window.partitionBy(*_PARTITION, "_chunk").orderBy(*high_to_low).rowsBetween(Window.unboundedPreceding, 0)
    return chunked.withColumn("_own", F.min("commit").over(inside)).join(later, [*_PARTITION, "_chunk"]).withColumn("found", F.least("_own", "_later")).drop("_own", "_later", "_chunk")


def _next_commit(rows: DataFrame, bits: int) -> DataFrame:
    """src_partition, src_offset and ``found`` of CONSUMEs: the first COMMIT from their date on, at their offset or a larger one.

    The offsets above any offset split into one block for each 0 bit of it: those
    that agree on all higher bits and have a 1 there. A COMMIT lies in one block for
    each of its 1 bits. So each CONSUME looks for the next COMMIT in time in a few
    blocks, and never meets COMMITs one by one. Offsets count from ``lowest``, the
    lowest of the same group and partition, and then have ``bits`` bits: a bit that
    all offsets of a partition share would cost one more copy of every COMMIT.
    """
    above = F.col("offset") - F.col("lowest")
    block = lambda level, number: F.struct(F.lit(level).alias("level"), number.alias("block"))
    split = [
        F.when(F.shiftright(above, level) % 2 == F.col("is_commit").cast("int"), block(level, F.shiftright(above, level).bitwiseOR(F.lit(1).cast("long"))))
        for level in range(bits)
    ]
    blocks = F.array_compact(F.array(block(-1, above), *split))
    spread = rows.withColumn("b", F.explode(blocks)).select(*_PARTITION, "b.*", *_PLACE, "us", "is_commit", F.col("commit").dropFields("id").alias("commit"), F.floor(F.col("us") / _MICROS_PER_HOUR).alias("_hour"))
    keys = [*_PARTITION, "level", "block"]
    # The id is long and comes back at the end, so that it isn't copied into every block.
    ids = rows.where("is_commit").select(*[F.col(f"commit.{c}").alias(f"_{c}") for c in _PLACE], F.col("commit.id").alias("_id"))
    hours = spread.groupBy(*keys, "_hour").agg(F.min("commit").alias("_first"))
    after = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "_hour", F.last("_first", ignorenulls=True).over(after).alias("_later"))
    late_to_early = Window.partitionBy(*keys, "_hour").orderBy(F.desc("us"), F.desc("is_commit"), F.desc("commit")).rowsBetween(Window.unboundedPreceding, 0)
    met = spread.withColumn("_own", F.last("commit", ignorenulls=True).over(late_to_early)).where("not is_commit").join(hours, [*keys, "_hour"])
    first = met.groupBy(*_PLACE).agg(F.min(F.coalesce("_own", "_later")).alias("found")).where("found is not null")
    named = first.join(ids, [F.col(f"found.{c}") == F.col(f"_{c}") for c in _PLACE])
    return named.select(*_PLACE, F.col("found").withField("id", F.col("_id")).alias("found"))


def commit_coverage(traces: DataFrame) -> DataFrame:
    """Each CONSUME with the COMMIT that first covered it, and how long it was exposed to being read again.

    A COMMIT covers all offsets up to its own that were consumed before it. For
    most CONSUMEs the earliest COMMIT at their offset or beyond is later than they
    are, and one running minimum finds it. Only those read again after such a COMMIT
    need a search by both offset and date.
    """
    columns = ["id", "date", *POSITION, "clientId", "groupId", *_PLACE]
    commit = F.when(F.col("type") == "COMMIT", F.struct("us", "offset", *_PLACE, "id"))
    rows = traces.where("type in ('CONSUME', 'COMMIT')").withColumn("us", instant_micros("date"))
    rows = rows.withColumns({"is_commit": F.col("type") == "COMMIT", "commit": commit})
    whole = F.lit(True)
    for c in ("topic", "partition", "offset", "groupId"):
        whole = whole & F.col(c).isNotNull()
    placed = rows.where(whole).select(*_PARTITION, "offset", *_PLACE, "us", "is_commit", "commit")

    swept = _first_commit_beyond(placed).where("not is_commit and found is not null")
    late = F.col("found")["us"] < F.col("us")
    again = swept.where(late).select(*placed.columns)
    commits = placed.where("is_commit").join(again.select(*_PARTITION).distinct(), _PARTITION, "left_semi")
    # One row for each partition that a group reads.
    ranges = placed.groupBy(*_PARTITION).agg(F.min("offset").alias("lowest"), (F.max("offset") - F.min("offset")).alias("span"))
    widest = ranges.agg(F.max("span")).first()[0] or 0
    searched = again.unionByName(commits).join(F.broadcast(ranges.drop("span")), _PARTITION)
    found = swept.where(~late).select(*_PLACE, "found").unionByName(_next_commit(searched, widest.bit_length()))
    return rows.where("not is_commit").select(*columns, "us").join(found, _PLACE, "left").select(
        *columns, F.col("found")["id"].alias("commit_id"), F.col("found")["offset"].alias("commit_offset"), micros_between_ms(F.col("us"), F.col("found")["us"]).alias("exposed_ms")
    )
