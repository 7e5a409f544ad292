"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracemill.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """For each id in links (columns a and b), the smallest id it is connected to.

    Every round merges each id into the first of its neighbours, in a fixed
    order by hash, and links between merged ids are dropped. So a round only
    reads what is still apart: a hub and its neighbours, however many, are one
    after two rounds, and a chain shrinks by about half in each. Each round's
    tables are written, which also cuts the lineage.
    """
    apart = work.store(links.where("a != b").select("a", "b").distinct(), f"{name}-links-0")
    merges: list[DataFrame] = []
    while not merges or not apart.isEmpty():
        k = len(merges)
        both = apart.unionAll(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id"))
        merge = work.store(both.groupBy("a").agg(F.min(place("b")).alias("b")).select(F.col("a").alias("id"), F.least("b", place("a"))["id"].alias("into")), f"{name}-merges-{k}")
        of = lambda end: merge.select(F.col("id").alias(end), F.col("into").alias(f"{end}_into"))
        merged = apart.join(of("a"), "a").join(of("b"), "b").where("a_into != b_into")
        apart = work.store(merged.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), f"{name}-links-{k + 1}")
        work.drop(f"{name}-links-{k}")
        merges.append(merge)

    found = merges.pop()
    while merges:
        onward = found.select(F.col("id").alias("into"), F.col("into").alias("onward"))
        found = merges.pop().join(onward, "into", "left").select("id", F.coalesce("onward", "into").alias("into"))
    found = work.store(found, f"{name}-merged")
    return work.store(found.join(found.groupBy("into").agg(F.min("id").alias("component")), "into").select("id", "component"), name)
