"""Connected components of a graph whose links are rows.

Two steps alternate until nothing changes. The large star links every node's larger
neighbours to its smallest neighbour, the small star does so with its smaller ones. Both
are an aggregate and a join, so a node with very many links is spread over tasks, and no
component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.plans.sinks import write_job_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    larger = both.where(F.col("low") > F.col("high")).join(least, "high")
    return larger.select(F.col("low").alias("high"), F.least("least", "high").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    smaller = links.join(least, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked ``node`` with its ``component``, the smallest node that it reaches.

    Nodes are whole numbers. Links may repeat and go either way; those with a null end or
    from a node to itself link nothing. Without links the result is empty.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(f"`{a}` is not null and `{b}` is not null")
    links = write_job_table(links.where("high > low").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38, 0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = write_job_table(_small_star(_large_star(links)), "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
