"""Mixing sources to target weights.

Every source gets a share of the mix by its weight. A source may be repeated up to
``most_epochs`` times; what its share exceeds that by goes to the others by their weights.
Complete epochs come first. The rest of a source's target is drawn without replacement by
Efraimidis-Spirakis sampling: each document's exponential key is divided by its quality
weight, documents are taken in the order of their keys, and a running sum of their sizes
tells where the target is reached. One more document, the one whose size comes nearest to
what is still missing, closes the gap.

The running sum never needs a whole source in one place: keys are cut into ranges, sums
of whole ranges lead to the one in which the target is reached, and only its documents
are put in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.plans.sinks import write_job_table

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3.0
#: Ranges into which keys one unit apart are cut; the last step orders one range of each source.
KEY_RANGES = 8192
#: How likely labelled-bad and unlabelled documents are drawn, next to good ones.
BAD_WEIGHT, UNKNOWN_WEIGHT = 0.1, 0.9


def rotating_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, ... by the source's place in order, which starts at 0."""
    return (position % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column] = rotating_weights, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """One row per source: its size and the words that the mix takes from it.

    Sources stand in code point order, null last. Those whose weighted share of what is left
    is over ``most_epochs`` times their size stop there; the others share the rest. A source
    stops the earlier the smaller its size is against its weight, so one pass in that order,
    with running sums of the sizes and weights before, finds them all. The table has one row
    per source, not per document.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighed = per_source.withColumn("weight", weight(F.row_number().over(ordered) - 1))
    capped = F.col("source_size") * F.lit(most_epochs)
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(capped).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = weighed.withColumn("per_weight", F.greatest(left, F.lit(0.0)) / weights).withColumn("stops", F.col("per_weight") * F.col("weight") > capped)
    level = F.max(F.when(~F.col("stops"), F.col("per_weight"))).over(everything)
    target = F.when(F.col("stops"), capped).otherwise(level * F.col("weight"))
    return shares.select("source", F.col("source_size").cast("bigint"), target.cast("double").alias("target"))


def _draw(seed: int, doc_id: Column, text: Column) -> Column:
    """The logarithm of an exponential number; less that of a quality weight it is the sampling key, in order for any weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.log(-F.log(uniform))


def with_quality(
    documents: DataFrame, labels: DataFrame, column: str = "quality_weight", doc_id: str = "doc_id", quality: str = "quality", label_id: str | None = None
) -> DataFrame:
    """The documents with a weight by their label: 1 if good, ``BAD_WEIGHT`` if bad, ``UNKNOWN_WEIGHT`` without one.

    A document with several labels counts as the worst of them. ``label_id`` names the labels' id if it isn't ``doc_id``.
    """
    known = labels.where(F.col(quality).isNotNull()).groupBy(F.col(label_id or doc_id).alias("labelled_")).agg(F.min(quality).alias("quality_"))
    weight = F.when(F.col("quality_") > 0, 1.0).when(F.col("quality_") <= 0, BAD_WEIGHT).otherwise(UNKNOWN_WEIGHT)
    joined = documents.join(known, documents[doc_id] == known["labelled_"], "left").withColumn(column, weight)
    return joined.drop("labelled_", "quality_")


class Mix:
    """How a mix measures and draws documents; the same settings always draw the same ones."""

    def __init__(
        self,
        seed: int = 0,
        quality: str | None = None,
        weight: Callable[[Column], Column] = rotating_weights,
        most_epochs: float = MOST_EPOCHS,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
        labels: DataFrame | None = None,
    ):
        """``quality`` names a column of positive weights per document; null, and no column, count as 1.

        With ``labels`` instead, documents are weighed by them as ``with_quality`` does, but only
        after they have been measured, so that their texts are not shuffled for it.
        """
        self.weight, self.most_epochs, self.quality, self.labels = weight, most_epochs, quality, labels
        self.size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
        self.draw = _draw(seed, F.col(doc_id), F.col(text))
        self.doc_id, self.source = F.col(doc_id), F.col(source)

    def keyed(self, documents: DataFrame, *columns: Column) -> DataFrame:
        """The given columns of every document, its source and its sampling key."""
        own_weight = F.coalesce(F.col(self.quality), F.lit(1.0)) if self.quality else F.lit(1.0)
        rows = documents.select(*columns, self.source.alias("source"), self.draw.alias("draw_"), own_weight.alias("weight_"), self.doc_id.alias("id_"))
        if self.labels is not None:
            rows = with_quality(rows, self.labels, "weight_", doc_id="id_", label_id="doc_id")
        return rows.withColumn("key", F.col("draw_") - F.log("weight_")).drop("draw_", "weight_", "id_")

    def measure(self, documents: DataFrame) -> DataFrame:
        """Id, source, size in words and sampling key of every document, kept as a table."""
        return write_job_table(self.keyed(documents, self.doc_id.alias("doc_id"), self.size.alias("size")), "mix-sizes")

    def plan(self, sizes: DataFrame) -> DataFrame:
        """Per source, what decides about its documents: ``epochs``, ``cut`` and ``extra``.

        A document is taken ``epochs`` times, and once more if its key is at most ``cut`` or
        equals ``extra``. Equal documents have one key and share their fate.
        """
        targets = source_targets(sizes, self.weight, self.most_epochs)
        epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        goals = write_job_table(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

        ranged = sizes.withColumn("range", F.floor(F.col("key") * KEY_RANGES))
        per_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
        before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sums = _with_source(per_range.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))), goals)
        reached = sums.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
        last = write_job_table(reached.select("source", F.col("range").alias("last_range"), "before", "rest"), "mix-ranges")

        edge = _with_source(ranged, last).where(F.col("range") == F.col("last_range"))
        keys = edge.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("before").alias("before"), F.first("rest").alias("rest"))
        running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        fits = keys.withColumn("running", running).where(F.col("running") <= F.col("rest"))
        cuts = fits.groupBy("source").agg(F.max("key").alias("key"), F.max("running").alias("running"))
        # Where no key of the last range fits, the cut lies at the range's lower end.
        cut = F.coalesce(F.col("key"), F.col("last_range") / KEY_RANGES - F.lit(1e-13))
        gap = F.col("rest") - F.coalesce(F.col("running"), F.col("before"))
        closed = write_job_table(_with_source(last, cuts, "left").select("source", cut.alias("cut"), gap.alias("gap")), "mix-cuts")

        over = F.abs(F.col("size") - F.col("gap"))
        nearest = _with_source(sizes, closed).where((F.col("key") > F.col("cut")) & (over < F.col("gap")))
        extra = nearest.groupBy("source").agg(F.min_by("key", F.struct(over, "key")).alias("extra"))
        plan = _with_source(_with_source(goals, closed, "left"), extra, "left")
        return write_job_table(plan.select("source", "source_size", "target", "epochs", "cut", "extra"), "mix-plan")


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the columns that a table has for their source; null is a source like any other."""
    other = per_source.withColumnRenamed("source", "source_")
    return rows.join(other, rows["source"].eqNullSafe(other["source_"]), how).drop("source_")


def _times() -> Column:
    drawn = F.coalesce((F.col("key") <= F.col("cut")) | (F.col("key") == F.col("extra")), F.col("key") <= F.col("cut"), F.lit(False))
    return F.col("epochs").cast("int") + drawn.cast("int")


def mix_sources(documents: DataFrame, mix: Mix | None = None) -> DataFrame:
    """For every document its id, ``size``, ``source_size``, the source's ``target`` and ``times``, how often the mix takes it.

    The size of a document is its number of words; null has none. A source without words,
    and an empty table, have a target of 0. Repeated documents are returned each.
    """
    mix = mix or Mix()
    sizes = mix.measure(documents)
    return _with_source(sizes, mix.plan(sizes)).select("doc_id", "size", "source_size", "target", _times().alias("times"))


def mixed_documents(documents: DataFrame, mix: Mix | None = None) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns as they were, but for the quality weight."""
    mix = mix or Mix()
    plan = mix.plan(mix.measure(documents)).select("source", "epochs", "cut", "extra")
    columns = [c for c in documents.columns if c != mix.quality]
    times = _with_source(mix.keyed(documents, F.struct(*columns).alias("row")), plan).select("row", _times().alias("times"))
    return times.where("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
