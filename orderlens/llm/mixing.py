"""Mix sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson draw says whose mean is its
source's target share over its present share. The draw comes from a hash of
the document, so a rerun, or a task that runs twice, gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import fresh_name, save

#: Largest mean of one draw; larger rates are the sum of several draws.
MAX_MEAN = 16.0
#: Repetitions that one draw can give: beyond these the chance is under 2**-53 at MAX_MEAN.
MAX_REPEATS = 80


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Each source's mean repetitions: ``source, rate``.

    Shares are measured in characters. ``weights`` gives the target share of
    each source relative to the others; sources that it doesn't name get none.
    By default all sources weigh the same. The expected size of the mix is the
    size of the input. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double"
        )
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "inner").drop("named")
    sizes = save(sizes, "source_sizes")
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights")).collect()[0]
    return sizes.select("source", (F.col("weight") / F.lit(total["weights"]) * F.lit(total["all"]) / F.col("size")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Chances of at most 0, 1, 2 ... repetitions."""
    first = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_REPEATS)),
        F.struct(first.alias("p"), F.array(first).alias("sums")),
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * mean / k)).alias("sums"),
        ),
    )
    return steps["sums"]


def _uniform(*parts: Column) -> Column:
    return (F.xxhash64(*parts).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each repeated by its draw, in random order over all partitions.

    Adds ``repetition`` (from 1; the name gets leading underscores if taken).
    Null texts and ids are drawn like others. Rows that are equal in id and
    text get equal draws. An empty table stays empty. See ``source_rates`` for ``weights``.
    """
    rates = source_rates(docs, weights).select(
        F.col("source").alias("_of"), F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int").alias("_draws"), "rate"
    )
    rates = save(rates.select("_of", "_draws", _cumulative(F.col("rate") / F.col("_draws")).alias("_sums")), "source_rates")
    columns = docs.columns
    repetition, order = fresh_name(docs, "repetition"), fresh_name(docs, "order_key")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    doc_id, text = F.col("_row.doc_id"), F.col("_row.text")
    drawn = packed.join(rates, F.col("_row.source").eqNullSafe(F.col("_of")), "inner").withColumn(
        "_times",
        F.aggregate(
            F.sequence(F.lit(1), F.col("_draws")),
            F.lit(0),
            lambda times, draw: times + _draw(_uniform(F.lit(seed), draw, doc_id, text), F.col("_sums")),
        ),
    )
    copies = drawn.select("_row", F.explode(F.sequence(F.lit(0), F.col("_times"))).alias("_copy")).where("_copy > 0")
    shuffled = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), "_copy", doc_id, text))
    return (
        shuffled.repartition(F.col(order))
        .sortWithinPartitions(order)
        .select("_row.*", F.col("_copy").alias(repetition))
    )


def _draw(chance: Column, sums: Column) -> Column:
    """The count whose cumulative chance first reaches ``chance``."""
    return F.size(F.filter(sums, lambda s: s < chance))
