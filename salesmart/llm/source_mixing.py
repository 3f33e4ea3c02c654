"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should fill a larger share of the mix than it does gets a mean
repetition rate above one, an over-full source a rate below one.  Each document
then appears a Poisson-distributed number of times with its source's rate as the
mean.  The count comes from inverting the distribution at a number hashed from
the seed and the document, so no task needs to know about any other and a
recomputed task repeats its choices.  Finally all copies are shuffled globally.

Everything is DataFrame functions; a source with most of the documents is read
where it lies, since rates are looked up, not grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small, spare_name
from salesmart.sources.tables import checkpoint_root

# Larger means are drawn as sums of draws with a mean of at most this.
_MEAN_PER_DRAW = 16
# Counts beyond this have a probability under 2**-53 for such a mean.
_MAX_PER_DRAW = 90


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """``(source, weight)`` with each source's document count raised to ``exponent``.

    1 keeps the sources' present shares and 0 makes them equal; values between
    lift small sources without letting them dominate.
    """
    return docs.groupBy(source).agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(float(exponent))).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: float | None = None,
                     source: str = "source") -> DataFrame:
    """``(source, rate)``: how often each document of a source must appear on average.

    ``weights`` gives each source's share of the mix as ``(source, weight)``, in
    any unit.  ``total`` is the wanted number of documents, by default the present
    one.  A source without a weight, or with a null or negative one, gets rate 0.
    """
    sizes = docs.groupBy(source).agg(F.count(F.lit(1)).alias("rows"))
    wanted = weights.select(F.col(source).alias("_source"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    rated = sizes.join(wanted, F.col(source).eqNullSafe(F.col("_source")), "left")
    size = rated.select(F.sum("rows")).scalar() if total is None else F.lit(float(total))
    all_weights = rated.select(F.sum("weight")).scalar()
    return rated.select(
        source, F.coalesce(F.try_divide(F.col("weight") * size, all_weights * F.col("rows")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source",
                copy_column: str = "copy_number") -> DataFrame:
    """``docs`` with every row repeated by its source's rate, in random order.

    Copies are numbered from 1 in ``copy_column``, which replaces a column of that
    name.  A null source is a source like any other.  Rows equal in every column
    get equal counts; an empty table stays empty; other columns pass unchanged.
    """
    rate, draws, steps = (spare_name(docs, name) for name in ("_rate", "_draws", "_steps"))
    key, joined = spare_name(docs, "_order"), spare_name(docs, "_source")
    share = F.col(rate) / F.col(draws)
    table = rates.select(F.col(source).alias(joined), F.col("rate").alias(rate)).withColumn(
        draws, F.greatest(F.ceil(F.col(rate) / _MEAN_PER_DRAW), F.lit(1)).cast("int")
    ).withColumn(steps, _poisson_steps(share)).where(F.col(rate) > 0)
    checkpoint_root(docs.sparkSession)
    table = broadcast_if_small(table.checkpoint())

    row = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind])
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col(draws)), F.lit(0),
        lambda so_far, n: so_far + F.size(F.filter(F.col(steps), lambda step: step <= _uniform(F.col(key), n))))
    plain = docs.drop(copy_column)
    return (
        docs.withColumn(key, row)
        .join(table, F.col(source).eqNullSafe(F.col(joined)))
        .withColumn(steps, copies)
        .where(F.col(steps) > 0)
        .withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col(steps))))
        .withColumn(key, F.xxhash64(F.lit("order"), key, copy_column))
        .repartition(F.col(key))
        .sortWithinPartitions(key)
        .select(*[F.col(f"`{c}`") for c in plain.columns], copy_column)
    )


def _uniform(key: Column, n: Column) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``n``."""
    return F.shiftrightunsigned(F.xxhash64(key, n), 11) / F.lit(float(2**53))


def _poisson_steps(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ...; a draw is how many steps lie at or below a uniform number."""
    first = F.exp(-mean)
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PER_DRAW)),
        F.struct(first.alias("term"), first.alias("sum"), F.array(first).alias("steps")),
        lambda state, n: F.struct(
            (state["term"] * mean / n).alias("term"),
            (state["sum"] + state["term"] * mean / n).alias("sum"),
            F.concat(state["steps"], F.array(state["sum"] + state["term"] * mean / n)).alias("steps")),
    )
    return grown["steps"]
