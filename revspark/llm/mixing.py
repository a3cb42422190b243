"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspark.llm.storage import apart, documents, saved

MAX_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)
RANK_BINS = 4096
MIX_COLUMNS = ("_size", "_source_size", "_target", "_copies")


def text_size(text: str = "text") -> Column:
    """Number of words, runs of characters other than ASCII whitespace; 0 for null."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(squeezed, r"[\x20\x09-\x0D]+", "")).cast("long")


def allot(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Target size of each source.

    All sizes together are shared by weight.  A target stops at ``max_repeats``
    times its source's size; the excess is shared again by weight among the
    others until none is above.
    """
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > max_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def pareto_rank(draw: Column, fraction: Column, size: Column, mean_size: Column) -> Column:
    """A document's place, from 0 to 1, in the order in which extra copies are taken.

    The odds of its random draw are divided by the odds of its inclusion.  Those
    are the source's, up to twice as high for documents longer than its mean
    and down to half for shorter ones.
    """
    leaning = F.greatest(F.lit(0.5), F.least(F.lit(2.0), size / F.nullif(mean_size, F.lit(0.0))))
    rank = draw / (1 - draw) / F.nullif(fraction / (1 - fraction) * leaning, F.lit(0.0))
    return rank / (1 + rank)


def random_draw(docs: DataFrame, text: str = "text", seed: int = 17) -> Column:
    """A number between 0 and 1 from each row's text and, if there is one, doc_id."""
    ids = [F.col("doc_id").cast("string")] if "doc_id" in docs.columns else []
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ids, text), 11) + 0.5) / float(1 << 53)


def _next_cuts(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """(_source, cut, taken): how far each source's order is taken without passing its ``gap``.

    Only documents beyond ``after`` that fit the gap count.  Sums over
    ``RANK_BINS`` bins find the bin where the gap closes, and a running sum
    inside it the document, so no source is ever ordered in one task.
    """
    fits = ranked.join(F.broadcast(state), "_source").where("_size > 0 AND _size <= gap AND _rank > after")
    fits = fits.withColumn("bin", F.floor(F.col("_rank") * RANK_BINS))
    own = Window.partitionBy("_source")
    bins = fits.groupBy("_source", "bin", "gap").agg(F.sum("_size").alias("n"), F.max("_rank").alias("last"))
    bins = saved(bins.withColumn("until", F.sum("n").over(own.orderBy("bin"))), "mix-bins")
    whole = bins.where("until <= gap").groupBy("_source").agg(F.max("last").alias("cut"), F.max("until").alias("taken"))
    broken = bins.where("until > gap").groupBy("_source").agg(F.min("bin").alias("bin"), F.min(F.col("until") - F.col("n")).alias("before"))
    inside = fits.join(F.broadcast(broken), ["_source", "bin"]).groupBy("_source", "_rank", "before", "gap").agg(F.sum("_size").alias("n"))
    running = F.col("before") + F.sum("n").over(own.orderBy("_rank"))
    inside = inside.withColumn("taken", running).where("taken <= gap").groupBy("_source").agg(F.max("_rank").alias("cut"), F.max("taken").alias("taken"))
    return whole.unionByName(inside).groupBy("_source").agg(F.max("cut").alias("cut"), F.max("taken").alias("taken"))


def mix_sources(
    docs: DataFrame,
    weight_cycle: tuple[float, ...] = WEIGHT_CYCLE,
    max_repeats: int = MAX_REPEATS,
    source: str = "source",
    text: str = "text",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with _size, _source_size, _target and _copies: how often the mix takes each row.

    Sources in code-point order, null last, get the weights in turn.  A source
    whose target is r times its size gives every document floor(r) whole copies.
    The rest is a sample of fixed size: documents are ordered by the odds of a
    random number, drawn from their content and id, over the odds of their
    inclusion (``pareto_rank``), and taken until the target is reached.  Where
    the next one is too long for what is left, the order goes on with those
    that fit.  No document is taken more than ``max_repeats`` times.

    Reruns agree.  Null and empty texts have size 0 and are never taken extra;
    rows that repeat in every column are taken together.  The taken size stays
    below the target by less than any document that was not taken extra.

    Columns of ``docs`` named like the four added ones are replaced.

    The driver sees one row a source.
    """
    spark = docs.sparkSession
    docs = docs.drop(*MIX_COLUMNS)
    given = apart(docs, "_source", "_draw", "_whole", "_fraction", "_mean", "_cuts")
    size, key, draw = text_size(text), F.to_json(F.struct(F.col(source).alias("s"))), random_draw(docs, text, seed)
    sized = saved(docs.select(F.col(source).alias("_s"), key.alias("_source"), size.alias("_size"), draw.alias("_draw")), "mix-sizes")
    sums = {r._s: r for r in sized.groupBy("_s", "_source").agg(F.sum("_size").alias("n"), F.avg("_size").alias("mean")).collect()}
    order = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = {s: sums[s].n for s in order}
    targets = allot(sizes, {s: weight_cycle[i % len(weight_cycle)] for i, s in enumerate(order)}, max_repeats)
    rows, gaps = [], {}
    for s in order:
        ratio = targets[s] / sizes[s] if sizes[s] else 0.0
        whole = min(int(ratio + 1e-9), max_repeats)
        fraction = min(max(ratio - whole, 0.0), 1 - 1e-9)
        rows.append((sums[s]._source, sizes[s], targets[s], whole, fraction, sums[s].mean))
        if fraction > 0:
            gaps[sums[s]._source] = targets[s] - whole * sizes[s]
    plan = spark.createDataFrame(rows, "_source string, _source_size long, _target double, _whole int, _fraction double, _mean double")
    rank = pareto_rank(F.col("_draw"), F.col("_fraction"), F.col("_size"), F.col("_mean"))
    ranked = sized.join(F.broadcast(plan.where("_fraction > 0")), "_source").select("_source", "_size", rank.alias("_rank"))

    # A document is taken if it fits one of its source's gaps and ranks no later than that gap's cut.
    cuts: list[tuple[str, float, float]] = []
    after = dict.fromkeys(gaps, 0.0)
    while gaps:
        state = spark.createDataFrame([(s, gap, after[s]) for s, gap in gaps.items()], "_source string, gap double, after double")
        found = _next_cuts(ranked, state).collect()
        cuts += [(r._source, gaps[r._source], r.cut) for r in found]
        after |= {r._source: r.cut for r in found}
        gaps = {r._source: gaps[r._source] - r.taken for r in found}
    limits = spark.createDataFrame(cuts, "_source string, fits double, cut double").groupBy("_source").agg(F.collect_list(F.struct("fits", "cut")).alias("_cuts"))
    own = given.withColumns({"_source": key, "_size": size, "_draw": draw}).join(F.broadcast(plan.join(limits, "_source", "left")), "_source")
    extra = F.exists("_cuts", lambda c: (F.col("_size") <= c["fits"]) & (rank <= c["cut"])) & (F.col("_size") > 0)
    copies = (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("int")).alias("_copies")
    return own.select(*given.columns, *MIX_COLUMNS[:3], copies).toDF(*docs.columns, *MIX_COLUMNS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        F.col("_copies").alias("copies"),
    )
