"""Mix document sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again from the start
when it runs out.  A document copy's virtual finish time is the number of
words its source has sent by then, divided by the source's target.  In the
order of these times all sources advance together, so cutting that order at
the total budget leaves each source near its target.

The order inside a source is the order of a hash of the document, so the cut
comes down to one hash value per source and pass.  Choosing documents is then
a comparison on each row: no text is shuffled, sorted or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.checked_joins import if_few
from millrace.llm.text_stats import WORD
from millrace.session import checkpoint_root

#: Rows that one sorted stretch of a source, or of the queue, holds on average.
STRETCH = 5000


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def queue_place(doc_id: Column, text: Column) -> Column:
    """Where a document stands in its source's shuffled order; the same in every run."""
    return F.xxhash64(F.lit("queue"), doc_id, text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_passes: int) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``n_rows``, ``target``.

    Sources in code point order, null last, take ``weights`` in turn.  The
    total is ``budget`` times all sizes.  A source gives at most ``max_passes``
    times its size; what it can't give goes to the others by weight.  With the
    sources sorted by how soon they run out, running sums give the level at
    which the rest is shared, so this takes two windows over one row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    ranked = totals.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("_weight", F.get(F.lit([float(w) for w in weights]), F.col("_rank") % len(weights)))
    most = max_passes * F.col("source_size")
    every = Window.partitionBy()
    soonest = Window.orderBy(most / F.col("_weight"), "_rank")
    by_limit = soonest.rowsBetween(Window.unboundedPreceding, -1)
    shared = ranked.select(
        "*",
        (budget * F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(by_limit), F.lit(0))).alias("_left"),
        (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(by_limit), F.lit(0.0))).alias("_weights"),
    )
    # The level if this source and all after it share by weight; the first that doesn't run out sets it.
    level = F.col("_left") / F.col("_weights")
    fits = F.when(level * F.col("_weight") <= most, level)
    whole = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levelled = shared.withColumn("_level", F.first(fits, ignorenulls=True).over(whole))
    target = F.least(most.cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), most.cast("double")))
    return levelled.select("source", "source_size", "n_rows", target.alias("target"))


def plan_mix(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_passes: int = 2
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``last_places``.

    ``sizes`` has ``source``, ``place`` (from ``queue_place``) and ``size``, one
    row per document.  ``last_places`` holds, for each pass over the source,
    the last place that the mix takes, null if it takes none in that pass.
    Running sums are taken over stretches of a source's order and over the
    stretches' totals, so that a source with most of the rows is spread out.
    """
    checkpoint_root(sizes.sparkSession)
    targets = source_targets(sizes, weights, budget, max_passes).checkpoint()
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    stretches = F.ceil(F.col("n_rows") / STRETCH)
    share = F.call_function("shiftrightunsigned", F.col("place").bitwiseXOR(F.lit(-(2**63))), F.lit(11)) / float(2**53)
    placed = sizes.alias("s").join(if_few(targets).alias("t"), same_source).select(
        F.coalesce(F.hash("t.source"), F.lit(0)).alias("_source_hash"), "t.*", "s.place", "s.size",
        F.floor(share * stretches).alias("_stretch"),
    )
    key = ["_source_hash", "source", "_stretch"]
    sums = placed.groupBy(*key).agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_source_hash", "source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*key, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*key).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("_inside", F.sum("size").over(inside)).alias("p").join(
        starts.alias("b"),
        (F.col("p._source_hash") == F.col("b._source_hash")) & (F.col("p._stretch") == F.col("b._stretch"))
        & F.col("p.source").eqNullSafe(F.col("b.source")),
    ).select("p.source", "source_size", "target", "place", "size", (F.col("_start") + F.col("_inside")).alias("_sent")).checkpoint()

    def finish(n_pass: int) -> Column:
        return (F.col("_sent") + n_pass * F.col("source_size")) / F.col("target")

    end = _budget_end(running.where("size > 0"), [finish(i) for i in range(max_passes)], budget)
    lasts = running.where("size > 0").groupBy("source").agg(
        F.array(*[F.max(F.when(finish(i) <= end, F.col("place"))) for i in range(max_passes)]).alias("last_places")
    )
    nothing = F.array(*[F.lit(None).cast("long")] * max_passes)
    return targets.alias("t").join(lasts.alias("s"), same_source, "left").select(
        "t.source", "source_size", "target", F.coalesce("last_places", nothing).alias("last_places")
    )


def _budget_end(running: DataFrame, finishes: list[Column], budget: float) -> float:
    """The latest finish time up to which all copies together stay within the budget."""
    totals = running.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).first()
    if not totals["words"]:
        return 0.0
    steps = totals["n"] // STRETCH + 1
    copies = running.select("size", F.explode(F.array(*finishes)).alias("finish"))
    copies = copies.withColumn("_step", F.floor(F.col("finish") * steps))
    sent = F.sum("_words").over(Window.orderBy("_step"))
    cut = (
        copies.groupBy("_step").agg(F.sum("size").alias("_words"))
        .select("_step", (sent - F.col("_words")).alias("_before"), sent.alias("_sent"))
        .where(F.col("_sent") > budget * totals["words"])
        .orderBy("_step").limit(1).collect()
    )
    if not cut:
        return float("inf")
    in_cut = copies.where(F.col("_step") == cut[0]["_step"]).groupBy("finish").agg(F.sum("size").alias("_words"))
    last = in_cut.withColumn("_sent", cut[0]["_before"] + F.sum("_words").over(Window.orderBy("finish"))).where(
        F.col("_sent") <= budget * totals["words"]
    ).agg(F.max("finish")).first()[0]
    return cut[0]["_step"] / steps if last is None else last


def with_copies(docs: DataFrame, plan: DataFrame, place: Column, *facts: str) -> DataFrame:
    """Add ``copies`` (how often the mix takes the row) and these facts of its source to ``docs``, in place of columns so named."""
    # One row per source: with few sources no document moves to be joined.
    planned = if_few(plan.checkpoint()).select(F.struct("source", "source_size", "target", "last_places").alias("_plan"))
    taken = F.size(F.filter("_plan.last_places", lambda last: last >= F.col("_place")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*facts, "copies")]
    joined = docs.select(*kept, place.alias("_place")).join(planned, F.col("source").eqNullSafe(F.col("_plan.source")))
    return joined.select(*kept, *[f"_plan.{fact}" for fact in facts], taken.cast("long").alias("copies"))


def mix_report(docs: DataFrame, **limits) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (words, repeats counted), one row per input row.
    Null texts have size 0, null sources form a source of their own, repeated
    rows are taken or left together, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), queue_place(F.col("doc_id"), F.col("text")).alias("place")
    ).checkpoint()
    mixed = with_copies(sizes, plan_mix(sizes, **limits), F.col("place"), "source_size", "target")
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be read.

    All other columns of ``docs`` stay as they are.
    """
    place = queue_place(F.col("doc_id"), F.col("text"))
    sizes = docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place"))
    checkpoint_root(docs.sparkSession)
    plan = plan_mix(sizes.checkpoint(), **limits)
    return with_copies(docs, plan, place).where("copies > 0")
