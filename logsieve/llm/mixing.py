"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot ``i`` goes to the source in whose part of the
cumulated target shares the point ``i`` times the golden ratio, modulo 1,
falls, so every stretch of the mix already has about the wanted proportions.
Each source's documents are shuffled and laid end to end, again and again as
far as its target reaches, and cut into blocks of equal length, one for each
of the source's slots: its n-th slot takes its n-th block.

The golden ratio is taken as the ratio of two neighbouring Fibonacci numbers, of
which the larger is the number of points. Each point is then met exactly once,
and the slot of a point follows by multiplication, so that nothing has to be
looked up and sources may be as many as documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.words import word_count

_PIECES = 4096
_STRETCH = 1 << 16
#: Up to so many sources, their table (some 50 bytes each) is sent to every task instead of being shuffled.
_FEW_SOURCES = 100_000


def _with_sum_before(rows: DataFrame, name: str, amount: Column, order: Column) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all rows before each, in the order of ``piece`` and then ``order``.

    Only the sum of each piece, which is a range of rows that one task holds, is gathered.
    """
    sums = dict(rows.groupBy("piece").agg(F.sum(amount)).collect())
    before, passed = [], 0
    for piece in sorted(sums):
        before.append((piece, passed))
        passed += sums[piece]
    ahead = F.broadcast(rows.sparkSession.createDataFrame(before, "piece int, ahead long"))
    upto = F.sum(amount).over(Window.partitionBy("piece").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn(name, upto - amount).join(ahead, "piece").withColumn(name, F.col(name) + F.col("ahead")).drop("ahead")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight, each source getting at most ``most`` times its own.

    ``sizes`` has one row per source: ``name`` and ``size``. Sources in ascending
    order, NULL last, are numbered from 0 (``source``) and weigh ``weights``,
    repeated. What a source can't take is shared by weight among the rest until
    none is above its limit. Added are ``source``, ``target`` and ``piece``, a
    range of neighbouring sources.
    """
    by_name = F.col("name").asc_nulls_last()
    ranged = sizes.repartitionByRange(by_name).select("name", "size", F.spark_partition_id().alias("piece")).checkpoint()
    numbered = _with_sum_before(ranged, "source", F.lit(1).cast("long"), by_name).checkpoint()
    turn = (F.col("source") % len(weights)).cast("int")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    level, full = 0.0, -1
    while True:  # each step raises the level to what the sources that are not full yet can share
        above = weight * F.lit(level) > F.col("size") * F.lit(float(most))
        counts = numbered.groupBy(turn.alias("turn")).agg(
            F.count_if(above).alias("full"), F.count_if(~above).alias("open"),
            F.sum(F.when(above, F.col("size")).otherwise(0)).alias("taken"), F.sum("size").alias("size"),
        ).orderBy("turn").collect()
        now = sum(r["full"] for r in counts)
        share = sum(r["open"] * float(weights[r["turn"]]) for r in counts)
        if now == full or not share:
            break
        level, full = (sum(r["size"] for r in counts) - most * sum(r["taken"] for r in counts)) / share, now
    return numbered.withColumn("target", F.least(weight * F.lit(level), F.col("size") * F.lit(float(most))))


def golden_points(slots: int) -> tuple[int, int]:
    """The least Fibonacci number that is at least ``slots``, and the one before it."""
    before, points = 1, 2
    while points < slots:
        before, points = points, before + points
    return points, before


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source`` and the slot's ``rank`` in its source, for sources that share ``slots`` slots.

    ``sources`` has ``source``, ``n_slots`` and ``first``, the number of slots
    of all sources before it. Slot ``i`` belongs to the source that holds point
    ``i`` times ``before`` modulo ``points`` (see ``golden_points``). Points past
    the last source leave their slots out, so slots have gaps. Ranks are
    numbered within stretches of slots and by the stretches' counts, so no task
    holds all slots of a source.
    """
    points, before = golden_points(slots)
    chunks = sources.filter(F.col("n_slots") > 0).select(
        "source", "first", "n_slots", F.explode(F.sequence(F.lit(0), F.expr(f"(n_slots - 1) DIV {_STRETCH}"))).alias("chunk")
    ).repartition("source", "chunk")
    begin = F.col("chunk") * _STRETCH
    end = F.least(F.col("n_slots"), begin + _STRETCH) - 1
    point = chunks.select("source", F.explode(F.sequence(F.col("first") + begin, F.col("first") + end)).alias("point"))
    product = F.col("point").cast("decimal(19,0)") * F.lit(pow(before, -1, points)).cast("decimal(18,0)")
    dealt = point.select("source", (product % F.lit(points).cast("decimal(18,0)")).cast("long").alias("slot"))
    dealt = dealt.withColumn("stretch", F.expr(f"slot DIV {_STRETCH}")).checkpoint()
    counts = dealt.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("stretch")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot")) - 1
    return dealt.withColumn("within", within).join(
        counts.select("source", "stretch", earlier.alias("earlier")), ["source", "stretch"]
    ).select("slot", "source", (F.col("earlier") + F.col("within")).alias("rank"))


@dataclass(frozen=True)
class Mix:
    """``sources``: sizes and targets; ``rows``: the documents, each with a unique ``row``; ``segments``: what each slot takes of them."""

    sources: DataFrame
    rows: DataFrame
    segments: DataFrame


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, block_words: int = 512) -> Mix:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) to the weights; see ``source_targets``.

    ``rows`` has ``doc_id``, ``size`` (words), ``source`` (its number in
    ``sources``), ``source_size``, ``target`` and ``row``. ``segments`` has
    ``slot``, ``row``, ``start`` (the first word taken) and ``n_words``; read in
    the order of slots it is the mix. Over all slots a source gives its target,
    to the word, and no document is taken more than ``most`` times. Blocks have
    ``block_words`` words, or fewer where sources would get under 32 slots on
    average. Documents without words are never taken. Equal input gives an equal mix.
    """
    sized = docs.select(
        "doc_id", F.col("source").alias("name"), word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
    ).checkpoint()
    targets = source_targets(sized.groupBy("name").agg(F.sum("size").alias("size")), weights, most)
    n_sources, total = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, min(block_words, total // (32 * max(n_sources, 1))))
    reach = F.round("target").cast("long")
    sources = targets.withColumn("reach", reach).withColumn("n_slots", F.expr(f"(reach + {block - 1}) DIV {block}"))
    sources = _with_sum_before(sources, "first", F.col("n_slots"), F.col("source")).drop("piece").checkpoint()
    slots = sources.agg(F.coalesce(F.sum("n_slots"), F.lit(0))).first()[0]
    schedule = slot_schedule(sources, slots)

    known = sources.select("name", "source", F.col("size").alias("source_size"), "target", "reach")
    known = F.broadcast(known) if n_sources <= _FEW_SOURCES else known
    piece = F.pmod("place", F.lit(_PIECES)).alias("piece")
    placed = sized.join(known, sized["name"].eqNullSafe(known["name"])).select(
        "doc_id", "source", "size", "source_size", "target", "reach", "place", piece
    )
    order = Window.partitionBy("source", "piece").orderBy("place", "doc_id", "size")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = placed.select(
        "*", (F.sum("size").over(running) - F.col("size")).alias("within"), F.row_number().over(order).alias("nth")
    )
    pieces = placed.groupBy("source", "piece").agg(F.sum("size").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("source").orderBy("piece")) - F.col("n")
    rows = ordered.join(pieces.select("source", "piece", ahead.alias("ahead")), ["source", "piece"]).select(
        F.struct("source", "piece", "nth").alias("row"), "doc_id", "source", "size", "source_size", "target", "reach",
        (F.col("ahead") + F.col("within")).alias("offset"),
    ).checkpoint()

    # Where the document lies in its source's stream, once for each pass that begins before the target is reached.
    begins = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(ceil(most) - 1)), lambda p: F.col("offset") + p * F.col("source_size")),
        lambda b: b < F.col("reach"),
    )
    passes = rows.filter(F.col("size") > 0).select("row", "source", "size", "reach", F.explode(begins).alias("begin"))
    passes = passes.withColumn("end", F.least(F.col("begin") + F.col("size"), "reach"))
    ranks = F.sequence(F.expr(f"begin DIV {block}"), F.expr(f"(end - 1) DIV {block}"))
    pieces_taken = passes.select("row", "source", "begin", "end", F.explode(ranks).alias("rank"))
    first = F.greatest(F.col("begin"), F.col("rank") * block)
    last = F.least(F.col("end"), (F.col("rank") + 1) * block)
    taken = pieces_taken.select("row", "source", "rank", (first - F.col("begin")).alias("start"), (last - first).alias("n_words"))
    segments = schedule.join(taken, ["source", "rank"]).select("slot", "row", "start", "n_words")
    return Mix(sources.select("source", "name", "size", "target", "n_slots", "first"), rows.drop("reach", "offset"), segments)


def words_taken(mix: Mix) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken`` and ``slots``.

    ``taken`` counts repeats; ``slots`` are those in which the mix begins the
    document, ascending, one for each time it is taken.
    """
    taken = mix.segments.groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.sort_array(F.collect_list(F.when(F.col("start") == 0, F.col("slot")))).alias("slots")
    )
    return mix.rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slots"
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in the order of its slots: left out, once, or up to ``most`` times.

    Written as files, every stretch of the result has about the wanted shares.
    A document that the end of its source's target cuts is taken if at least
    half of its words are. Rows that share a ``doc_id`` count as one document,
    and rows without one are taken once, before all others.
    """
    taken = words_taken(mix_sources(docs, weights, most)).filter(F.col("doc_id").isNotNull())
    times = taken.groupBy("doc_id").agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("__times"), F.min("slots").alias("__slots")
    )
    whole = docs.select("doc_id", F.struct("*").alias("doc")).join(times, "doc_id", "left")
    copies = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce("__times", F.lit(0)))
    placed = whole.filter(copies > 0).select("doc", "__slots", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    slot = F.coalesce(F.get("__slots", F.col("copy")), F.lit(-1)).alias("slot")
    return placed.select("doc", slot).repartitionByRange("slot").sortWithinPartitions("slot").select("doc.*")
