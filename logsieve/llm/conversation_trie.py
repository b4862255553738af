"""The trie of conversation prefixes: which openings are shared, by whom, and what sharing them saves.

Every distinct sequence of first turns is a node, and conversations that start
alike share nodes. Totals over all nodes below a node are taken by centroid
decomposition: a component of the forest is cut at its centroid, the node below
which at least half of it lies but no child has half; the total of the cut part
is added to every node from the centroid up to the component's top; and what is
left falls apart into components of at most half the weight. So the number of
cuts above any node is logarithmic, however long a conversation is. Components
too large for one task are cut by Spark, all of them at once in each round.

A prefix is known by a 128-bit digest, the exclusive or of digests of its turns
with their positions, so it can be computed piece by piece for long conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Long conversations are numbered and digested in stretches of this many turns.
STRETCH = 4096
#: Ids joined to one text before the digest over all ids of a node reads it.
_IDS_PER_BLOCK = 1024
#: A component of at most this weight (turns, repeats counted) is totalled within one task.
LOCAL_WEIGHT = 200_000


def _running(rows: DataFrame, add, **columns: Column) -> DataFrame:
    """``rows`` with running totals by ``add`` over each conversation in the order ``place``.

    Totals of whole stretches come first, so no window holds more than a stretch of a conversation.
    """
    stretches = rows.groupBy("conv_id", "stretch").agg(*[add(c).alias(f"_{n}") for n, c in columns.items()])
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv_id")
    stretches = stretches.select(
        "conv_id", "stretch", *[F.coalesce(add(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in columns],
        *[add(f"_{n}").over(every).alias(f"all_{n}") for n in columns],
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumns({f"own_{n}": c for n, c in columns.items()}).join(stretches, ["conv_id", "stretch"])
    both = (lambda a, b: a + b) if add is F.sum else (lambda a, b: a.bitwiseXOR(b))
    return joined.withColumns({n: both(add(f"own_{n}").over(so_far), F.col(f"_{n}")) for n in columns})


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with its depth and the digests ``h1``, ``h2`` of the turns up to it, ``p1``, ``p2`` up to the one before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
    )
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    said = said.select("*", stretch.alias("stretch"), F.struct("turn", "a", "b").alias("place"))
    numbered = _running(said, F.sum, depth=F.lit(1).cast("long")).select(
        "conv_id", "depth", F.col("all_depth").alias("n_turns"), "n_bytes", "a", "b"
    )
    placed = numbered.withColumns({"stretch": F.floor(F.col("depth") / STRETCH), "place": F.col("depth")})
    keys = {"h1": F.xxhash64("depth", "a", "b"), "h2": F.xxhash64("b", "a", "depth")}
    return _running(placed, F.bit_xor, **keys).select(
        "conv_id", "depth", "n_turns", "n_bytes", "h1", "h2",
        F.col("h1").bitwiseXOR(F.col("own_h1")).alias("p1"), F.col("h2").bitwiseXOR(F.col("own_h2")).alias("p2"),
    )


def roll_up(parents: list[int], weights: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Totals of ``values`` over each node of a tree and all nodes below it, by centroid decomposition.

    ``parents`` gives each node's parent, and -1 for node 0, the top. ``weights``
    are totals of positive numbers over the same nodes; they tell where to cut.
    """
    below: list[set[int]] = [set() for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            below[parent].add(node)
    weights, totals = list(weights), [[0, 0] for _ in parents]
    tops = [0] if parents else []
    while tops:
        top = centroid = tops.pop()
        whole = weights[top]
        while (heavy := next((n for n in below[centroid] if 2 * weights[n] >= whole), None)) is not None:
            centroid = heavy
        first = second = 0
        part = [centroid]
        while part:
            node = part.pop()
            first, second = first + values[node][0], second + values[node][1]
            part.extend(below[node])
        cut, node = weights[centroid], centroid
        while True:
            totals[node][0] += first
            totals[node][1] += second
            weights[node] -= cut
            if node == top:
                break
            node = parents[node]
        tops.extend(below[centroid])
        if centroid != top:
            below[parents[centroid]].remove(centroid)
            tops.append(top)
    return totals


def _component_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of whole components that come one after another, parents before children."""

    def solve(rows: list[tuple]) -> pd.DataFrame:
        place = {(r.h1, r.h2): k for k, r in enumerate(rows)}
        parents = [place[r.p1, r.p2] if k else -1 for k, r in enumerate(rows)]
        totals = roll_up(parents, [r.weight for r in rows], [(r.leaf, r.saved) for r in rows])
        return [(r.h1, r.h2, r.more_leaves + a, r.more_saved + b) for r, (a, b) in zip(rows, totals)]

    rows: list[tuple] = []
    for batch in batches:
        done: list[tuple] = []
        for row in batch.itertuples(index=False):
            if rows and (row.t1, row.t2) != (rows[0].t1, rows[0].t2):
                done += solve(rows)
                rows = []
            rows.append(row)
        yield pd.DataFrame(done, columns=["h1", "h2", "n_leaves", "saved_tokens"])
    yield pd.DataFrame(solve(rows), columns=["h1", "h2", "n_leaves", "saved_tokens"])


def _cut(nodes: DataFrame, passed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every component of ``nodes`` at its centroid: the nodes that are left, and the totals of the centroids.

    Any conversation that passes a node passes all nodes above it, so ``passed``
    tells which nodes lie between a centroid and the top, and which below it.
    """
    whole = nodes.groupBy("t1", "t2").agg(F.max("weight").alias("whole"))
    centre = F.min(F.struct("weight", "depth", "h1", "h2", "first_id")).alias("c")
    centroids = nodes.join(whole, ["t1", "t2"]).filter(2 * F.col("weight") >= F.col("whole")).groupBy("t1", "t2").agg(centre)
    centroids = centroids.checkpoint()

    # A node below the centroid hangs from one of its children, which becomes the top of a component.
    next_step = passed.select(
        F.col("conv_id").alias("first_id"), F.col("depth").alias("step"), F.col("h1").alias("s1"), F.col("h2").alias("s2"),
        (F.struct("p1", "p2")).alias("above"),
    )
    placed = nodes.join(centroids, ["t1", "t2"]).withColumn("step", F.when(F.col("depth") > F.col("c.depth"), F.col("c.depth") + 1))
    placed = placed.join(next_step, ["first_id", "step"], "left").withColumns({
        "below": F.coalesce(F.col("above") == F.struct("c.h1", "c.h2"), F.lit(False)),
        "is_centroid": (F.col("h1") == F.col("c.h1")) & (F.col("h2") == F.col("c.h2")),
    }).checkpoint()
    parts = placed.filter("below OR is_centroid").groupBy("t1", "t2").agg(
        F.sum("leaf").alias("part_leaves"), F.sum("saved").alias("part_saved")
    ).join(centroids, ["t1", "t2"]).select("t1", "t2", "c.*", "part_leaves", "part_saved").checkpoint()

    path = passed.select("conv_id", F.col("depth").alias("at"), F.col("h1").alias("a1"), F.col("h2").alias("a2")).join(
        parts, (F.col("conv_id") == F.col("first_id")) & (F.col("at") <= F.col("depth"))
    ).select(F.col("a1").alias("h1"), F.col("a2").alias("h2"), "t1", "t2", F.col("weight").alias("gone"), "part_leaves", "part_saved")
    added = placed.join(path, ["h1", "h2", "t1", "t2"], "left").withColumns({
        "weight": F.col("weight") - F.coalesce("gone", F.lit(0)),
        "more_leaves": F.col("more_leaves") + F.coalesce("part_leaves", F.lit(0)),
        "more_saved": F.col("more_saved") + F.coalesce("part_saved", F.lit(0)),
        "t1": F.when(F.col("below"), F.col("s1")).otherwise(F.col("t1")),
        "t2": F.when(F.col("below"), F.col("s2")).otherwise(F.col("t2")),
    }).checkpoint()
    totals = added.filter("is_centroid").select("h1", "h2", F.col("more_leaves").alias("n_leaves"), F.col("more_saved").alias("saved_tokens"))
    return added.filter("NOT is_centroid").select(nodes.columns), totals


def _subtree_totals(nodes: DataFrame, passed: DataFrame, local_weight: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` below every node: heavy components are cut until each fits one task."""
    done: list[DataFrame] = []
    while True:
        heavy = nodes.groupBy("t1", "t2").agg(F.max("weight").alias("whole")).filter(F.col("whole") > local_weight)
        heavy = heavy.select("t1", "t2").checkpoint()
        if heavy.isEmpty():
            break
        light = nodes.join(heavy, ["t1", "t2"], "left_anti")
        left, totals = _cut(nodes.join(heavy, ["t1", "t2"], "left_semi").select(nodes.columns), passed)
        done.append(totals)
        nodes = light.select(nodes.columns).union(left)
    local = nodes.repartition("t1", "t2").sortWithinPartitions("t1", "t2", "depth")
    totals = local.mapInPandas(_component_totals, "h1 long, h2 long, n_leaves long, saved_tokens long")
    for cut in done:
        totals = totals.union(cut)
    return totals


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending, comma-joined ``conv_id`` values of each node.

    Ids are sorted and joined in blocks of bounded size, which the digest then reads one after another.
    """
    block = F.floor(F.col("conv_id") / _IDS_PER_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("h1", "h2", block).agg(ids.alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for h1, h2, ids in zip(batch["h1"], batch["h2"], batch["ids"]):
                if node == (h1, h2):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (h1, h2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["h1", "h2", "ends_sha256"])
        yield pd.DataFrame([(*node, digest.hexdigest())] if node else [], columns=["h1", "h2", "ends_sha256"])

    ordered = blocks.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "block").select("h1", "h2", "ids")
    return ordered.mapInPandas(digests, "h1 long, h2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, local_weight: int = LOCAL_WEIGHT) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns; the root is the empty one, and
    every conversation belongs to it. ``conversations`` may name further
    ``conv_id`` values that have no turns. Returned:

    - ``conv_id``, ``depth``: the smallest conversation through the node, and its number of turns; together they name it
    - ``parent_conv_id``: the parent's ``conv_id``, NULL for the root
    - ``n_convs``, ``n_children``: conversations through the node, and its children
    - ``n_leaves``: nodes without children from here down
    - ``saved_tokens``: UTF-8 bytes of the last turn's text times the conversations beyond the first, from here down
    - ``ends_sha256``: digest of the ids of the conversations that end here, ascending and comma-joined

    Turns are taken in the order of ``turn``, NULL first, and by content where
    they tie, so repeated rows are repeated turns. A NULL role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    Without any conversation the result is empty. Other columns are ignored.
    """
    passed = _prefixes(turns).checkpoint()
    nodes = passed.groupBy("h1", "h2", "p1", "p2", "depth").agg(
        F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
    ).checkpoint()
    children = nodes.groupBy(F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(F.count(F.lit(1)).alias("n_children"))
    tops = passed.filter("depth = 1").select(F.col("conv_id").alias("first_id"), F.col("h1").alias("t1"), F.col("h2").alias("t2"))
    zero = F.lit(0).cast("long")
    nodes = nodes.join(children, ["h1", "h2"], "left").withColumn("n_children", F.coalesce("n_children", zero)).checkpoint()
    weighed = nodes.join(tops, "first_id").select(
        "t1", "t2", "h1", "h2", "p1", "p2", "depth", "first_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), zero.alias("more_leaves"), zero.alias("more_saved"),
    )
    totals = _subtree_totals(weighed, passed, local_weight)

    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.filter(F.col("conv_id").isNotNull()).distinct()
    last = passed.filter("depth = n_turns").select("h1", "h2", "conv_id")
    silent = ids.join(last, "conv_id", "left_anti").select(zero.alias("h1"), zero.alias("h2"), "conv_id")
    ends = _id_digests(last.union(silent))

    # All conversations meet at the root, so the forest below it is what was cut; the root takes the sum.
    below = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.count_if(F.col("n_children") == 0).alias("leaves"),
        F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("n_bytes")), zero).alias("saved_tokens"),
    )
    root = ids.agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").crossJoin(below).select(
        zero.alias("h1"), zero.alias("h2"), "first_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest("leaves", F.lit(1)).alias("n_leaves"), "saved_tokens",
    ).checkpoint()
    known = nodes.select("h1", "h2", "first_id").union(root.select("h1", "h2", "first_id"))
    parents = known.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("first_id").alias("parent_conv_id"))
    whole = nodes.join(parents, ["p1", "p2"]).join(totals, ["h1", "h2"]).select(root.columns).union(root)
    return whole.join(ends, ["h1", "h2"], "left").select(
        F.col("first_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
