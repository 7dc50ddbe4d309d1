"""Groups of linked items: connected components, and candidate keys turned into components.

Nothing here gathers a graph or the items of one key in one place. Components come from repeated
contraction: every vertex is replaced by one of its neighbours, edges inside a merged vertex
vanish, and the rounds end when no edge is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.frames import sent, settled, written


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of the undirected edges (a, b).

    ``component`` is the smallest id that can be reached. Repeated edges, both directions of an
    edge and loops are allowed; rows with a null end are ignored; no edges give no rows.

    Every other round contracts towards small ids, which ends star-shaped groups at once. The
    rounds between contract towards small hashes of the ids, so that a long chain in id order
    shrinks by a constant factor as well.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b")
    both = written(edges.union(edges.select("b", "a")).distinct())
    root = None
    turn = 0
    while root is None or not both.isEmpty():
        rank = (lambda v: F.xxhash64(v, F.lit(turn))) if turn % 2 else (lambda v: F.lit(0).cast("long"))
        ranked = both.select("a", F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("to")).alias("near"))
        own = F.struct(rank(F.col("a")).alias("rank"), F.col("a").alias("to"))
        best = ranked.groupBy("a").agg(F.min("near").alias("near"))
        step = written(best.select(F.col("a").alias("id"), F.least("near", own)["to"].alias("to")))
        if root is None:
            root = step.select("id", F.col("to").alias("at"))
        else:
            moved = step.select(F.col("id").alias("at"), "to")
            root = written(root.join(moved, "at", "left").select("id", F.coalesce("to", "at").alias("at")))
        ends = both.join(step.select(F.col("id").alias("a"), F.col("to").alias("ta")), "a")
        ends = ends.join(step.select(F.col("id").alias("b"), F.col("to").alias("tb")), "b")
        both = written(ends.where("ta != tb").select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct())
        turn += 1
    smallest = written(root.groupBy("at").agg(F.min("id").alias("component")))
    return root.join(smallest, "at").select("id", "component")


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The rows (key, id) whose key has several ids, with their number as ``shared_by``.

    Rows are moved once, and those of keys with a single id, nearly all in most corpora, are never stored.
    """
    counted = keyed.select("key", "id", F.count(F.lit(1)).over(Window.partitionBy("key")).alias("shared_by"))
    return written(counted.where("shared_by > 1"))


def linked_groups(
    shared: DataFrame,
    verified: Callable[[DataFrame], DataFrame],
    near: Callable[[Column, Column], Column] = lambda a, b: F.lit(True),
    candidates: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Components (id, component) of the links among items that share a key.

    ``shared`` is what :func:`shared_keys` returns: the ids of one key are candidates of one another. ``verified`` takes
    distinct pairs (a, b) with a < b and returns those that are links. ``near`` says from two ids
    alone whether they can be linked; an id may be a struct that holds more than a number for
    this. Items without a link have no row.

    The components are those of all links within keys, but not all pairs are compared. First the
    ids of each key meet two leaders: the busiest id (with most candidates over all its keys) and
    the smallest. Then only ids outside the key's largest component so far meet the ids of other
    components. So thousands of near copies that share a key cost a few comparisons each.

    Copies that are no links of their leaders still meet all others of their key. ``candidates`` may
    say which of them can be links: it takes the remaining ids (id, component) and those among them
    outside a largest component, and returns all pairs (a, b) of an id outside and one of another component that can be links.
    """
    busy = settled(shared.groupBy("id").agg(F.sum("shared_by").alias("busy")))
    leaders = shared.join(sent(busy), "id").groupBy("key")
    leaders = settled(leaders.agg(F.max(F.struct("busy", "id"))["id"].alias("busiest"), F.min("id").alias("least")))
    met = shared.join(sent(leaders), "key").select(F.col("id").alias("a"), F.explode(F.array("busiest", "least")).alias("b"))
    links = settled(verified(_pairs(met, near)))
    found = settled(components(links))

    at = F.coalesce("component", "id").alias("component")
    placed = written(shared.select("key", "id").join(sent(found), "id", "left").select("key", "id", at))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("n").alias("parts"))
    mixed = settled(main.where("parts > 1").select("key", "main"))
    inside = written(placed.join(sent(mixed), "key"))
    outside = inside.where("component != main")
    if candidates:
        rest = candidates(inside.select("id", "component").distinct(), outside.select("id").distinct())
    else:
        outside = outside.select("key", F.col("id").alias("b"), F.col("component").alias("other"))
        rest = inside.join(outside, "key").where("component != other").select(F.col("id").alias("a"), "b")
    more = settled(verified(_pairs(rest, near)))
    return found if more.isEmpty() else components(links.union(more))


def _pairs(rows: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    rows = rows.where((F.col("a") != F.col("b")) & near(F.col("a"), F.col("b")))
    return settled(rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def ends(pairs: DataFrame) -> DataFrame:
    """The distinct ids of the pairs."""
    return settled(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())


def with_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """(a, b, da, db): the pairs with what ``details`` (id, detail) says of both ends."""
    left = pairs.join(details.select(F.col("id").alias("a"), F.col("detail").alias("da")), "a")
    return left.join(details.select(F.col("id").alias("b"), F.col("detail").alias("db")), "b")
