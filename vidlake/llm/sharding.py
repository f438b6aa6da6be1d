"""Placing rows on shards by a tree of weighted hash draws."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard: its name, and its children or, for a shard, its number and weight."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


BASE_SHARDS = 16


def layout(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Node:
    """Shards of equal weight in racks, racks in regions, filled in order.

    Shards beyond ``BASE_SHARDS`` join one by one as in ``grown``, so a layout of
    one more shard always differs from this one by rows that move into it.
    """
    if shards > BASE_SHARDS:
        return grown(layout(shards - 1, per_rack, racks_per_region), shards - 1)
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    group = lambda nodes, size, kind: [Node(f"{kind}{i // size}", tuple(nodes[i:i + size])) for i in range(0, len(nodes), size)]
    return Node("root", tuple(group(group(leaves, per_rack, "rack"), racks_per_region, "region")))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, in a region and rack of its own.

    The new region is the only subtree whose weight changes, so rows move
    into the new shard and nowhere else.
    """
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    return replace(tree, children=(*tree.children, Node(f"region of shard{shard}", (Node(f"rack of shard{shard}", (leaf,)),))))


def place(key: Column, tree: Node) -> Column:
    """The shard (int) of each ``key``: at every level, the child with the best weighted draw.

    A child's draw is an exponential variable hashed from the key and the
    child's name, divided by its weight; the smallest wins. So a child wins in
    proportion to its weight, and changing one weight moves rows only into or
    out of that child. Needs no shuffle. Null keys share one shard.
    """
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(key, tree.children[0])
    uniform = lambda child: (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + 1) / F.lit(float(1 << 53))
    best = F.least(*(F.struct((-F.log(uniform(c)) / c.weight).alias("draw"), F.lit(i).alias("i")) for i, c in enumerate(tree.children)))["i"]
    chosen = F.element_at(F.array(*(place(key, c) for c in tree.children)), best + 1) if all(c.shard is not None for c in tree.children) else None
    if chosen is None:
        for i, child in enumerate(tree.children):
            chosen = F.when(best == i, place(key, child)) if chosen is None else chosen.when(best == i, place(key, child))
    return chosen
