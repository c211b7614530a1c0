"""Connected components of the client-card graph, as iterated DataFrame joins.

Nodes are client ids and card ids; an edge links a client and a card when a
purchase was made with the card by the client, or when a card record names
the client as owner. Components are found with the alternating large-star /
small-star method (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014): every round is a group-by for each node's smallest
neighbour and a join that re-points edges to it, and the graph collapses to
one star per component in O(log^2 n) rounds. No component is ever gathered
into one task; the edge table is checkpointed between rounds to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.settings import ensure_checkpoint_dir


def client_node(c):
    """Clients take even node numbers, cards odd ones, so both fit one long key."""
    return F.col(c) * 2


def card_node(c):
    """Node number of a card: odd, so cards never collide with clients."""
    return F.col(c) * 2 + 1


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = _undirected(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and each smaller-or-equal neighbour to the smallest of them."""
    both = _undirected(edges).where(F.col("v") <= F.col("u"))
    m = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(selves).where(F.col("u") != F.col("v")).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Edge count and hash sum: equal for equal edge sets."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is the least node number.

    ``edges`` has long columns ``u`` and ``v``. Rounds go on until one leaves
    the edges as they were.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint(eager=True)
    current = edges.where(F.col("u") != F.col("v"))
    before, digest = None, _edge_digest(current)
    while digest != before:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        before, digest = digest, _edge_digest(current)
    nodes = (edges.select(F.col("u").alias("node"))
             .unionByName(edges.select(F.col("v").alias("node"))).distinct())
    parent = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_p"))
    return (nodes.join(parent, "node", "left")
            .select("node", F.least(F.coalesce("_p", "node"), F.col("node")).alias("component")))


def shared_card_client_groups(purchases: DataFrame, payment_cards: DataFrame) -> DataFrame:
    """Clients linked through shared cards (by purchases or ownership), in groups of two or more.

    group_id is the least client id of the component, group_size its
    distinct clients and cards its distinct cards.
    """
    used = (purchases.where(F.col("client_id").isNotNull() & F.col("card_id").isNotNull())
            .select(client_node("client_id").alias("u"), card_node("card_id").alias("v")))
    owned = (payment_cards.where(F.col("client_id").isNotNull() & F.col("id").isNotNull())
             .select(client_node("client_id").alias("u"), card_node("id").alias("v")))
    edges = used.unionByName(owned).distinct()
    comp = connected_components(edges)
    is_client = (F.col("node") % 2) == 0
    node_id = F.floor(F.col("node") / 2).cast("bigint")
    groups = (comp.groupBy("component")
              .agg(F.min(F.when(is_client, node_id)).alias("group_id"),
                   F.count(F.when(is_client, 1)).alias("group_size"),
                   F.count(F.when(~is_client, 1)).alias("cards"))
              .where(F.col("group_size") >= 2))
    return (comp.where(is_client).join(groups, "component")
            .select(node_id.alias("client_id"), "group_id", "group_size", "cards"))
