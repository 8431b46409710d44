"""Physical vehicles behind property numbers: connected components over shared VINs and plates.

Property numbers are nodes; a VIN, or a plate together with its issuing state, is a group
key linking every property number that carries it. Pairs are never listed: each group is
reduced to its smallest label, so a key shared by a third of all rows costs one partial
aggregate, not a quadratic number of edges.

A key with very many members is divided first: each part gets a key of its own, and the parts' smallest
nodes share one more. The components are the same, and no task gets all members of one key.

Labels start as the node itself. Each round takes, per group key, the minimum label of its
members, gives every node the minimum over its groups, and then lets each node jump to its
label's own label (pointer jumping), which shortens long chains geometrically. Each node
carries its label from before the round, so the stop test (no label changed) is a filter
over the round's rows, not another join. Every round is checkpointed to the cluster's
checkpoint folder so the plan stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotstats.operators.joins import broadcast_if_small
from lotstats.session import checkpoint_root

#: Members of a key from which it is divided, and which its parts have on average.
KEY_MEMBERS = 10_000


def _links(identification: DataFrame) -> DataFrame:
    """``(node, key)`` for each row's VIN and plate, repeats kept."""
    key = lambda kind, a, b: F.when(F.col(a).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(a).alias("a"), b.alias("b")))
    keys = F.array(key("vin", "vin", F.lit(None).cast("string")), key("plate", "plate", F.col("plate_state")))
    return identification.select(F.col("property_number").alias("node"), F.explode(keys).alias("key")).filter("key is not null")


def link_keys(identification: DataFrame) -> DataFrame:
    """``(node, key)`` pairs: one per distinct property number and non-null VIN or plate."""
    return _links(identification).distinct()


def shared_keys(identification: DataFrame) -> DataFrame:
    """The pairs of :func:`link_keys` whose key may link anything: those on more than one row.

    Most VINs and plates are on one row alone. They are told apart by a count for each key's hash, so
    only the few others go through the search for components. Keys with equal hashes just stay in.
    """
    links = _links(identification).withColumn("hash", F.xxhash64("key"))
    several = links.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    return links.join(several, "hash", "left_semi").select("node", "key").distinct()


def divide_large_keys(members: DataFrame, most: int) -> DataFrame:
    """``members (node, key)`` with the same components, in which no key has many more than ``most`` nodes."""
    large = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts")).filter("parts > 1").checkpoint()
    if not large.limit(1).count():
        return members
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    divided = members.join(broadcast_if_small(large), "key", "left").select("node", F.struct("key", part.alias("part")).alias("key"))
    heads = divided.filter("key.part is not null").groupBy("key").agg(F.min("node").alias("node"))
    return divided.unionByName(heads.select("node", F.struct("key.key", F.lit(None).cast("bigint").alias("part")).alias("key")))


def connected_components(members: DataFrame, key_members: int = KEY_MEMBERS) -> DataFrame:
    """``(node, component)`` for every node of ``members (node, key)``; component = smallest node.

    Labels only ever fall, so the rounds end by themselves, however long a chain is.
    """
    checkpoint_root(members.sparkSession)
    members = divide_large_keys(members.checkpoint(eager=True), key_members).checkpoint(eager=True)
    labelled = members.withColumn("label", F.col("node"))
    while True:
        group_min = labelled.groupBy("key").agg(F.min("label").alias("glabel"))
        # All rows of a node carry the same label, so its minimum is the node's label before the round.
        spread = (labelled.join(group_min, "key").groupBy("node")
                  .agg(F.min("glabel").alias("label"), F.min("label").alias("_old")))
        hop = spread.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        new = (spread.join(hop, spread["label"] == hop["_n"], "left")
               .select("node", F.least("label", F.coalesce("_l", "label")).alias("label"), "_old")
               .checkpoint(eager=True))
        if new.filter(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return new.select("node", F.col("label").alias("component"))
        labelled = members.join(new.select("node", "label"), "node")


def vehicle_clusters(identification: DataFrame) -> DataFrame:
    """Property numbers in clusters of two or more, with the cluster id and size."""
    comps = connected_components(shared_keys(identification))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes.filter(F.col("cluster_size") >= 2), "component")
            .select(F.col("node").alias("property_number"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


def possible_repeats(arrivals: DataFrame, clusters: DataFrame) -> DataFrame:
    """``arrivals`` with their ``vehicle_id``, without those that are surely their vehicle's only one.

    A vehicle is its cluster id, or its own property number outside any cluster. Most property numbers
    are in no cluster and arrive once. The join has brought each number's rows together already, so
    they are left out there, before the rest is shuffled by vehicle.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy("property_number"))
    return (arrivals.join(clusters.select("property_number", "cluster_id"), "property_number", "left").withColumn("_rows", rows)
            .filter(F.col("cluster_id").isNotNull() | (F.col("_rows") > 1))
            .withColumn("vehicle_id", F.coalesce("cluster_id", "property_number")).drop("cluster_id", "_rows"))


def repeat_tows(receiving: DataFrame, clusters: DataFrame) -> DataFrame:
    """Physical vehicles with two or more distinct receipts of a real arrival."""
    from lotstats.functions.dates import is_zero
    arrivals = receiving.filter(~is_zero(F.col("receiving_date_time"))).select("property_number", "receipt_id", "receiving_date_time")
    return (possible_repeats(arrivals, clusters).groupBy("vehicle_id").agg(
        F.count_distinct("receipt_id").alias("tows"),
        F.min("receiving_date_time").alias("first_arrival"),
        F.max("receiving_date_time").alias("last_arrival"))
        .filter(F.col("tows") >= 2)
        .select("vehicle_id", F.col("tows").cast("bigint"), "first_arrival", "last_arrival"))
