"""Accounts linked through shared phone numbers or IP addresses, grouped transitively.

The links form a bipartite graph of users and identities (a valid phone or a
valid IPv4 address). Groups are its connected components, found by min-label
propagation: every user starts with its own uid as label; each round an
identity takes the smallest label of its users, each user the smallest label
of its identities and then the label of its label (pointer jumping, so long
chains of linked accounts converge in few rounds). Rounds repeat until no
label changes. No pair of
users is ever formed, so a heavily shared identity (one office IP behind
thousands of accounts) stays one row per account. Labels are written as a
table every round: that cuts lineage, and the next round's plan starts from the
table's real size. A checkpoint hands on its estimated size, and joins multiply
estimates, so after some rounds these numbers alone fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.ipv4 import is_ipv4
from lessonlog.sources.tables import discard, written


def identity_links(df: DataFrame) -> DataFrame:
    """Distinct (node, uid) links for identities held by at least two users."""
    phone = F.when(F.col("phone").rlike(r"^[0-9]{11}\z"), F.concat(F.lit("phone:"), F.col("phone")))
    ip = F.when(is_ipv4(F.col("ip")), F.concat(F.lit("ip:"), F.col("ip")))
    links = (
        df.select("uid", F.explode(F.array(phone, ip)).alias("node"))
        .where(F.col("node").isNotNull() & F.col("uid").isNotNull())
        .distinct()
    )
    shared = links.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("node")
    return links.join(shared, "node", "left_semi")


def shared_identity_groups(df: DataFrame) -> DataFrame:
    """uid, group_id (smallest uid of the group), group_size for groups of two or more users."""
    links = written(identity_links(df), "identity-links")
    started = written(links.select("uid").distinct().withColumn("label", F.col("uid")), "account-labels")
    # A compressed table of labels can be small enough for a broadcast, but not its rows in the driver.
    labels = started.hint("merge")
    while True:
        node_label = links.join(labels, "uid").groupBy("node").agg(F.min("label").alias("nl"))
        offered = links.join(node_label, "node").groupBy("uid").agg(F.min("nl").alias("nl"))
        stepped = labels.join(offered, "uid", "left").select(
            "uid", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a user also takes the label of its label, which halves
        # the remaining length of a chain of linked accounts every round.
        hop = stepped.select(F.col("uid").alias("_via"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "uid", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        )
        previous = labels.select("uid", F.col("label").alias("_old"))
        moved = jumped.join(previous, "uid").withColumn("_moved", F.col("label") < F.col("_old")).drop("_old")
        updated = written(moved, "account-labels")
        discard(started)
        started, labels = updated, updated.drop("_moved").hint("merge")
        if updated.where("_moved").isEmpty():
            break
    discard(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return out.select("uid", F.col("label").alias("group_id"), "group_size")
