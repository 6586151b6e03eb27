"""Detect attack campaigns: accounts whose failed logins are linked by shared IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs.logins.failures import is_failure
from pulseloom.operators.components import connected_components
from pulseloom.plans.reuse import materialize
from pulseloom.sources.tables import LOGIN_LOG
from pulseloom.storage import Location, scratch_folder


def login_attack_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts with failed logins into campaigns, linked transitively by shared IPs.

    Attackers who rotate IPs still reuse some, which connects the targeted accounts. Returns one
    row per user with `group_id` (the group's minimum user ID), `group_users`, `group_ips` and
    `group_failures`.
    """
    failures = LOGIN_LOG.read(spark, input_dir).where(
        is_failure() & F.isnotnull("user_id") & (F.col("ip") != "")
    )
    with scratch_folder(spark) as scratch_dir:
        user_components = materialize(_assign_user_components(failures, scratch_dir))
    group_stats = user_components.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("ips").alias("group_ips"),
        F.sum("failures").alias("group_failures"),
    )
    # With both join sides materialized, AQE can split the skewed partition of a dominant campaign.
    user_groups = user_components.select("user_id", "component").join(
        materialize(group_stats), "component"
    )
    return user_groups.drop("component")


def _assign_user_components(failures: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return each user's connected `component`, `failures` count and number of owned `ips`.

    An IP's owner is its minimum user ID. Users of an IP are linked to the owner rather than
    pairwise, so even a gateway shared by all users adds only one edge per user.
    """
    user_ip_counts = materialize(
        failures.groupBy("user_id", "ip").agg(F.count("*").alias("failures")),
        scratch_dir,
    )
    ip_owners = materialize(
        user_ip_counts.groupBy("ip").agg(F.min("user_id").alias("owner")), scratch_dir
    )
    edges = user_ip_counts.join(ip_owners, "ip").selectExpr(
        "user_id AS a", "owner AS b"
    )
    components = connected_components(edges, scratch_dir).withColumnRenamed(
        "node", "user_id"
    )
    return (
        user_ip_counts.selectExpr("user_id", "failures", "0 AS ips")
        .unionByName(
            ip_owners.selectExpr("owner AS user_id", "0L AS failures", "1 AS ips")
        )
        .groupBy("user_id")
        .agg(F.sum("failures").alias("failures"), F.sum("ips").alias("ips"))
        .join(components, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
