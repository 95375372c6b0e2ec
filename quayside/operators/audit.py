"""Cloud inventory audit: which active resources must be stopped, and why.

An audit reads one inventory snapshot of instances, database instances and
clusters, and security groups with their inbound rules. It issues no stop
calls; its output is the list of resources with reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

REQUIRED_TAGS = ["name", "owner", "expiry-date"]
EXPIRY_KEY = "expiry-date"
ANY_IPV4 = "0.0.0.0/0"
REASONS = ["open_ingress", "no_tags", "expired", "missing_tags"]


def expiry_cutoff(as_of: dt.datetime) -> str:
    """Cutoff date text: the date of ``as_of + 9 hours - 1 day`` as yyyy-MM-dd."""
    return (as_of + dt.timedelta(hours=9) - dt.timedelta(days=1)).strftime("%Y-%m-%d")


def snapshot(inventory: DataFrame) -> DataFrame:
    """The inventory with repeated rows (overlapping listing pages) counted once."""
    return inventory.dropDuplicates(["resource_id"])


def is_active() -> Column:
    kind, state, engine = F.col("kind"), F.col("state"), F.col("engine")
    return (
        ((kind == "instance") & (state == "running"))
        | ((kind == "db-cluster") & (state == "available"))
        | ((kind == "db-instance") & (state == "available") & (engine.isNull() | (engine != "aurora")))
    )


def active_resources(inventory: DataFrame) -> DataFrame:
    """Running instances, available clusters and available non-``aurora`` database instances."""
    return snapshot(inventory).filter(is_active())


def open_groups(inventory: DataFrame) -> DataFrame:
    """Security groups with a rule admitting ``0.0.0.0/0`` exactly: ``region, group_id``."""
    return (
        snapshot(inventory)
        .filter((F.col("kind") == "security-group")
                & F.coalesce(F.exists("rules", lambda r: F.coalesce(F.array_contains(r["cidrs"], ANY_IPV4), F.lit(False))), F.lit(False)))
        .select("region", F.col("resource_id").alias("group_id"))
    )


def open_ingress(active: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per (active resource, attached open group) in the same region."""
    attached = active.select(
        "resource_id", "region", "kind", F.explode(F.array_distinct("group_ids")).alias("group_id"))
    return attached.join(open_groups(inventory), ["region", "group_id"], "left_semi").select(
        "resource_id", "group_id", "region", "kind")


def tag_keys(tags: Column) -> Column:
    """Distinct trimmed lower-case tag keys, sorted."""
    keys = F.transform(tags, lambda t: F.lower(strip_ws(t["key"])))
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())))


def missing_required(keys: Column) -> Column:
    return F.filter(F.array(*[F.lit(k) for k in REQUIRED_TAGS]), lambda k: ~F.array_contains(keys, k))


def expiry_tags(tags: Column) -> Column:
    return F.filter(tags, lambda t: F.coalesce(F.lower(strip_ws(t["key"])).contains(EXPIRY_KEY), F.lit(False)))


def is_expired(tags: Column, cutoff: str) -> Column:
    return F.exists(expiry_tags(tags), lambda t: F.coalesce(strip_ws(t["value"]) <= F.lit(cutoff), F.lit(False)))


def is_malformed(tags: Column) -> Column:
    def bad(t):
        v = strip_ws(t["value"])
        good = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        return ~F.coalesce(good, F.lit(False))
    return F.exists(expiry_tags(tags), bad)


def missing_tags(active: DataFrame) -> DataFrame:
    tagged = active.filter(F.col("tags").isNotNull()).withColumn("keys", tag_keys(F.col("tags")))
    return (
        tagged.withColumn("missing", missing_required(F.col("keys")))
        .filter(F.size("missing") > 0)
        .select("resource_id", "region", "kind", "missing", "keys")
    )


def expired_resources(active: DataFrame, as_of: dt.datetime) -> DataFrame:
    cutoff = expiry_cutoff(as_of)
    return (
        active.filter(F.col("tags").isNotNull() & (F.size(expiry_tags(F.col("tags"))) > 0))
        .select("resource_id", "region", "kind",
                is_expired(F.col("tags"), cutoff).alias("expired"),
                is_malformed(F.col("tags")).alias("malformed"))
    )


def verdicts(inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every active resource with its ``reasons`` (possibly empty), in the fixed reason order.

    Open ingress suppresses every other check; missing tags suppress the tag checks.
    """
    active = active_resources(inventory)
    flagged = open_ingress(active, inventory).select("resource_id").distinct().withColumn("is_open", F.lit(True))
    cutoff = expiry_cutoff(as_of)
    with_open = active.join(flagged, "resource_id", "left")
    tags = F.col("tags")
    keys = tag_keys(tags)
    tag_reasons = F.concat(
        F.when(is_expired(tags, cutoff), F.array(F.lit("expired"))).otherwise(F.array().cast("array<string>")),
        F.when(F.size(missing_required(keys)) > 0, F.array(F.lit("missing_tags"))).otherwise(F.array().cast("array<string>")),
    )
    reasons = (
        F.when(F.col("is_open").isNotNull(), F.array(F.lit("open_ingress")))
        .when(tags.isNull(), F.array(F.lit("no_tags")))
        .otherwise(tag_reasons)
    )
    return with_open.select("resource_id", "region", "kind", reasons.alias("reasons"))


def stop_verdict(inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    return verdicts(inventory, as_of).filter(F.size("reasons") > 0)


def verdict_summary(inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    v = verdicts(inventory, as_of)
    return v.groupBy("region", "kind").agg(
        F.count_distinct("resource_id").alias("active"),
        F.count_if(F.size("reasons") > 0).alias("to_stop"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS],
    )


def owners(tags: Column) -> Column:
    """Distinct trimmed values of the ``owner`` tags, or one NULL without any."""
    own = F.filter(tags, lambda t: F.coalesce(F.lower(strip_ws(t["key"])) == "owner", F.lit(False)))
    values = F.array_distinct(F.filter(F.transform(own, lambda t: strip_ws(t["value"])), lambda v: F.coalesce(v != "", F.lit(False))))
    return F.when(F.size(F.coalesce(values, F.array().cast("array<string>"))) > 0, values).otherwise(F.array(F.lit(None).cast("string")))


def owner_verdicts(inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every active resource with its stop reasons, once under each of its owners (NULL: none)."""
    named = active_resources(inventory).select("resource_id", F.explode(owners(F.col("tags"))).alias("owner"))
    return verdicts(inventory, as_of).join(named, "resource_id").select("owner", "resource_id", "region", "kind", "reasons")
