"""Team roster reports: weekly report submissions, new members, display names.

Rosters come in two listings per team: ``sheet`` (the stored roster) and
``group`` (current group membership). Emails compare trimmed and lower-cased.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm_email


def listing(members: DataFrame, kind: str) -> DataFrame:
    """Rows of one listing with the email normalised: ``team, email``."""
    return members.filter(F.col("listing") == kind).select("team", norm_email(F.col("email")).alias("email"))


def in_period(submissions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Submissions with ``start <= submitted_at < end`` and a non-NULL normalised email."""
    return submissions.filter(
        (F.col("submitted_at") >= F.lit(start)) & (F.col("submitted_at") < F.lit(end))
    ).select(norm_email(F.col("email")).alias("email"), "submitted_at").filter(F.col("email").isNotNull())


def submission_status(members: DataFrame, submissions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    roster = listing(members, "sheet").select("email").distinct().withColumn("on_roster", F.lit(True))
    counts = in_period(submissions, start, end).groupBy("email").agg(F.count(F.lit(1)).alias("submissions"))
    return roster.join(counts, "email", "full_outer").select(
        "email",
        F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
        F.col("submissions").isNotNull().alias("submitted"),
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
    )


def missing_submitters(members: DataFrame, submissions: DataFrame, start: dt.datetime, end: dt.datetime,
                       exempt: DataFrame | None = None) -> DataFrame:
    roster = listing(members, "sheet").distinct()
    submitted = in_period(submissions, start, end).select("email").distinct()
    missing = roster.join(submitted, "email", "left_anti")
    if exempt is not None:
        missing = missing.join(exempt.select("email").distinct(), "email", "left_anti")
    return missing.select("team", "email")


def new_members(members: DataFrame) -> DataFrame:
    """Group members of each team absent from that team's stored roster."""
    current = listing(members, "group").distinct()
    known = listing(members, "sheet").distinct()
    return current.join(known, ["team", "email"], "left_anti")


def combine_rosters(members: DataFrame, exempt_team: str) -> DataFrame:
    """All roster rows minus members of ``exempt_team``; members of several teams stay repeated."""
    roster = listing(members, "sheet")
    exempt = roster.filter(F.col("team") == exempt_team).select("email").distinct()
    return roster.join(exempt, "email", "left_anti").select("team", "email")


def display_name(email: Column, contact: Column) -> Column:
    """First three characters of the contact name; else ``second first`` from ``first.second@``; else the local part."""
    local = F.substring_index(email, "@", 1)
    has_dot = local.contains(".")
    first = F.substring_index(local, ".", 1)
    rest = F.substring(local, F.length(first) + 2, 1 << 30)
    return F.when(contact.isNotNull(), F.substring(contact, 1, 3)).when(
        has_dot, F.concat(rest, F.lit(" "), first)).otherwise(local)


def display_names(members: DataFrame) -> DataFrame:
    contacts = members.select(norm_email(F.col("email")).alias("email"), "contact_name").groupBy("email").agg(
        F.min("contact_name").alias("contact"))
    return contacts.select("email", display_name(F.col("email"), F.col("contact")).alias("display_name"))


def reminder_digest(members: DataFrame, submissions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per roster team: the count of members not submitted and the reminder text."""
    teams = listing(members, "sheet").select("team").distinct()
    missing = missing_submitters(members, submissions, start, end).join(display_names(members), "email", "left")
    per_team = missing.groupBy("team").agg(
        F.count_distinct("email").alias("missing"),
        F.array_join(F.array_sort(F.collect_list("display_name")), ", ").alias("names"),
    )
    return teams.join(per_team, "team", "left").select(
        "team",
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.when(F.coalesce("missing", F.lit(0)) == 0, F.lit("all submitted")).otherwise(F.col("names")).alias("message"),
    )


def pick_one(members: DataFrame, seed: str) -> DataFrame:
    """Per team, the member with the smallest ``md5(seed || email)``, ties by email: repeatable."""
    roster = listing(members, "sheet").distinct()
    return roster.groupBy("team").agg(
        F.min_by("email", F.struct(F.md5(F.concat(F.lit(seed), F.col("email"))), F.col("email"))).alias("email"))
