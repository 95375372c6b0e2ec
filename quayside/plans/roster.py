"""Jobs over team rosters and weekly report submissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import roster as ro
from ..session import prepare, read_table, work_dir

UTC = dt.timezone.utc
WEEK_START = dt.datetime(2026, 3, 23, tzinfo=UTC)
WEEK_END = dt.datetime(2026, 3, 30, tzinfo=UTC)
EXEMPT_TEAM = "data-platform"
SEED = "2026-W13"


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "team_members")


def _submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_submissions")


def combine_rosters(spark: SparkSession, tables_dir: str, out_dir: str | None = None, exempt_team: str = EXEMPT_TEAM) -> DataFrame:
    """All team rosters as one list for an all-hands message, minus the sending team's members."""
    return ro.combine_rosters(_members(spark, tables_dir), exempt_team)


def submission_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every roster member marked submitted or not for the week, plus off-roster submitters."""
    return ro.submission_status(_members(spark, tables_dir), _submissions(spark, tables_dir), WEEK_START, WEEK_END)


def missing_submitters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each team's roster members with no report in the week."""
    return ro.missing_submitters(_members(spark, tables_dir), _submissions(spark, tables_dir), WEEK_START, WEEK_END)


def weekly_report_digest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per team, the reminder naming members who have not submitted, or an all-clear.

    The messages are written as a table, one per team, ready to post to the team channels.
    """
    out = work_dir(spark, "weekly_report_digest", out_dir)
    digest = ro.reminder_digest(_members(spark, tables_dir), _submissions(spark, tables_dir), WEEK_START, WEEK_END)
    digest.write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def new_team_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current group members of each team absent from its stored roster."""
    return ro.new_members(_members(spark, tables_dir))


def display_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Short display name per member from the contact directory or the email address."""
    return ro.display_names(_members(spark, tables_dir))


def pick_one_per_team(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: str = SEED) -> DataFrame:
    """One member per team, chosen at random but repeatably for ``seed``."""
    return ro.pick_one(_members(spark, tables_dir), seed)
