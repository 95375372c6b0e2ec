"""Account lookups for login requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, read_table


def login_lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct login request with its account, NULL fields when no account has exactly that id."""
    logins = requests.filter(F.col("action") == "login").dropDuplicates(["request_id"]).select("request_id", "ts", "q")
    one = accounts.dropDuplicates(["account_id"]).select("account_id", "name", "email", "created_at")
    return logins.join(one, F.col("q") == F.col("account_id"), "left").drop("q")


def account_login_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetch at most one account per login request by its id."""
    prepare(spark)
    return login_lookup(read_table(spark, tables_dir, "search_requests"), read_table(spark, tables_dir, "accounts"))
