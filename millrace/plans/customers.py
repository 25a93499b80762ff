"""Marketing's jobs over signup messages and the users table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import sources
from millrace.functions import messages as M
from millrace.operators import signups as S
from millrace.plans.signups import identity_clusters, run_stream
from millrace.session import checkpoint_root, run_folder, table_name
from millrace.streaming import signups as stream_jobs

ATTRIBUTES = list(M.USER_COLUMNS[1:])
# Attributes that differ in case only are the same.
CASELESS = ("country", "email")


def golden_records(rows: DataFrame) -> DataFrame:
    """One record per customer: the most frequent clean value of each attribute over all accounts.

    ``rows`` has the users-table columns.  Accounts that share an email
    address, directly or through others, are one customer.  Of equally
    frequent values the least one counts; NULL and blank ones never do.
    """
    checkpoint_root(rows.sparkSession)
    clean = {c: M.trimmed(F.lower(c) if c in CASELESS else F.col(c)) for c in ATTRIBUTES}
    # Equal rows are summed before anything is joined, and written out once
    # for the clusters and the records.
    counted = rows.where(F.col("login_username").isNotNull()).select(
        "login_username", *[F.nullif(value, F.lit("")).alias(c) for c, value in clean.items()]
    ).groupBy("login_username", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ATTRIBUTES])
    customer = ["cluster_id", "cluster_size"]
    votes = counted.join(identity_clusters(counted), "login_username").select(*customer, "n", F.inline(values)).groupBy(
        *customer, "attribute", "value"
    ).agg(F.sum("n").alias("n"))

    def winner(attribute: str):
        votes_for = (F.col("attribute") == attribute) & F.col("value").isNotNull()
        return F.min(F.when(votes_for, F.struct(-F.col("n"), "value")))["value"].alias(attribute)

    return votes.groupBy(*customer).agg(
        F.sum(F.when(F.col("attribute") == ATTRIBUTES[0], F.col("n"))).alias("source_rows"), *map(winner, ATTRIBUTES)
    ).select("cluster_id", F.col("cluster_size").alias("accounts"), "source_rows", *ATTRIBUTES)


def customer_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """One clean record per customer from all delivered signups and the users table."""
    signups = S.decode_users(sources.signup_messages(spark, folder))
    return golden_records(signups.unionByName(sources.site_users(spark, folder).select(*M.USER_COLUMNS)))


def welcome_offers(spark: SparkSession, folder: str) -> DataFrame:
    """One welcome offer per email address that signs up and is not in the users table yet, from the stream."""
    run, name = run_folder(spark, "welcome_offers"), table_name("offers")
    run_stream(stream_jobs.welcome_offers(
        sources.stream_signup_messages(spark, folder), sources.site_users(spark, folder), name,
        os.path.join(run, "offers"), os.path.join(run, "checkpoint"),
    ))
    return spark.table(name)
