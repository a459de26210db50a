"""Jobs stay exact when one key holds a third of the rows: a probed URL repeated under new ids, and one
website shared by a third of the firms, most of them without an address."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from firmlens.plans import catalog
from firmlens.plans.reference_sql import all_sql
from firmlens.sources.tables import SCHEMAS
from frames import assert_same_rows, duck

SKEW_JOBS = ["site_status", "site_status_history", "firm_health_report", "reconcile_websites", "startup_issue_log",
             "current_startups", "geocode_firms", "merge_snapshots", "translate_descriptions"]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        if name == "probes":
            hot = df.groupBy("url").count().orderBy(F.desc("count"), "url").first()["url"]
            n = df.count()
            copies = df.where(F.col("url") == hot)
            k = max(1, (n // 2) // max(copies.count(), 1))
            extra = (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(k))))
                     .withColumn("probe_id", F.col("probe_id") + F.col("_copy").cast("long") * 10 ** 9).drop("_copy"))
            df = df.unionByName(extra)
        if name == "startups":
            hot_firm = F.pmod(F.xxhash64("record_id"), F.lit(3)) == 0
            df = (df.withColumn("_hot", hot_firm)
                  .withColumn("startup_website_merged",
                              F.when(F.col("_hot"), F.lit("https://www.gruenderportal.example/profil"))
                              .otherwise(F.col("startup_website_merged")))
                  .withColumn("startup_street", F.when(F.col("_hot"), F.lit(None)).otherwise(F.col("startup_street")))
                  .withColumn("startup_city", F.when(F.col("_hot"), F.lit(None)).otherwise(F.col("startup_city")))
                  .withColumn("startup_postal", F.when(F.col("_hot"), F.lit(None)).otherwise(F.col("startup_postal")))
                  .drop("_hot").select(*SCHEMAS["startups"].fieldNames()))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", SKEW_JOBS)
def test_jobs_exact_under_skew(spark, skewed_dir, name):
    assert_same_rows(catalog.JOBS[name](spark, skewed_dir), duck(skewed_dir), all_sql()[name])
