"""Table formats around the jobs, on small tables the tests build (odd rows included)."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.operators import companies, enrichment, timeline
from firmlens.sources import records


def test_region_code_file_keeps_text_and_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w") as f:
        f.write("NUTS3;CODE\n'DE111';'01067'\nDE112;01069\n'DE113';' 01067'\n")
    rows = records.scan_region_codes(spark, path).orderBy("ord").collect()
    assert [(r["nuts3"], r["code"]) for r in rows] == [("DE111", "01067"), ("DE112", "01069"), ("DE113", "01067")]


def test_keyed_json_flattens_to_one_row_per_object(spark):
    element = T.StructType([T.StructField("a", T.StringType()),
                            T.StructField("b", T.StructType([T.StructField("c", T.IntegerType())]))])
    doc = json.dumps({"x": [{"a": "1", "b": {"c": 2}}, {"a": "3"}], "y": []})
    out = records.flatten_keyed_json(spark.createDataFrame([(doc,)], "j string"), "j", element)
    assert sorted(tuple(r) for r in out.collect()) == sorted([("x", "1", 2), ("x", "3", None), ("y", None, None)])
    assert out.columns == ["index", "a", "b.c"]


def test_registry_flattens_in_registry_order(spark):
    doc = json.dumps({"Germany": [{"name": "TU A", "division": None, "shortName": "TUA"}, {"name": "Uni B"}],
                      "France": [{"name": "École C", "division": "Paris", "shortName": None}]})
    out = records.flatten_registry(spark.createDataFrame([(doc,)], "j string"), "j").orderBy("ord").collect()
    assert [(r["country_name"], r["name"], r["short_name"]) for r in out] == [
        ("Germany", "TU A", "TUA"), ("Germany", "Uni B", None), ("France", "École C", None)]


def test_union_of_lookups_keeps_first_table_first(spark):
    main = spark.createDataFrame([("a", "x", 2), ("b", "y", 1)], "k string, area string, ord int")
    extra = spark.createDataFrame([("a", "z")], "k string, area string")
    u = records.union_lookups(main, extra)
    first = u.groupBy("k").agg(F.min_by("area", "ord").alias("area"))
    assert sorted(tuple(r) for r in first.collect()) == [("a", "x"), ("b", "y")]


def test_conform_and_blank_sentinels(spark):
    schema = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("missing", T.StringType())])
    df = spark.createDataFrame([("r1", "5", "nan"), ("r2", None, " ")], "record_id string, n string, extra string")
    out = records.conform_columns(df, schema)
    assert out.columns == ["record_id", "n", "missing"] and out.dtypes[1][1] == "int"
    blanks = records.blank_sentinels(df).select("extra").collect()
    assert [r[0] for r in blanks] == ["", ""]


def test_records_round_trip_and_insert(spark):
    feats = spark.createDataFrame([("r1", "serial", 2.5), ("r2", None, None)],
                                  "record_id string, p_serial_founder string, total double")
    packed = records.pack_records(feats, "record_id", "2024-06-01")
    back = records.scan_records(packed.select("record.*"))
    assert sorted(tuple(r) for r in back.collect()) == [("r1", "serial", 2.5, "2024-06-01"),
                                                        ("r2", None, None, "2024-06-01")]
    assert records.scan_records(packed.select("record.*"), view=F.col("fields.total") > 1).count() == 1
    assert records.scan_records(packed.select("record.*"), max_records=1).collect()[0]["record_id"] == "r1"
    schema = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("n", T.IntegerType())])
    incoming = spark.createDataFrame([("old", "7"), ("old", "seven"), (None, None)], "record_id string, n string")
    created, rejected = records.insert_records(incoming, schema)
    assert sorted(r["n"] for r in created.collect() if r["n"] is not None) == [7]
    assert created.count() == 2 and [r["n"] for r in rejected.collect()] == ["seven"]
    again, _ = records.insert_records(incoming, schema)
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in created.collect())


def test_nested_entry_and_older_timelines(spark):
    df = spark.createDataFrame([([("a", 1), ("b", 2), ("b", 3)],), ([],)], "e array<struct<k:string,v:int>>")
    got = [r[0] for r in df.select(records.select_nested_entry(F.col("e"), "k", "b")["v"]).collect()]
    assert got == [2, None]
    t = spark.createDataFrame([("Aug 2020 – Present (3 yrs 2 mos)",), ("2019 - 2020",), (None,)], "t string")
    parts = t.select(*timeline.split_dated_duration(F.col("t"))).collect()
    assert [tuple(r) for r in parts] == [("Aug 2020", "Present", "3 yrs 2 mos"), (None, None, None),
                                         (None, None, None)]


def test_generated_descriptions_and_search_cards(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "web_pages.parquet"))
    gen = enrichment.generated_descriptions(pages).withColumnRenamed("description", "generated")
    plain = enrichment.page_descriptions(pages)
    both = gen.join(plain, "url").where(F.col("description").isNotNull() & (F.col("description") != ""))
    assert both.count() > 0
    assert both.where(F.col("generated") != F.concat("description", F.lit(enrichment.GENERATED_SUFFIX))).count() == 0
    cards = spark.read.parquet(os.path.join(sf_dir, "company_pages.parquet"))
    latest = companies.latest_pages(cards)
    assert companies.company_employees_search(latest).where(F.col("name") == "LinkedIn Member").count() == 0


def test_geocode_join_takes_the_newest_reply(spark):
    from firmlens.operators.enrichment import geocode_firms
    firms = spark.createDataFrame(
        [("r1", "Hauptstraße 1", " 10115", "Berlin"), ("r2", None, None, None), ("r3", "Weg  2", "20095", "Hamburg"),
         ("r4", "Gasse 3", "80331", "München")],
        "record_id string, startup_street string, startup_postal string, startup_city string")
    geo = spark.createDataFrame(
        [("Hauptstraße 1, 10115 Berlin", 52.5, 13.4, "Berlin, Deutschland", "2024-01-01 00:00:00"),
         ("Hauptstraße 1, 10115 Berlin", 52.6, 13.5, "Berlin, Deutschland", "2024-02-01 00:00:00"),
         ("Weg 2, 20095 Hamburg", None, None, None, "2024-02-01 00:00:00"),
         ("Gasse 3, 80331 München", 48.1, 11.5, "München, Deutschland", "2024-03-01 00:00:00"),
         ("Gasse 3, 80331 München", 48.2, 11.6, "München, Deutschland", "2024-03-01 00:00:00")],
        "query string, latitude double, longitude double, address string, geocoded_at string"
    ).withColumn("geocoded_at", F.to_timestamp("geocoded_at"))
    got = {r["record_id"]: (r["address_query"], r["latitude"]) for r in geocode_firms(firms, geo).collect()}
    assert got == {"r1": ("Hauptstraße 1, 10115 Berlin", 52.6), "r2": ("", None),
                   "r3": ("Weg 2, 20095 Hamburg", None), "r4": ("Gasse 3, 80331 München", 48.2)}


def test_lookup_join_equals_left_join_and_spreads_rows_without_key(spark):
    from firmlens.functions.joins import left_lookup
    # Made-up rows: most have no key or a blank key, a few match the lookup.
    rows = [(i, None if i % 3 == 0 else ("" if i % 3 == 1 else f"k{i % 7}")) for i in range(3000)]
    left = spark.createDataFrame(rows, "id int, k string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(5)], "rk string, v int")
    got = sorted(tuple(r) for r in left_lookup(left, right, "k", "rk", skip_blank=True).collect())
    plain = left.join(right, (left["k"] == right["rk"]) & (left["k"] != ""), "left")
    assert got == sorted(tuple(r) for r in plain.collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_lookup(left, right, "k", "rk", skip_blank=True)
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in sizes) < 0.5 * 3000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sizing_scales_shuffle_partitions_with_input():
    from firmlens.session import sizing
    big = sizing(100 * 2 ** 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // 4 // (256 << 20)
    assert int(sizing(10 << 20, 8)["spark.sql.shuffle.partitions"]) == 16


def test_exported_tables_load_with_json_quotes_and_newlines(spark, scratch_dir):
    import pytest as _pytest

    from firmlens.sources.tables import SCHEMAS, scan_table
    path = os.path.join(scratch_dir, "profiles.csv")
    # Made-up capture row for the test: a JSON history cell with quotes and a line break inside.
    with open(path, "w") as f:
        f.write("record_id,scraped_founder_linkedin_url,scraped_experience,scraped_about,"
                "scraped_date_last_scraped_linkedin\n")
        f.write('rec1,https://www.proflink.example/in/a,"{""institution_name"": {""0"": ""Acme, Labs""}}",'
                '"Builds things.\nLikes data.",2024-01-31\n')
    names = ("record_id", "scraped_founder_linkedin_url", "scraped_experience", "scraped_about",
             "scraped_date_last_scraped_linkedin")
    schema = T.StructType([f for f in SCHEMAS["profiles"].fields if f.name in names])
    row = scan_table(spark, path, schema).collect()[0]
    assert json.loads(row["scraped_experience"]) == {"institution_name": {"0": "Acme, Labs"}}
    assert row["scraped_about"] == "Builds things.\nLikes data."
    assert row["scraped_date_last_scraped_linkedin"] == "2024-01-31"
    with _pytest.raises(ValueError):
        scan_table(spark, os.path.join(scratch_dir, "profiles.xlsx"))
