"""Working views over the raw exports: the current firm table, each founder's latest profile, and the
histories stored in profile cells decoded to long tables.

"Latest per key" is written as ``row_number() = 1`` over the key. Spark plans that filter with a partial
``WindowGroupLimit`` before the shuffle, so every map task already reduces a hot key to one row and the
shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAILED_CAPTURE = "Scraping Unsuccessful"

# Fields of the stored histories, in output order; the two duration fields are numbers.
EXPERIENCE_FIELDS = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "position_title",
                     "location", "timeline_text", "duration_years", "duration_margin", "text_description"]
EDUCATION_FIELDS = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "degree",
                    "timeline_text", "duration_years", "duration_margin", "text_description"]
NUMERIC_FIELDS = ["duration_years", "duration_margin"]

# Columns of a founder's latest profile.
PROFILE_COLUMNS = ["record_id", "scraped_founder_linkedin_url", "scraped_experience", "scraped_education", "scraped_about",
                   "scraped_location", "scraped_skills", "scraped_date_last_scraped_linkedin"]

HISTORY_CELL = "map<string,map<string,string>>"


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_firms(startups: DataFrame) -> DataFrame:
    """Per ``record_id`` the row of its latest snapshot. Late loads count by ``snapshot_date``; copies of a
    row are identical, so which copy survives does not matter."""
    return latest_per_key(startups, ["record_id"], [F.col("snapshot_date").desc(), F.col("loaded_at").desc()])


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per founder the latest successful capture: newest scrape date, then newest ingestion.

    Re-ingesting rows changes nothing because exact repeats tie on every ordering column."""
    ok = profiles.where(F.col("scraped_founder_linkedin_url") != F.lit(FAILED_CAPTURE))
    return latest_per_key(ok, ["record_id"], [
        F.col("scraped_date_last_scraped_linkedin").desc(), F.col("ingested_at").desc(),
        F.col("scraped_experience").desc_nulls_last(), F.col("scraped_education").desc_nulls_last(),
    ])


def decode_history(df: DataFrame, cell: str, fields: list[str], key: str = "record_id",
                   numeric_fields: list[str] = NUMERIC_FIELDS) -> DataFrame:
    """Expand a column-oriented JSON cell ``{field: {"0": value, ...}}`` into one row per inner position.

    The decode stays inside the row: the cell is parsed once, turned into an array of one record per
    position (positions are the union of inner keys; each field is a map lookup), and that array is
    exploded, so every output row carries only its own record and no shuffle is needed. NULL, ``{}`` and
    text that is not such an object give no rows."""
    parsed = df.select(F.col(key), F.from_json(F.col(cell), HISTORY_CELL).alias("_m"))
    positions = F.array_distinct(F.flatten(F.transform(F.map_values("_m"), lambda inner: F.map_keys(inner))))

    def entry(k: Column) -> Column:
        def field(name: str) -> Column:
            value = F.try_element_at(F.try_element_at(F.col("_m"), F.lit(name)), k)
            return (value.try_cast("double") if name in numeric_fields else value).alias(name)
        return F.struct(k.try_cast("int").alias("pos"), *[field(name) for name in fields])

    return parsed.select(F.col(key), F.inline(F.transform(positions, entry)))


def decode_experiences(latest: DataFrame, key: str = "record_id") -> DataFrame:
    """Jobs of each latest profile; ``Career Break`` entries are not jobs."""
    jobs = decode_history(latest, "scraped_experience", EXPERIENCE_FIELDS, key)
    return jobs.where(~F.coalesce(F.col("institution_name").contains("Career Break"), F.lit(False)))


def decode_educations(latest: DataFrame, key: str = "record_id") -> DataFrame:
    """Education entries of each latest profile that name a degree."""
    return decode_history(latest, "scraped_education", EDUCATION_FIELDS, key).where(F.col("degree").isNotNull())


def decode_volunteering(latest: DataFrame, key: str = "record_id") -> DataFrame:
    """Volunteer entries; the cell holds ``None given`` when there are none."""
    fields = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "field", "position_title"]
    return decode_history(latest, "scraped_volunt_exp", fields, key)


def latest_by_time(df: DataFrame, key: str, time_col: str, *ties: Column) -> DataFrame:
    """Per ``key`` the row with the newest ``time_col``; ``ties`` break equal times."""
    return latest_per_key(df, [key], [F.col(time_col).desc(), *ties])
