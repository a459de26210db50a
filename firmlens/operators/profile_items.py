"""Captured profile cards (table ``profile_items``) turned into history rows and per-person lists.

A capture of a profile page is stored as one row per card: its ``section``, its place ``pos`` there, its text ``lines``
with their style, the link and logo text of the employer or school, and the employer's name and location where several
roles are listed under one employer. Cards stored twice count once. Histories are read off each card by itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions import text as tx
from firmlens.operators.timeline import AS_OF, timeline_columns

CARD_KEY = ["record_id", "captured_at", "section", "pos"]
SEPARATOR = " · "


def cards(items: DataFrame, *sections: str) -> DataFrame:
    """The cards of some sections, each once."""
    return items.where(F.col("section").isin(*sections)).dropDuplicates(CARD_KEY)


def _no_search(link: Column) -> Column:
    """A link to a search page is no profile link."""
    return F.when(~link.contains("/search/"), link)


def _dates(as_of: str) -> list[Column]:
    t = timeline_columns(F.col("timeline_text"), as_of)
    return [t["start_text"].alias("from_date"), t["end_text"].alias("to_date"),
            t["duration_years"].alias("duration_years"), t["duration_margin"].alias("duration_margin")]


def extract_roles(items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Work roles, one per experience card; career breaks are no roles.

    The first line is the title. The second is the dates if it is grey, else the employer. The third is the dates if it
    has a separator, else the location, and a fourth is the location. Roles listed under one employer take its name."""
    line = lambda i: F.get("lines", F.lit(i))
    words = lambda i: F.when(line(i).isNotNull(), tx.strip_ws(F.coalesce(line(i)["text"], F.lit(""))))
    head = lambda i: F.substring_index(words(i), SEPARATOR, 1)
    grey = F.coalesce(line(1)["style"] == "grey", F.lit(False))
    dated = words(2).contains(SEPARATOR)
    is_break = F.exists("lines", lambda x: F.coalesce(x["text"].contains("Career Break"), F.lit(False))) | F.coalesce(
        F.col("description").contains("Career Break"), F.lit(False))
    logo = tx.strip_ws(F.replace(F.col("logo_text"), F.lit("logo"), F.lit("")))
    roles = cards(items, "experience").where(~is_break).select(
        "record_id", "captured_at", "pos",
        F.coalesce("group_name", F.when(~grey, head(1)), logo, F.lit("")).alias("institution_name"),
        F.coalesce(_no_search(F.col("link")), F.lit("")).alias("institution_linkedin_url"),
        words(0).alias("position_title"),
        F.coalesce(words(3), F.when(~dated, words(2)), F.col("group_location")).alias("location"),
        F.when(dated, head(2)).when(grey, head(1)).alias("timeline_text"),
        tx.strip_ws(F.col("description")).alias("text_description"))
    return roles.select("*", *_dates(as_of)).select(
        "record_id", "captured_at", "pos", "institution_name", "institution_linkedin_url", "from_date", "to_date",
        "position_title", "location", "timeline_text", "duration_years", "duration_margin", "text_description")


def extract_details(items: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Education and volunteering entries, one per card.

    The bold line names the school or the voluntary role, the black one the degree or the organisation. A grey line is
    the dates if it has a digit, else the field. Of several lines of a kind the last counts."""
    texts = F.transform("lines", lambda x: F.struct(x["style"].alias("style"), F.split(x["text"], r"\R", 2)[0].alias("text")))

    def last(style: str, digits: bool | None = None) -> Column:
        fits = lambda x: (x["style"] == style) & x["text"].isNotNull() & (F.lit(True) if digits is None else x["text"].rlike("[0-9]") == digits)
        return F.try_element_at(F.filter("texts", fits), F.lit(-1))["text"]

    school = F.col("section") == "education"
    entries = cards(items, "education", "volunteering").withColumn("texts", texts).select(
        *CARD_KEY, F.when(school, last("bold")).otherwise(last("black")).alias("institution_name"),
        F.when(school, _no_search(F.col("link"))).alias("institution_linkedin_url"),
        F.when(school, last("black")).alias("degree"), F.when(~school, last("bold")).alias("position_title"),
        last("grey", False).alias("field"),
        tx.strip_ws(F.substring_index(last("grey", True), "·", 1)).alias("timeline_text"))
    return entries.select("*", *_dates(as_of)).select(
        *CARD_KEY, "institution_name", "institution_linkedin_url", "from_date", "to_date", "degree", "position_title",
        "field", "timeline_text", "duration_years", "duration_margin")


def profile_lists(items: DataFrame) -> DataFrame:
    """Per capture the about text, the location, and skills, honours and certificates in card order."""
    text = F.get("lines", F.lit(0))["text"]
    of = lambda section, value: F.when(F.col("section") == section, value)
    listed = lambda section: F.transform(F.array_sort(F.collect_list(of(section, F.struct("pos", text.alias("text"))))), lambda x: x["text"])
    return cards(items, "about", "location", "skill", "honor", "certificate").groupBy("record_id", "captured_at").agg(
        F.min_by(tx.strip_ws(F.col("description")), of("about", F.col("pos"))).alias("about"),
        F.min_by(text, of("location", F.col("pos"))).alias("location"),
        listed("skill").alias("skills"), listed("honor").alias("honors"), listed("certificate").alias("certificates"))
