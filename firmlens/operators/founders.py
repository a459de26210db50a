"""Founder features from work histories: aliases of the founder's startup, fuzzy matches of employers and
titles, founder roles, serial founding, time worked and experience abroad.

Histories are long tables keyed by ``(record_id, pos)``. Fuzzy scores are computed once per distinct
string pair (a large employer that recurs in many histories is scored once per alias), then joined back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions import text as tx
from firmlens.functions import vocab
from firmlens.functions.fuzzy import partial_ratio, partial_ratio_above, token_set_ratio
from firmlens.functions.joins import left_lookup
from firmlens.operators.enrichment import latest_geocodes
from firmlens.operators.timeline import AS_OF, career_order, with_months
from firmlens.sources import views

ALIAS_THRESHOLD = 90.0
TITLE_THRESHOLD = 90.0
SAME_COMPANY_THRESHOLD = 85.0


def _strip_brackets_trim(c: Column) -> Column:
    return tx.strip_ws(F.regexp_replace(c, tx.BRACKET_SPAN, ""))


def build_aliases(founders: DataFrame) -> DataFrame:
    """Per founder the sorted distinct names their startup may appear under in work histories."""
    empty = F.array().cast("array<string>")
    names = F.coalesce(F.col("startup_name_from_founder_startups"), empty)
    alts = F.coalesce(F.split(F.col("alternative_startup_names"), ","), empty)
    slugs = F.transform(F.coalesce(F.col("startup_linkedin_url_from_founder_startups"), empty),
                        lambda u: F.regexp_extract(u, r"/company/([^/?#]*)", 1))
    domains = F.transform(F.coalesce(F.col("startup_website_from_founder_startups"), empty),
                          lambda u: tx.url_domain(tx.strip_ws(u)))
    stripped = F.transform(F.concat(names, alts), _strip_brackets_trim)
    every = F.concat(F.transform(F.concat(names, alts, slugs, domains), tx.strip_ws), stripped)
    kept = F.filter(every, lambda a: a.isNotNull() & (a != ""))
    return founders.select("founder_record_id", F.array_sort(F.array_distinct(kept)).alias("aliases"))


def match_company_alias(jobs: DataFrame, aliases: DataFrame, threshold: float = ALIAS_THRESHOLD) -> DataFrame:
    """Jobs whose employer scores ``partial_ratio > threshold`` with an alias of that founder's startup.

    Scores are computed once per distinct (employer, alias) pair."""
    a = aliases.select(F.col("founder_record_id").alias("record_id"), F.explode("aliases").alias("alias"))
    j = jobs.where(F.col("institution_name").isNotNull()).select("record_id", "pos", "institution_name")
    pairs = j.join(a, "record_id")
    distinct_pairs = pairs.select("institution_name", "alias").distinct()
    scorer = partial_ratio_above(threshold)
    scored = (distinct_pairs.withColumn("score", scorer(F.col("institution_name"), F.col("alias")))
              .where(F.col("score") > threshold))
    hits = pairs.join(scored, ["institution_name", "alias"])
    return (hits.groupBy("record_id", "pos", "institution_name")
            .agg((F.floor(F.max("score") * 10000) / 10000).alias("best_score")))


def _best_title_score(titles: pd.Series, words: list[str]) -> pd.Series:
    out = []
    for t in titles:
        if t is None:
            out.append(None)
            continue
        out.append(max(token_set_ratio(t, w) for w in words))
    return pd.Series(out, dtype="float64")


def title_scorer(words: list[str]):
    """Best ``token_set_ratio`` of a lower-cased title against a fixed title vocabulary."""
    @F.pandas_udf(T.DoubleType())
    def score(titles: pd.Series) -> pd.Series:
        return _best_title_score(titles, words)
    return score


def match_founder_title(jobs: DataFrame, titles: list[str],
                        threshold: float = TITLE_THRESHOLD, exclude: list[str] | None = None) -> DataFrame:
    """Jobs whose lower-cased title matches a founder or executive title (``token_set_ratio > threshold``).

    Each distinct title is scored once against the vocabulary. ``exclude`` lists title words (such as
    assistant titles) that veto a match; it is empty by default."""
    lowered = jobs.withColumn("_title", F.lower("position_title"))
    distinct_titles = lowered.select("_title").where(F.col("_title").isNotNull()).distinct()
    scored = distinct_titles.withColumn("title_score", title_scorer(titles)(F.col("_title")))
    hit = scored.where(F.col("title_score") > threshold)
    if exclude:
        hit = hit.where(~F.col("_title").rlike(tx.word_pattern(exclude)))
    return lowered.join(hit, "_title").drop("_title")


def founder_roles(jobs: DataFrame, titles: list[str], as_of: str = AS_OF) -> DataFrame:
    """Jobs with a founder title, ranked newest first as ``seq`` over all of the founder's jobs."""
    ordered = with_months(jobs, as_of).withColumn("seq", F.row_number().over(career_order()))
    return match_founder_title(ordered, titles)


def group_names(names: list[str | None], threshold: float = SAME_COMPANY_THRESHOLD) -> list[str | None]:
    """For employer names from the newest to the oldest, the newest name of the group each belongs to. Names belong
    together if their lower-cased ``partial_ratio`` reaches ``threshold``, directly or through others."""
    group = list(range(len(names)))
    for i, name in enumerate(names):
        for j in range(i):
            if group[i] != group[j] and name and names[j] and partial_ratio(name.lower(), names[j].lower(), threshold - 1e-9) >= threshold:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [names[g] for g in group]


def cluster_company_names(roles: DataFrame, threshold: float = SAME_COMPANY_THRESHOLD) -> DataFrame:
    """Group a founder's founder-role employers with similar names under the most recent name.

    All founder roles of one person are compared with each other. They are few, as one profile lists them."""
    @F.pandas_udf("array<string>")
    def grouped(names: pd.Series) -> pd.Series:
        return names.map(lambda of_one: group_names(list(of_one), threshold))

    people = roles.groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("seq", "pos", "institution_name"))).alias("roles"))
    named = people.withColumn("groups", grouped(F.col("roles.institution_name")))
    return named.select("record_id", F.inline(F.arrays_zip("roles", "groups"))).select(
        "record_id", "roles.seq", "roles.pos", "roles.institution_name", F.col("groups").alias("company_group"))


def serial_founder(roles_grouped: DataFrame) -> DataFrame:
    """``serial`` when founder roles span more than one company after grouping, else ``first-time``."""
    return roles_grouped.groupBy("record_id").agg(
        F.when(F.count_distinct("company_group") > 1, F.lit("serial")).otherwise(F.lit("first-time"))
        .alias("p_serial_founder"))


def founding_dates(roles_grouped: DataFrame, jobs: DataFrame) -> DataFrame:
    """Raw start of the oldest founder role, and of the second-oldest company's first founder role."""
    j = jobs.select("record_id", "pos", "from_date")
    g = roles_grouped.join(j, ["record_id", "pos"])
    first_per_company = (g.withColumn("_r", F.row_number().over(
        Window.partitionBy("record_id", "company_group").orderBy(F.col("seq").desc())))
        .where(F.col("_r") == 1))
    oldest = g.groupBy("record_id").agg(F.max_by("from_date", "seq").alias("p_date_became_a_founder"))
    ranked = first_per_company.withColumn("_k", F.row_number().over(
        Window.partitionBy("record_id").orderBy(F.col("seq").desc())))
    second = ranked.where(F.col("_k") == 2).select("record_id", F.col("from_date").alias("p_date_became_a_serial_founder"))
    return oldest.join(second, "record_id", "left")


def job_before_founding(roles: DataFrame, jobs: DataFrame) -> DataFrame:
    """The job listed right after the oldest founder role, in profile order; entries that are no jobs do not count."""
    oldest = roles.groupBy("record_id").agg(F.max_by("pos", "seq").alias("_founding"))
    following = F.lead(F.struct("institution_name", "institution_linkedin_url", "position_title")).over(
        Window.partitionBy("record_id").orderBy("pos"))
    listed = jobs.select("record_id", F.col("pos").alias("_founding"), following.alias("_next")).where("_next IS NOT NULL")
    return oldest.join(listed, ["record_id", "_founding"]).select(
        "record_id", F.col("_next.institution_name").alias("p_company_before_founding"),
        F.col("_next.institution_linkedin_url").alias("p_company_before_founding_linkedin_url"),
        F.col("_next.position_title").alias("p_position_before_founding"))


def last_role_at_startup(jobs: DataFrame, alias_hits: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Raw end date of the latest-starting job at the founder's own startup."""
    ordered = with_months(jobs, as_of)
    at = ordered.join(alias_hits.select("record_id", "pos"), ["record_id", "pos"], "left_semi")
    first = at.withColumn("_r", F.row_number().over(career_order())).where(F.col("_r") == 1)
    return first.select("record_id", F.col("to_date").alias("p_founder_end_date"))


def verify_founder(alias_hits: DataFrame, title_hits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Whether the founder holds a founder title at their own startup, per founder with jobs."""
    t = title_hits.select("record_id", "pos").withColumn("_t", F.lit(True))
    flags = alias_hits.select("record_id", "pos").join(t, ["record_id", "pos"], "left")
    per = flags.groupBy("record_id").agg(F.bool_or(F.coalesce("_t", F.lit(False))).alias("_both"))
    people = jobs.select("record_id").distinct()
    j = people.join(per, "record_id", "left")
    check = (F.when(F.col("_both").isNull(), F.lit("startup_missing_in_experience"))
             .when(F.col("_both"), F.lit("founder_at_startup")).otherwise(F.lit("not_founder_at_startup")))
    return j.select("record_id", check.alias("p_founder_at_startup_check"))


def with_abroad(jobs: DataFrame, geocodes: DataFrame, home_marker: str = "Deutschland") -> DataFrame:
    """``jobs`` with ``abroad``: whether the location geocodes to an address outside the home country. Remote and hybrid jobs
    have no place that counts."""
    loc = F.col("location")
    countable = loc.isNotNull() & ~F.lower(loc).contains("remote") & ~F.lower(loc).contains("hybrid")
    geo = latest_geocodes(geocodes).select(F.col("query").alias("_geo_query"), F.col("address").alias("_place"))
    j = left_lookup(jobs.withColumn("_loc", F.when(countable, loc)), geo, "_loc", "_geo_query")
    abroad = F.coalesce(~F.col("_place").contains(home_marker), F.lit(False))
    return j.select(*jobs.columns, abroad.alias("abroad"))


def worked_abroad(jobs: DataFrame, geocodes: DataFrame, home_marker: str = "Deutschland") -> DataFrame:
    """``has_worked_abroad`` if any job location geocodes to an address outside the home country."""
    return with_abroad(jobs.select("record_id", "location"), geocodes, home_marker).groupBy("record_id").agg(
        F.when(F.bool_or("abroad"), F.lit("has_worked_abroad")).otherwise(F.lit("has_not_worked_abroad")).alias("p_worked_abroad"))


def clean_person_names(founders: DataFrame, degrees: list[str]) -> DataFrame:
    """Full name from first and last name: commas become spaces; forms of address, name suffixes and the abbreviations
    among ``degrees`` are dropped, as whole words in their own case."""
    titles = "(?u)^" + vocab.any_term([*vocab.HONORIFICS, *[d for d in degrees if " " not in d.strip()]]) + r"\.?$"

    def clean(c: Column) -> Column:
        words = F.split(tx.strip_ws(F.regexp_replace(F.coalesce(c, F.lit("")), ",", " ")), r"\s+")
        return F.filter(words, lambda w: (w != "") & ~w.rlike(titles))

    full = F.array_join(F.concat(clean(F.col("founder_first_name")), clean(F.col("founder_last_name"))), " ")
    return founders.select("founder_record_id", full.alias("founder_full_name"),
                           F.get(clean(F.col("founder_first_name")), 0).alias("first_name"))


def first_name_key(first_name: Column) -> Column:
    """Lower-cased first word of a cleaned first name: the key of the name statistics."""
    words = F.filter(F.split(tx.strip_ws(F.regexp_replace(F.coalesce(first_name, F.lit("")), ",", " ")), r"\s+"),
                     lambda w: (w != "") & ~w.rlike("(?u)^" + vocab.any_term(vocab.HONORIFICS) + r"\.?$"))
    return F.lower(F.get(words, 0))


def gender_counts(founders: DataFrame) -> DataFrame:
    """Number of self-reported genders per first-name key and gender."""
    return (founders.where(F.col("gender").isNotNull())
            .select(first_name_key(F.col("founder_first_name")).alias("first_name"), "gender")
            .where(F.col("first_name").isNotNull())
            .groupBy("first_name", "gender").agg(F.count(F.lit(1)).alias("n")))


def name_statistics(founders: DataFrame) -> DataFrame:
    """First-name gender statistics learned from self-reported genders: per name key, the most frequent
    gender (ties go to the alphabetically first), its share and the number of reports.

    One grouped count per (name, gender) pair, combined map-side, so a very common name costs one row per
    task before the shuffle."""
    counts = gender_counts(founders)
    return counts.groupBy("first_name").agg(
        F.min_by("gender", F.struct((-F.col("n")).alias("k"), F.col("gender"))).alias("gender"),
        (F.max("n") / F.sum("n")).alias("probability"), F.sum("n").alias("count"))


def founder_gender(founders: DataFrame, name_gender: DataFrame | None = None) -> DataFrame:
    """Estimated gender per founder from the first name, with its probability and the number of reports
    behind it; a name without statistics gives NULL.

    ``name_gender`` is an external statistics table ``(first_name, gender, probability, count)`` keyed by
    the lower-cased first name. Without it the statistics are learned from the founders' own
    self-reported genders, leaving each founder's own report out of their estimate, so the estimate
    never just repeats the answer it is meant to check."""
    keyed = founders.select("founder_record_id", first_name_key(F.col("founder_first_name")).alias("first_name"),
                            F.col("gender").alias("_own"))
    if name_gender is not None:
        stats = name_gender.select("first_name", F.col("gender").alias("ga_gender"),
                                   F.col("probability").alias("ga_probability"), F.col("count").alias("ga_count"))
        return keyed.join(stats, "first_name", "left").select(
            "founder_record_id", "first_name", "ga_gender", "ga_probability", "ga_count")
    counts = gender_counts(founders)
    # One row per founder and gender reported for the name: the fan-out is the number of distinct genders.
    pairs = keyed.join(counts, "first_name")
    held_out = F.col("n") - F.when(F.col("gender") == F.col("_own"), 1).otherwise(0)
    pairs = pairs.withColumn("n", held_out).where(F.col("n") > 0)
    best = pairs.groupBy("founder_record_id").agg(
        F.min_by("gender", F.struct((-F.col("n")).alias("k"), F.col("gender"))).alias("ga_gender"),
        (F.max("n") / F.sum("n")).alias("ga_probability"), F.sum("n").alias("ga_count"))
    return keyed.join(best, "founder_record_id", "left").select(
        "founder_record_id", "first_name", "ga_gender", "ga_probability",
        F.coalesce(F.col("ga_count"), F.lit(0)).alias("ga_count"))


def capture_status(founders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per founder: whether a usable capture exists, the last successful and last failed capture dates, the
    number of distinct failed captures, and whether the founder still needs a capture (never captured, or
    the last attempt failed after the last success). Captures repeated on ingestion count once."""
    failed = F.col("scraped_founder_linkedin_url") == F.lit(views.FAILED_CAPTURE)
    date = F.col("scraped_date_last_scraped_linkedin")
    per = profiles.groupBy("record_id").agg(
        F.max(F.when(~failed, date)).alias("last_success"),
        F.max(F.when(failed, date)).alias("last_failure"),
        F.count_distinct(F.when(failed, date)).alias("failed_captures"))
    f = founders.select("founder_record_id")
    j = f.join(per, f["founder_record_id"] == per["record_id"], "left")
    needs = (F.col("last_success").isNull()
             | F.coalesce(F.col("last_failure") > F.col("last_success"), F.lit(False)))
    return j.select("founder_record_id", F.col("last_success").isNotNull().alias("has_capture"),
                    "last_success", "last_failure",
                    F.coalesce(F.col("failed_captures"), F.lit(0)).cast("long").alias("failed_captures"),
                    needs.alias("needs_capture"))


def profile_skills(latest: DataFrame) -> DataFrame:
    """One row per founder and listed skill of the latest profile, in list order."""
    skills = F.from_json(F.col("scraped_skills"), "array<string>")
    usable = F.when(F.col("scraped_skills") != F.lit("None given"), skills)
    return latest.select("record_id", F.posexplode(usable).alias("pos", "skill")).select(
        "record_id", F.col("pos").cast("int"), "skill")


def _bad_history(c: Column) -> Column:
    """Whether a cell is no JSON object whose values are objects."""
    parsed = F.from_json(c, "map<string,map<string,string>>")
    return c.isNotNull() & (parsed.isNull() | F.exists(F.map_values(parsed), lambda column: column.isNull()))


def quarantine_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows that cannot be used, with every reason that applies."""
    reasons = F.array(
        F.when(F.col("scraped_founder_linkedin_url") == F.lit("Scraping Unsuccessful"), F.lit("capture_failed")),
        F.when(_bad_history(F.col("scraped_experience")), F.lit("bad_experience")),
        F.when(_bad_history(F.col("scraped_education")), F.lit("bad_education")))
    rows = profiles.select("record_id", F.col("scraped_date_last_scraped_linkedin").alias("scraped_date"),
                           F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return rows.distinct()


def listed(cell: Column, field: str) -> Column:
    """One field of a profile cell ``{field: {"0": value, ...}}`` as a list in position order, without NULLs; empty for a
    cell without entries, NULL for text that cannot be read."""
    entries = F.map_entries(F.try_element_at(F.from_json(cell, views.HISTORY_CELL), F.lit(field)))
    placed = F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].try_cast("int").alias("pos"), e["value"].alias("value"))))
    values = F.filter(F.transform(placed, lambda e: e["value"]), lambda v: v.isNotNull())
    nothing = F.array().cast("array<string>")
    return F.when(cell.isNull() | (cell == "None given"), nothing).when(
        F.from_json(cell, views.HISTORY_CELL).isNotNull(), F.coalesce(values, nothing))
