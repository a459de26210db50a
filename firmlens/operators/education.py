"""Education features: degree levels, fields of study, institution type, country and university links.

Degree titles make one pattern per level, so classifying a degree is a projection rather than a join. Institution names are reduced
to distinct values before the fuzzy joins against the registry and the university list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions import vocab
from firmlens.functions.joins import bounded_broadcast, left_lookup
from firmlens.operators.matching import similarity_join
from firmlens.operators.timeline import AS_OF, total_time

COUNTRY_THRESHOLD = 85.0
UNIVERSITY_THRESHOLD = 96.0
HOME_COUNTRY = "Germany"
MAX_LOOKUP_ROWS = 5_000_000


# ---------------------------------------------------------------- institutions

def institution_type(name: Column, university: list[str] = vocab.UNIVERSITY_KEYWORDS,
                     hochschule: list[str] = vocab.HOCHSCHULE_KEYWORDS) -> Column:
    """University, Hochschule or Other/Unknown by lower-case substring tests, in that order."""
    low = F.lower(name)

    def any_in(words: list[str]) -> Column:
        hit = F.lit(False)
        for w in words:
            hit = hit | low.contains(w)
        return hit

    return (F.when(name.isNull(), F.lit(None).cast("string"))
            .when(any_in(university), F.lit("University"))
            .when(any_in(hochschule), F.lit("Hochschule"))
            .otherwise(F.lit("Other/Unknown")))


def classify_institution(educations: DataFrame) -> DataFrame:
    names = educations.select("institution_name").distinct()
    return names.select("institution_name", institution_type(F.col("institution_name")).alias("institution_type"))


def registry_candidates(institutions: DataFrame) -> DataFrame:
    """Registry names and short names, each with its country and registry order."""
    full = institutions.select("country_name", F.col("name").alias("cand"), "ord")
    short = institutions.where(F.col("short_name").isNotNull()).select("country_name", F.col("short_name").alias("cand"), "ord")
    return full.unionByName(short)


def match_institution_country(educations: DataFrame, institutions: DataFrame,
                              priority: list[str] = vocab.PRIORITY_COUNTRIES,
                              threshold: float = COUNTRY_THRESHOLD) -> DataFrame:
    """Country of each distinct institution name: the first priority country with a registry name at
    ``ratio > threshold``, else the country of the best other match (smallest registry order on ties)."""
    names = educations.select("institution_name").distinct()
    cands = registry_candidates(institutions)
    texts = cands.select(F.col("cand").alias("rid"), F.col("cand").alias("rtext")).distinct()
    pairs = similarity_join(names.select(F.col("institution_name").alias("lid"), F.col("institution_name").alias("ltext")),
                            texts, threshold)
    hits = pairs.select("lid", F.col("rid").alias("cand"), "score").join(cands, "cand")
    prio = F.array(*[F.lit(c) for c in priority])
    rank = F.array_position(prio, F.col("country_name")).cast("int")
    rank = F.when(rank > 0, rank).otherwise(F.lit(len(priority) + 1))
    key = F.struct(rank.alias("p"), F.when(rank <= len(priority), F.lit(0.0)).otherwise(-F.col("score")).alias("s"),
                   F.col("ord").alias("o"))
    best = hits.groupBy("lid").agg(F.min_by("country_name", key).alias("country_name"))
    return names.join(best, names["institution_name"].eqNullSafe(best["lid"]), "left").select("institution_name",
                                                                                             "country_name")


def normalize_name(c: Column) -> Column:
    """Lower-case with ASCII punctuation removed."""
    return F.regexp_replace(F.lower(c), r"\p{Punct}", "")


def university_aliases(universities: DataFrame) -> DataFrame:
    alias = F.explode(F.split(F.col("alternative_names"), ", "))
    usable = F.col("alternative_names").isNotNull() & ~F.col("alternative_names").isin("", "[]")
    return universities.where(usable).select("record_id", alias.alias("alias"))


def link_universities(educations: DataFrame, universities: DataFrame,
                      threshold: float = UNIVERSITY_THRESHOLD) -> DataFrame:
    """University record ids per distinct institution name: best alias hit first, then best main-name hit."""
    names = educations.select("institution_name").distinct()
    left = names.where(F.col("institution_name").isNotNull()).select(
        F.col("institution_name").alias("lid"), normalize_name(F.col("institution_name")).alias("ltext"))

    # Aliases and main names are matched in one similarity join over the union of both kinds of text.
    aliases = university_aliases(universities).select("record_id", F.lit("alias_id").alias("kind"),
                                                      normalize_name(F.col("alias")).alias("rtext"))
    mains = universities.select("record_id", F.lit("main_id").alias("kind"),
                                normalize_name(F.col("university_name")).alias("rtext"))
    norm = aliases.unionByName(mains)
    right = norm.select(F.col("rtext").alias("rid"), "rtext").distinct()
    pairs = similarity_join(left, right, threshold)
    hits = pairs.select("lid", F.col("rid").alias("rtext"), "score").join(norm, "rtext")
    best = hits.groupBy("lid", "kind").agg(
        F.min_by("record_id", F.struct((-F.col("score")).alias("s"), F.col("record_id").alias("r"))).alias("id"))
    alias_hit = best.where(F.col("kind") == "alias_id").select("lid", F.col("id").alias("alias_id"))
    main_hit = best.where(F.col("kind") == "main_id").select("lid", F.col("id").alias("main_id"))
    j = names.join(alias_hit, names["institution_name"].eqNullSafe(alias_hit["lid"]), "left").drop("lid")
    j = j.join(main_hit, j["institution_name"].eqNullSafe(main_hit["lid"]), "left").drop("lid")
    ids = F.array_distinct(F.filter(F.array("alias_id", "main_id"), lambda x: x.isNotNull()))
    return j.select("institution_name", F.when(F.size(ids) > 0, ids).alias("university_ids"))


# ---------------------------------------------------------------- degrees

def normalize_degree(c: Column) -> Column:
    """Dots after b, m or d go with following spaces; dots after letters go; a hyphen after a letter or dot
    becomes a space; trailing digits go."""
    s = F.regexp_replace(c, r"(?i)(?<=[bmd])\.\s*", "")
    s = F.regexp_replace(s, r"(?<=[A-Za-z])\.", "")
    s = F.regexp_replace(s, r"(?<=[A-Za-z.])-", " ")
    return F.regexp_replace(s, r"[0-9]+$", "")


def normalize_degrees(educations: DataFrame) -> DataFrame:
    return educations.select("record_id", "pos", "degree", normalize_degree(F.col("degree")).alias("degree_norm"))


def classify_degree(educations: DataFrame, titles: list[tuple[str, str | None]]) -> DataFrame:
    """One row per degree and level whose titles its text names anywhere, with ``level_rank`` in level order.

    ``titles`` are pairs of title and level; phrases without a level look like degrees but are none and are passed over.
    Degrees of no level drop out."""
    no_degree = "(?iu)" + vocab.any_term(title for title, level in titles if level is None)
    named = F.regexp_replace("degree", no_degree, " ")
    levels = [F.when(named.rlike("(?iu)" + vocab.any_term(title for title, of in titles if of == level)),
                     F.struct(F.lit(rank).alias("level_rank"), F.lit(level).alias("level")))
              for rank, level in enumerate(vocab.DEGREE_LEVELS)]
    rest = [c for c in educations.columns if c not in ("record_id", "pos")]
    return (educations.withColumn("degree_norm", normalize_degree(F.col("degree")))
            .select("*", F.inline(F.array_compact(F.array(*levels))))
            .select("record_id", "pos", "level", "level_rank", *rest, "degree_norm"))


# ---------------------------------------------------------------- fields of study

# Words that tie a title to its field, dropped from the ends of a field.
FIELD_LINKS = ["in", "of", "the", "with", "im", "der", "des", "für", "mit", "en", "de", "degree", "studies", "focus"]


def field_of_degree(degree: Column, titles: list[tuple[str, str | None]]) -> Column:
    """What a degree text names beside its titles: the text after the last title, else the text before the first one.
    A text without any title is a field itself. Phrases without a level are passed over. NULL if nothing is left."""
    title = vocab.any_term(title for title, level in titles if level is not None)
    degree = F.regexp_replace(degree, "(?iu)" + vocab.any_term(title for title, level in titles if level is None), " ")
    link = "|".join(FIELD_LINKS)

    def tidy(text: Column) -> Column:
        text = F.regexp_replace(text, rf"(?iu)^(?:[^\p{{L}}\p{{N}}]+|(?:{link})(?![\p{{L}}\p{{N}}]))+", "")
        text = F.regexp_replace(text, r"\s*/\s*", ", ")
        return F.regexp_replace(text, rf"(?iu)(?:[^\p{{L}}\p{{N}})]+|(?<![\p{{L}}\p{{N}}])(?:{link}))+$", "")

    after = tidy(F.regexp_extract(degree, rf"(?isu)^.*{title}(.*)$", 1))
    before = tidy(F.regexp_extract(degree, rf"(?isu)^(.*?){title}", 1))
    field = F.when(~degree.rlike("(?iu)" + title), tidy(degree)).when(after != "", after).otherwise(before)
    return F.when(field != "", field)


def extract_study_field(educations: DataFrame, titles: list[tuple[str, str | None]],
                        translations: DataFrame | None = None) -> DataFrame:
    """Field of study per degree, in English where a stored translation exists; ``-`` where the text names none."""
    fields = educations.select("record_id", "pos", "degree", field_of_degree(F.col("degree"), titles).alias("_field"))
    if translations is not None:
        from firmlens.operators.enrichment import latest_translations
        tr = latest_translations(translations).select(F.col("source_text").alias("_field"), F.col("text_en").alias("_en"))
        fields = left_lookup(fields, tr.withColumnRenamed("_field", "_source"), "_field", "_source")
        english = F.coalesce("_en", "_field")
    else:
        english = F.col("_field")
    return fields.select("record_id", "pos", "degree", F.coalesce(english, F.lit("-")).alias("study_field"))


def study_lookups(vocabularies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The study rules (parts of words that decide alone) and the study taxonomy of the vocabulary table."""
    area = F.col("label").alias("p_study_area_broad")
    rules = vocabularies.where("list = 'study rule'").select(F.col("term").alias("word_pattern"), area, "ord")
    taxonomy = vocabularies.where("list = 'study area'").select(F.col("term").alias("p_study_area_detailed"), area, "ord")
    return rules, taxonomy


def study_tokens(c: Column) -> Column:
    """Lower-case words longer than two characters, punctuation removed."""
    s = F.regexp_replace(F.lower(c), r"(?U)\b\w{1,2}\b", "")
    s = F.regexp_replace(s, r"(?U)[^\w\s]", "")
    return F.filter(F.split(s, r"\s+"), lambda w: w != "")


def classify_study_area(fields: DataFrame, rules: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Broad study area per degree: the first rule pattern found in the field text wins; otherwise the area
    whose taxonomy rows share the most words (multiset overlap), first area on ties; NULL with no overlap."""
    f = fields.where(F.col("study_field") != "-").select("record_id", "pos", "study_field")
    r = bounded_broadcast(rules, MAX_LOOKUP_ROWS)
    texts = f.select("study_field").distinct()
    by_rule = (texts.join(r, F.expr("study_field rlike concat('(?i)', word_pattern)"))
               .groupBy("study_field").agg(F.min_by("p_study_area_broad", "ord").alias("_rule_area")))
    tok = texts.select("study_field", F.explode(study_tokens(F.col("study_field"))).alias("tok")) \
        .groupBy("study_field", "tok").agg(F.count(F.lit(1)).alias("n"))
    tax = (taxonomy.select("p_study_area_broad", "ord", F.explode(study_tokens(F.col("p_study_area_detailed"))).alias("tok"))
           .groupBy("ord", "p_study_area_broad", "tok").agg(F.count(F.lit(1)).alias("m")))
    first_ord = taxonomy.groupBy("p_study_area_broad").agg(F.min("ord").alias("area_ord"))
    tax = bounded_broadcast(tax.join(first_ord, "p_study_area_broad"), MAX_LOOKUP_ROWS)
    overlap = (tok.join(tax, "tok").groupBy("study_field", "p_study_area_broad", "area_ord")
               .agg(F.sum(F.least("n", "m")).alias("common")))
    by_tokens = overlap.groupBy("study_field").agg(
        F.min_by("p_study_area_broad", F.struct((-F.col("common")).alias("c"), F.col("area_ord").alias("o")))
        .alias("_token_area"))
    areas = texts.join(by_rule, "study_field", "left").join(by_tokens, "study_field", "left")
    out = left_lookup(fields.withColumn("_named", F.when(F.col("study_field") != "-", F.col("study_field"))),
                      areas.withColumnRenamed("study_field", "_area_field"), "_named", "_area_field")
    area = F.when(F.col("study_field") == "-", F.lit("-")).otherwise(F.coalesce("_rule_area", "_token_area"))
    return out.select("record_id", "pos", "study_field", area.alias("p_study_area_broad"))


# ---------------------------------------------------------------- per-founder summaries

def degree_abroad(classified_with_country: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    abroad = F.coalesce(F.col("country_name").isNotNull() & (F.col("country_name") != home), F.lit(False))
    return classified_with_country.groupBy("record_id").agg(
        F.when(F.bool_or(abroad), F.lit("has_degree_abroad")).otherwise(F.lit("has_no_degree_abroad"))
        .alias("p_degree_abroad"))


def highest_degree(classified: DataFrame, order: list[str] = vocab.HIGHEST_LEVEL_ORDER) -> DataFrame:
    """Highest level per founder by ``order``, with that degree's institution and field."""
    rank = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("level"))
    best = F.struct("level", "institution_name", "study_field", "p_study_area_broad")
    return classified.groupBy("record_id").agg(F.min_by(best, F.struct(rank.alias("r"), F.col("pos").alias("p"))).alias("b")) \
        .select("record_id", F.col("b.level").alias("p_highest_level"), F.col("b.institution_name").alias("p_highest_institution"),
                F.col("b.study_field").alias("p_highest_study_field"),
                F.col("b.p_study_area_broad").alias("p_highest_study_area"))


PIVOT_LEVELS = {"Bachelors": "bachelor", "Masters": "masters", "PhD": "phd"}


def education_summary(rows: DataFrame) -> DataFrame:
    """Per founder, in education order (level order, then profile position): all levels, countries,
    institutions, the last degree text per level, the first institution type, and country, study area
    and institution type of the first Bachelors, Masters and PhD rows.

    ``rows`` holds one classified degree per row with ``level``, ``level_rank``, ``pos``, ``degree``,
    ``institution_name``, ``country_name``, ``institution_type`` and ``p_study_area_broad``."""
    order = F.struct(F.col("level_rank").alias("lr"), F.col("pos").alias("p"))
    item = F.struct(order.alias("o"), "level", "country_name", "institution_name", "institution_type", "degree")
    per_level = rows.groupBy("record_id", "level", "level_rank").agg(F.max_by("degree", "pos").alias("last_degree"))
    descriptions = per_level.groupBy("record_id").agg(F.to_json(F.map_from_entries(F.transform(
        F.array_sort(F.collect_list(F.struct("level_rank", "level", "last_degree"))),
        lambda s: F.struct(s["level"], s["last_degree"])))).alias("p_all_degree_descriptions"))
    pivots = []
    for level, prefix in PIVOT_LEVELS.items():
        first = F.min_by(F.struct("country_name", "p_study_area_broad", "institution_type"),
                         F.when(F.col("level") == level, F.col("pos")))
        pivots.append(first.alias(prefix))
    lists = rows.groupBy("record_id").agg(F.array_sort(F.collect_list(item)).alias("_items"), *pivots)
    items = F.col("_items")
    out = lists.select(
        "record_id",
        F.transform(items, lambda x: x["level"]).alias("p_all_education_levels"),
        F.filter(F.transform(items, lambda x: x["country_name"]), lambda c: c.isNotNull()).alias("p_all_education_countries"),
        F.to_json(F.transform(items, lambda x: x["institution_name"])).alias("p_all_higher_institutions"),
        F.get(F.filter(F.transform(items, lambda x: x["institution_type"]), lambda c: c.isNotNull()), 0)
        .alias("p_detected_higher_education_institution"),
        *[F.col(f"{p}.{c}").alias(f"p_{p}_{n}") for p in PIVOT_LEVELS.values()
          for c, n in (("country_name", "education_country"), ("p_study_area_broad", "study_area"),
                       ("institution_type", "institution_type"))])
    return out.join(descriptions, "record_id", "left")


def study_time(classified: DataFrame, as_of: str = AS_OF) -> DataFrame:
    entries = classified.select("record_id", "pos", "from_date", "to_date").dropDuplicates(["record_id", "pos"])
    return total_time(entries, "p_study_time", as_of)
