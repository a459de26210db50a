"""Jobs without reference SQL, checked against plain-Python versions of their rules, held-out accuracy or
the single-stage jobs they are built from; and every job run over the tables with odd rows."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from frames import rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def both_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
from firmlens.operators import companies, founders
from firmlens.plans import catalog, pipelines
from firmlens.plans.common import Inputs


def test_gender_estimate_matches_held_out_counts(spark, both_dir):
    f = Inputs(spark, both_dir).table("founders")
    keyed = [(r["founder_record_id"], r["k"], r["gender"]) for r in
             f.select("founder_record_id", founders.first_name_key(F.col("founder_first_name")).alias("k"),
                      "gender").collect()]
    counts = collections.Counter((k, g) for _, k, g in keyed if k is not None and g is not None)
    want = {}
    for rid, k, own in keyed:
        c = {g: n - (1 if g == own else 0) for (kk, g), n in counts.items() if kk == k}
        c = {g: n for g, n in c.items() if n > 0}
        want[rid] = min(c, key=lambda g: (-c[g], g)) if c else None
    got = {r["founder_record_id"]: r["ga_gender"] for r in founders.founder_gender(f).collect()}
    assert got == want


def test_gender_estimate_is_accurate_where_names_carry_gender(spark):
    # Made-up founders for the test: first names that mostly go with one reported gender, plus odd rows.
    rows = ([(f"a{i}", "Anna", "female") for i in range(5)] + [("a9", "Anna", "male")]
            + [(f"m{i}", "Dr. Max", "male") for i in range(5)] + [("x1", "Kim", None), ("x2", None, "female")])
    f = spark.createDataFrame(rows, "founder_record_id string, founder_first_name string, gender string")
    est = {r["founder_record_id"]: r["ga_gender"] for r in founders.founder_gender(f).collect()}
    judged = [(est[rid], g) for rid, _, g in rows if g is not None and est[rid] is not None]
    assert sum(a == b for a, b in judged) / len(judged) >= 10 / 11
    assert est["x1"] is None and est["x2"] is None


def test_profile_search_matches_plain_python(spark, both_dir):
    i = Inputs(spark, both_dir)
    searches = {}
    for r in i.table("service_replies").where("service = 'search'").collect():
        searches.setdefault(r["query"], []).append(r)
    drop, want = set(companies.SEARCH_DROP_TOKENS), {}
    for r in i.firms().where("coalesce(trim(startup_linkedin_url), '') = ''").collect():
        found = searches.get(" ".join(w for w in (r["startup_name"] or "").split() if w not in drop), [])
        newest = [h for h in found if h["replied_at"] == max(h["replied_at"] for h in found)]
        fits = [h for h in newest if h["country"] == "Germany" and (h["staff_max"] or 10**6) <= 200 and h["url"]]
        slug = min(fits, key=lambda h: (h["rank"], h["url"]))["url"].split("/company/")[1] if fits else None
        want[r["record_id"]] = slug and "https://www.proflink.example/company/" + slug.split("/")[0].split("?")[0]
    got = {r["record_id"]: r["startup_linkedin_url"] for r in companies.fill_company_url(i.firms(), i.table("service_replies")).collect()}
    assert got == want and any(want.values())


def test_enrichment_keeps_one_row_per_firm_and_agrees_with_its_stages(spark, sf_dir):
    out = catalog.JOBS["enrich_startups"](spark, sf_dir)
    firms = Inputs(spark, sf_dir).firms()
    assert out.count() == firms.count() == out.select("record_id").distinct().count()
    stored = firms.select("record_id", F.col("startup_postal").alias("stored_postal"))
    same_postal = out.join(stored, "record_id").where(F.col("startup_postal").eqNullSafe(F.col("stored_postal")))
    region = catalog.JOBS["region_code_firms"](spark, sf_dir)
    joined = same_postal.join(region, "record_id")
    assert joined.where(~F.col("startup_nuts3_code").eqNullSafe(F.col("nuts3_code"))).count() == 0


@pytest.mark.parametrize("name", ["describe_startups", "find_company_profiles"])
def test_firm_jobs_keep_one_row_per_firm(spark, sf_dir, name):
    out = catalog.JOBS[name](spark, sf_dir)
    n = Inputs(spark, sf_dir).firms().count()
    assert out.count() == n == out.select("record_id").distinct().count()


def test_company_profiles_only_for_confirmed_firms(spark, sf_dir):
    out = catalog.JOBS["enrich_company_profiles"](spark, sf_dir)
    ok = Inputs(spark, sf_dir).firms().where(F.col("validation_linkedin").isin("Passed", "Corrected"))
    assert out.join(ok, "record_id", "left_anti").count() == 0
    assert out.where(~F.array_contains("data_source", "linkedin")).count() == 0


def test_dated_writes_replace_only_their_date(spark, sf_dir, scratch_dir):
    path = os.path.join(scratch_dir, "enriched")
    i = Inputs(spark, sf_dir)
    a, _ = pipelines.enrich_firms(i.firms(), i.table("probes"), i.table("imprints"), i.table("geocodes"),
                                  i.table("region_codes"), "2024-06-01")
    b, _ = pipelines.enrich_firms(i.firms(), i.table("probes"), i.table("imprints"), i.table("geocodes"),
                                  i.table("region_codes"), "2024-07-01")
    pipelines.write_dated(a, path)
    pipelines.write_dated(b, path)
    pipelines.write_dated(a, path)
    back = spark.read.parquet(path)
    assert back.count() == 2 * a.count()


@pytest.mark.parametrize("name", sorted(n for n in catalog.JOBS if not n.startswith("stream_")))
def test_every_job_runs_on_odd_rows(spark, odd_dir, name):
    df = catalog.JOBS[name](spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) == len(set(df.columns))


def _institution_names(spark, sf_dir):
    return sorted({r[0] for r in Inputs(spark, sf_dir).educations().select("institution_name").collect()
                   if r[0] is not None})


def test_university_links_match_all_pairs(spark, both_dir):
    import string

    from firmlens.functions.fuzzy import ratio
    strip = str.maketrans("", "", string.punctuation)

    def norm(s):
        return s.lower().translate(strip)

    unis = Inputs(spark, both_dir).table("universities").collect()
    aliases = [(r["record_id"], norm(a)) for r in unis
               if r["alternative_names"] not in (None, "", "[]") for a in r["alternative_names"].split(", ")]
    mains = [(r["record_id"], norm(r["university_name"])) for r in unis]

    def best(name, texts):
        scored = [(-ratio(name, t), rid) for rid, t in texts if ratio(name, t) > 96]
        return min(scored)[1] if scored else None

    want = {}
    for n in _institution_names(spark, both_dir):
        ids = [x for x in (best(norm(n), aliases), best(norm(n), mains)) if x is not None]
        want[n] = list(dict.fromkeys(ids)) or None
    got = {r["institution_name"]: r["university_ids"] for r in catalog.JOBS["link_universities"](spark, both_dir).collect()
           if r["institution_name"] is not None}
    assert got == want


def test_institution_countries_match_all_pairs(spark, both_dir):
    from firmlens.functions import vocab
    from firmlens.functions.fuzzy import ratio
    reg = Inputs(spark, both_dir).table("institutions").collect()
    cands = [(r["country_name"], r["name"], r["ord"]) for r in reg]
    cands += [(r["country_name"], r["short_name"], r["ord"]) for r in reg if r["short_name"] is not None]
    prio = vocab.PRIORITY_COUNTRIES
    want = {}
    for n in _institution_names(spark, both_dir):
        hits = [(c, ratio(n, t), o) for c, t, o in cands if ratio(n, t) > 85]
        first = [c for c in prio if any(h[0] == c for h in hits)]
        if first:
            want[n] = first[0]
        else:
            others = sorted(hits, key=lambda h: (-h[1], h[2]))
            want[n] = others[0][0] if others else None
    got = {r["institution_name"]: r["country_name"]
           for r in catalog.JOBS["match_institution_country"](spark, both_dir).collect() if r["institution_name"] is not None}
    assert got == want


def _partial_ratio_brute(a, b):
    from firmlens.functions.fuzzy import ratio
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    if not s:
        return 100.0
    windows = [t[j:j + len(s)] for j in range(len(t) - len(s) + 1)]
    windows += [t[:k] for k in range(1, len(s))] + [t[len(t) - k:] for k in range(1, len(s))]
    return max(ratio(s, w) for w in windows)


def _alias_hits_brute(spark, sf_dir):
    import math
    i = Inputs(spark, sf_dir)
    aliases = {r["founder_record_id"]: r["aliases"] for r in catalog.JOBS["build_aliases"](spark, sf_dir).collect()}
    want = {}
    for r in i.jobs().select("record_id", "pos", "institution_name").collect():
        name = r["institution_name"]
        if name is None:
            continue
        scores = [_partial_ratio_brute(name, a) for a in aliases.get(r["record_id"], [])]
        best = max([s for s in scores if s > 90], default=None)
        if best is not None:
            want[(r["record_id"], r["pos"])] = (name, math.floor(best * 10000) / 10000)
    return want


def test_company_alias_matches_all_aliases(spark, both_dir):
    want = _alias_hits_brute(spark, both_dir)
    got = {(r["record_id"], r["pos"]): (r["institution_name"], r["best_score"])
           for r in catalog.JOBS["match_company_alias"](spark, both_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in got)


def test_last_role_at_startup_matches_plain_python(spark, both_dir):
    from firmlens.functions.dates import MONTHS
    hits = _alias_hits_brute(spark, both_dir)
    jobs = Inputs(spark, both_dir).jobs().select("record_id", "pos", "from_date", "to_date").collect()

    def month(text):
        import re
        if text is None:
            return None
        if text == "Present":
            return 2024 * 12 + 6
        if re.fullmatch(r"[0-9]{4}", text):
            return int(text) * 12 + 1
        m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{4})", text)
        if m and m.group(1).lower() in MONTHS:
            return int(m.group(2)) * 12 + MONTHS.index(m.group(1).lower()) + 1
        return None

    by_founder = {}
    for r in jobs:
        if (r["record_id"], r["pos"]) in hits:
            by_founder.setdefault(r["record_id"], []).append(r)
    want = {}
    for rid, rows in by_founder.items():
        rows.sort(key=lambda r: (month(r["from_date"]) is None, -(month(r["from_date"]) or 0), r["pos"]))
        want[rid] = rows[0]["to_date"]
    got = {r["record_id"]: r["p_founder_end_date"] for r in catalog.JOBS["last_role_at_startup"](spark, both_dir).collect()}
    assert got == want


# Degree texts as founders write them, with the levels and the field that each names.
DEGREES = [
    ("Ph.D. Chemistry", {"PhD"}, "Chemistry", "Natural sciences"), ("Physics, MSc", {"Masters"}, "Physics", "Natural sciences"),
    ("Magister Artium", {"Masters"}, "-", "-"), ("Bachelor of Arts (B.A.), Betriebswirtschaftslehre", {"Bachelors"}, "Betriebswirtschaftslehre", "Business and economics"),
    ("Elektrotechnik", set(), "Elektrotechnik", "Engineering"), ("M.Sc. in Computer Science", {"Masters"}, "Computer Science", "Computer science"),
    ("Executive Master Class", set(), "-", "-"), ("Dipl.-Ing. Maschinenbau", {"Diplom"}, "Maschinenbau", "Engineering"),
    ("MBA", {"MBA", "Masters"}, "-", "-"), ("Badminton", set(), "Badminton", None), ("Dr. rer. nat.", {"PhD"}, "-", "-"), (None, set(), "-", "-"),
]


def test_degree_texts_name_levels_fields_and_areas(spark, both_dir):
    from firmlens.operators import education as ed
    i = Inputs(spark, both_dir)
    rows = spark.createDataFrame([("r", n, text) for n, (text, *_) in enumerate(DEGREES)], "record_id string, pos int, degree string")
    levels = collections.defaultdict(set)
    for r in ed.classify_degree(rows, i.terms("degree")).collect():
        levels[r["pos"]].add(r["level"])
    fields = ed.extract_study_field(rows, i.terms("degree"))
    areas = {r["pos"]: (r["study_field"], r["p_study_area_broad"]) for r in ed.classify_study_area(fields, *ed.study_lookups(i.table("vocabularies"))).collect()}
    assert [(text, levels[n], *areas[n]) for n, (text, *_) in enumerate(DEGREES)] == DEGREES


def test_employers_are_grouped_under_their_newest_name(spark):
    assert founders.group_names(["HP", "HP GmbH"]) == ["HP", "HP"]
    assert founders.group_names(["Tech Flow", "TechFlow"]) == ["Tech Flow"] * 2
    assert founders.group_names(["Nova Ventures", "Nova", "Nova Labs", None, "Other"]) == ["Nova Ventures"] * 3 + [None, "Other"]
    long_name = spark.createDataFrame([("Alpha Beta Gamma Delta Energy Systems GmbH",)], "n string")
    assert long_name.select(companies.search_name(F.col("n"))).first()[0] == "Alpha Beta Gamma Delta Energy Systems"


def test_job_before_founding_passes_over_career_breaks(spark):
    columns = "record_id string, pos int, seq int, institution_name string, institution_linkedin_url string, position_title string"
    jobs = spark.createDataFrame([("a", 0, 1, "New", None, "founder"), ("a", 2, 2, "Old", "u", "clerk"), ("b", 0, 1, "Only", None, "founder")], columns)
    got = founders.job_before_founding(jobs.where("position_title = 'founder'"), jobs).collect()
    assert [tuple(r) for r in got] == [("a", "Old", "u", "clerk")]


def test_features_have_a_row_for_every_founder(spark, both_dir):
    want = sorted(r[0] for r in Inputs(spark, both_dir).table("founders").select("founder_record_id").collect())
    for job in ("career_features", "education_features"):
        assert sorted(r["record_id"] for r in catalog.JOBS[job](spark, both_dir).select("record_id").collect()) == want


def test_skills_with_apostrophes_can_be_read_back(spark, both_dir):
    profiles = Inputs(spark, both_dir).table("profiles").where("scraped_skills IS NOT NULL").limit(1)
    written = pipelines.assemble_profiles(profiles.withColumn("scraped_skills", F.lit('["Driver\'s licence", "SQL"]')).withColumn("scraped_founder_linkedin_url", F.lit("x")))
    assert [r["skill"] for r in founders.profile_skills(written).orderBy("pos").collect()] == ["Driver's licence", "SQL"]


def test_founder_features_match_plain_python(spark, both_dir):
    founder_titles = [term.lower() for term, _ in Inputs(spark, both_dir).terms("founder")]
    from firmlens.functions.dates import MONTHS
    from firmlens.functions.fuzzy import token_set_ratio

    def month(text):
        import re
        if text is None:
            return None
        if text == "Present":
            return 2024 * 12 + 6
        if re.fullmatch(r"[0-9]{4}", text):
            return int(text) * 12 + 1
        m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{4})", text)
        if m and m.group(1).lower() in MONTHS:
            return int(m.group(2)) * 12 + MONTHS.index(m.group(1).lower()) + 1
        return None

    jobs = [r.asDict() for r in Inputs(spark, both_dir).jobs().collect()]
    by = {}
    for j in jobs:
        by.setdefault(j["record_id"], []).append(j)
    for rows in by.values():
        rows.sort(key=lambda r: (month(r["from_date"]) is None, -(month(r["from_date"]) or 0), r["pos"]))
        for k, r in enumerate(rows, 1):
            r["seq"] = k
    titles = {}
    for j in jobs:
        t = j["position_title"]
        if t is not None:
            s = max(token_set_ratio(t.lower(), w) for w in founder_titles)
            if s > 90:
                titles[(j["record_id"], j["pos"])] = s
    got_titles = {(r["record_id"], r["pos"]) for r in catalog.JOBS["match_founder_title"](spark, both_dir).collect()}
    assert got_titles == set(titles)

    alias = set(_alias_hits_brute(spark, both_dir))
    want_check = {}
    for rid in by:
        hits = [(rid, j["pos"]) for j in by[rid] if (rid, j["pos"]) in alias]
        want_check[rid] = ("startup_missing_in_experience" if not hits else
                           "founder_at_startup" if any(h in titles for h in hits) else "not_founder_at_startup")
    got_check = {r["record_id"]: r["p_founder_at_startup_check"]
                 for r in catalog.JOBS["verify_founder"](spark, both_dir).collect()}
    assert got_check == want_check

    groups = {(r["record_id"], r["seq"]): r["company_group"]
              for r in catalog.JOBS["cluster_company_names"](spark, both_dir).collect()}
    want_serial, want_dates, want_before = {}, {}, {}
    for rid, rows in by.items():
        roles = [r for r in rows if (rid, r["pos"]) in titles]
        if not roles:
            continue
        names = {groups[(rid, r["seq"])] for r in roles}
        want_serial[rid] = "serial" if len(names) > 1 else "first-time"
        oldest = max(roles, key=lambda r: r["seq"])
        first_per_company = {}
        for r in roles:
            g = groups[(rid, r["seq"])]
            if g not in first_per_company or r["seq"] > first_per_company[g]["seq"]:
                first_per_company[g] = r
        ranked = sorted(first_per_company.values(), key=lambda r: -r["seq"])
        want_dates[rid] = (oldest["from_date"], ranked[1]["from_date"] if len(ranked) > 1 else None)
        nxt = sorted((r for r in rows if r["pos"] > oldest["pos"]), key=lambda r: r["pos"])
        if nxt:
            want_before[rid] = (nxt[0]["institution_name"], nxt[0]["position_title"])
    assert {r["record_id"]: r["p_serial_founder"]
            for r in catalog.JOBS["serial_founder"](spark, both_dir).collect()} == want_serial
    assert {r["record_id"]: (r["p_date_became_a_founder"], r["p_date_became_a_serial_founder"])
            for r in catalog.JOBS["founding_dates"](spark, both_dir).collect()} == want_dates
    assert {r["record_id"]: (r["p_company_before_founding"], r["p_position_before_founding"])
            for r in catalog.JOBS["job_before_founding"](spark, both_dir).collect()} == want_before


def test_highest_degree_and_degree_abroad_match_plain_python(spark, both_dir):
    from firmlens.functions import vocab
    from firmlens.plans import education_jobs
    rows = [r.asDict() for r in education_jobs._classified(Inputs(spark, both_dir)).collect()]
    best, abroad = {}, {}
    for r in rows:
        key = (vocab.HIGHEST_LEVEL_ORDER.index(r["level"]), r["pos"])
        if r["record_id"] not in best or key < best[r["record_id"]][0]:
            best[r["record_id"]] = (key, (r["level"], r["institution_name"], r["study_field"]))
        away = r["country_name"] is not None and r["country_name"] != "Germany"
        abroad[r["record_id"]] = abroad.get(r["record_id"], False) or away
    got = {r["record_id"]: (r["p_highest_level"], r["p_highest_institution"], r["p_highest_study_field"])
           for r in catalog.JOBS["highest_degree"](spark, both_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    got_abroad = {r["record_id"]: r["p_degree_abroad"] for r in catalog.JOBS["degree_abroad"](spark, both_dir).collect()}
    assert got_abroad == {k: "has_degree_abroad" if v else "has_no_degree_abroad" for k, v in abroad.items()}


def test_titles_and_degrees_are_dropped_from_person_names(spark, both_dir):
    degrees = [term for term, level in Inputs(spark, both_dir).terms("degree") if level]
    names = [("Dr. Anna", "Weber, MBA", "Anna Weber"), ("Prof. Dr. Max", "Ma", "Max Ma"), (None, "Drago", "Drago"), ("Eva", None, "Eva"), ("Li", "Baker PhD", "Li Baker")]
    rows = spark.createDataFrame([(str(n), a, b) for n, (a, b, _) in enumerate(names)], "founder_record_id string, founder_first_name string, founder_last_name string")
    assert [r["founder_full_name"] for r in founders.clean_person_names(rows, degrees).orderBy("founder_record_id").collect()] == [n for *_, n in names]


def test_name_statistics_match_plain_python(spark, both_dir):
    import collections
    import re

    address = {"Dr", "Prof", "Mr", "Mrs", "Ms", "Herr", "Frau", "Freiherr", "Sir", "Jr", "Sr"}
    f = Inputs(spark, both_dir).table("founders").collect()

    def key(first):
        w = [x for x in re.split(r"\s+", (first or "").replace(",", " ").strip()) if x and x.removesuffix(".") not in address]
        return w[0].lower() if w else None

    counts = collections.Counter((key(r["founder_first_name"]), r["gender"]) for r in f
                                 if r["gender"] is not None and key(r["founder_first_name"]) is not None)
    per = collections.defaultdict(dict)
    for (k, g), n in counts.items():
        per[k][g] = n
    want_stats = {k: (min(c, key=lambda g: (-c[g], g)), max(c.values()) / sum(c.values()), sum(c.values()))
                  for k, c in per.items()}
    got_stats = {r["first_name"]: (r["gender"], r["probability"], r["count"])
                 for r in catalog.JOBS["name_statistics"](spark, both_dir).collect()}
    assert got_stats.keys() == want_stats.keys()
    assert all(got_stats[k][0] == want_stats[k][0] and abs(got_stats[k][1] - want_stats[k][1]) < 1e-9
               and got_stats[k][2] == want_stats[k][2] for k in got_stats)


def test_education_summary_matches_plain_python(spark, both_dir):
    import json

    from firmlens.operators import education as ed
    from firmlens.plans import education_jobs
    rows = [r.asDict() for r in education_jobs._classified(Inputs(spark, both_dir)).collect()]
    per = {}
    for r in rows:
        per.setdefault(r["record_id"], []).append(r)
    want = {}
    for rid, rs in per.items():
        rs.sort(key=lambda r: (r["level_rank"], r["pos"]))
        by_level = {}
        for r in rs:
            k = (r["level_rank"], r["level"])
            if k not in by_level or r["pos"] > by_level[k]["pos"]:
                by_level[k] = r
        descriptions = [(lv, by_level[(rank, lv)]["degree"]) for rank, lv in sorted(by_level)]
        types = [r["institution_type"] for r in rs if r["institution_type"] is not None]
        pivots = {}
        for level, prefix in ed.PIVOT_LEVELS.items():
            first = min((r for r in rs if r["level"] == level), key=lambda r: r["pos"], default=None)
            pivots[prefix] = (None, None, None) if first is None else (
                first["country_name"], first["p_study_area_broad"], first["institution_type"])
        want[rid] = ([r["level"] for r in rs], [r["country_name"] for r in rs if r["country_name"] is not None],
                     [r["institution_name"] for r in rs], descriptions, types[0] if types else None, pivots)
    got = {}
    for r in catalog.JOBS["education_summary"](spark, both_dir).collect():
        pivots = {p: (r[f"p_{p}_education_country"], r[f"p_{p}_study_area"], r[f"p_{p}_institution_type"])
                  for p in ed.PIVOT_LEVELS.values()}
        got[r["record_id"]] = (list(r["p_all_education_levels"]), list(r["p_all_education_countries"]),
                               json.loads(r["p_all_higher_institutions"]),
                               [list(p) for p in json.loads(r["p_all_degree_descriptions"], object_pairs_hook=list)],
                               r["p_detected_higher_education_institution"], pivots)
    assert got == {k: (v[0], v[1], v[2], [list(p) for p in v[3]], v[4], v[5]) for k, v in want.items()}


def test_validation_pass_equals_its_single_rules(spark, both_dir):
    from firmlens.operators import validation
    i = Inputs(spark, both_dir)
    table, issues = validation.validate_startups(i.firms(), i.table("probes"))
    parts = {}
    for name in ["impute_startup_fields", "strip_legal_suffix", "reconcile_websites"]:
        for r in catalog.JOBS[name](spark, both_dir).collect():
            parts.setdefault(r["record_id"], {}).update({k: v for k, v in r.asDict().items() if k != "record_id"})
    got = {r["record_id"]: {k: v for k, v in r.asDict().items() if k != "record_id"} for r in table.collect()}
    assert got == parts
    names = {k: v["startup_name"] for k, v in parts.items()}
    want_issues = sorted((r["record_id"], r["rule"], names[r["record_id"]], r["detail"])
                         for r in catalog.JOBS["startup_issue_log"](spark, both_dir).collect())
    assert sorted(tuple(r) for r in issues.collect()) == want_issues
