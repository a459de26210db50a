"""Jobs over founders and their captured profiles. Each takes a session and the folder that holds the
tables, and returns the result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.operators import education as ed
from firmlens.operators import founders as fo
from firmlens.operators import profile_items, teams
from firmlens.operators import timeline as tl
from firmlens.plans.common import Inputs
from firmlens.session import materialize
from firmlens.sources import views


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each founder's latest successful profile capture."""
    return Inputs(spark, base_dir).latest_profiles().select(*views.PROFILE_COLUMNS)


def quarantine_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows that cannot be used, with the reason: failed capture or a history cell that is not valid."""
    return fo.quarantine_profiles(Inputs(spark, base_dir).table("profiles"))


def decode_experiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work history of each founder's latest profile, one row per job; career breaks are not jobs."""
    return Inputs(spark, base_dir).jobs()


def decode_educations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education history of each founder's latest profile, one row per entry that names a degree."""
    return Inputs(spark, base_dir).educations()


def profile_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills of each founder's latest profile, one row per listed skill."""
    return fo.profile_skills(Inputs(spark, base_dir).latest_profiles())


def order_career(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each founder's jobs ranked newest first by start month."""
    return tl.order_career(Inputs(spark, base_dir).jobs()).select("record_id", "pos", "seq", "start_month")


def current_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each founder's current employer and title: the job that started last, even if it has ended."""
    return tl.current_position(Inputs(spark, base_dir).jobs())


def total_work_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years each founder worked, overlapping jobs counted once."""
    return tl.total_work_time(Inputs(spark, base_dir).jobs())


def total_study_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years each founder studied, overlapping degrees counted once."""
    return tl.total_study_time(Inputs(spark, base_dir).educations())


def derive_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job, parsed start and end with the inclusive month count, years and uncertainty margin a capture stores."""
    return tl.derive_timelines(Inputs(spark, base_dir).jobs())


def build_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder, the sorted distinct names their startup may appear under: names, alternatives, both without
    brackets, profile slugs and site domains."""
    return fo.build_aliases(Inputs(spark, base_dir).table("founders"))


def _titles(i: Inputs) -> list[str]:
    """Titles of founders and executives, in lower case."""
    return [term.lower() for term, _ in i.terms("founder")]


def _alias_hits(i: Inputs, jobs: DataFrame) -> DataFrame:
    return fo.match_company_alias(jobs, fo.build_aliases(i.table("founders")))


def match_company_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs held at the founder's own startup: employer names that closely match one of the founder's aliases."""
    i = Inputs(spark, base_dir)
    return _alias_hits(i, i.jobs())


def match_founder_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs whose title matches a founder or executive title of the vocabulary."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs()
    return fo.match_founder_title(jobs, _titles(i)).select("record_id", "pos", "position_title", "title_score")


def verify_founder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder: founder_at_startup, not_founder_at_startup or startup_missing_in_experience."""
    i = Inputs(spark, base_dir, reuse=True)
    jobs = i.jobs()
    return fo.verify_founder(_alias_hits(i, jobs), fo.match_founder_title(jobs, _titles(i)), jobs)


def worked_abroad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each founder worked at a location whose geocoded address lies outside Germany."""
    i = Inputs(spark, base_dir)
    return fo.worked_abroad(i.jobs(), i.table("geocodes"))


def last_role_at_startup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw end date of each founder's latest-starting job at their own startup."""
    i = Inputs(spark, base_dir, reuse=True)
    jobs = i.jobs()
    return fo.last_role_at_startup(jobs, _alias_hits(i, jobs))


def cluster_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A founder's founder-role employers grouped under the name of the most recent similar role."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs()
    return fo.cluster_company_names(fo.founder_roles(jobs, _titles(i)))


def serial_founder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder: serial when founder roles span more than one company after name grouping, else first-time."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs()
    return fo.serial_founder(fo.cluster_company_names(fo.founder_roles(jobs, _titles(i))))


def founding_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start of each founder's oldest founder role, and of the founder role that made them a serial founder."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs()
    return fo.founding_dates(fo.cluster_company_names(fo.founder_roles(jobs, _titles(i))), jobs)


def job_before_founding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employer, profile link and title of the job listed right after each founder's oldest founder role."""
    i = Inputs(spark, base_dir)
    jobs = i.jobs()
    return fo.job_before_founding(fo.founder_roles(jobs, _titles(i)), jobs)


def clean_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Founder full name with commas removed and honorific, suffix and degree tokens dropped."""
    i = Inputs(spark, base_dir)
    return fo.clean_person_names(i.table("founders"), [term for term, level in i.terms("degree") if level]).select("founder_record_id", "founder_full_name")


def founder_career_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder: whether a usable profile exists, years worked, current job and experience abroad."""
    i = Inputs(spark, base_dir, reuse=True)
    founders = i.table("founders").select("founder_record_id")
    latest = i.latest_profiles().select("record_id").withColumn("has_profile", F.lit(True))
    jobs = i.jobs()
    parts = [tl.total_work_time(jobs), tl.current_position(jobs), fo.worked_abroad(jobs, i.table("geocodes"))]
    out = founders.join(latest, founders["founder_record_id"] == latest["record_id"], "left").drop("record_id")
    for p in parts:
        out = out.join(p, out["founder_record_id"] == p["record_id"], "left").drop("record_id")
    return out.select("founder_record_id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                      "total_work_time", "current_company", "current_position", "p_worked_abroad")


def career_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve work features per founder; unset for founders without a work history."""
    i = Inputs(spark, base_dir)
    return career_features_of(i.table("founders"), i.latest_profiles(), i.table("geocodes"), _titles(i))


def career_features_of(founders: DataFrame, latest: DataFrame, geocodes: DataFrame, titles: list[str]) -> DataFrame:
    """The twelve work features from founders, their latest profiles and stored geocodes.

    Every job is marked with what matters about it (at the own startup, a founder role and its company, abroad, the job listed
    next), and one grouping per founder reads the features off the marks. Founders whose startup has no known name only get
    the one about work abroad."""
    jobs = materialize(views.decode_experiences(latest))
    aliases = fo.build_aliases(founders)
    at_startup = fo.match_company_alias(jobs, aliases).select("record_id", "pos", F.lit(True).alias("own"))
    companies = fo.cluster_company_names(fo.founder_roles(jobs, titles)).select("record_id", "pos", F.struct("company_group").alias("role"))
    following = F.lead(F.struct("institution_name", "institution_linkedin_url", "position_title")).over(Window.partitionBy("record_id").orderBy("pos"))
    marked = (fo.with_abroad(tl.order_career(jobs), geocodes).withColumn("next", following)
              .join(at_startup, ["record_id", "pos"], "left").join(companies, ["record_id", "pos"], "left"))
    is_role, own = F.col("role").isNotNull(), F.coalesce("own", F.lit(False))
    role = F.struct((-F.col("seq")).alias("age"), F.col("role.company_group").alias("company"), "from_date", "next")
    people = marked.groupBy("record_id").agg(
        F.when(F.bool_or(own & is_role), "founder_at_startup").when(F.bool_or(own), "not_founder_at_startup")
        .otherwise("startup_missing_in_experience").alias("p_founder_at_startup_check"),
        F.when(F.bool_or("abroad"), "has_worked_abroad").otherwise("has_not_worked_abroad").alias("p_worked_abroad"),
        F.array_sort(F.collect_list(F.when(is_role, role))).alias("roles"),  # oldest first; a profile lists few
        F.min_by(F.struct("to_date"), F.when(own, F.col("seq"))).alias("left"),
        F.min_by(F.struct("institution_name", "position_title"), "seq").alias("current"))
    oldest = F.get("roles", 0)
    later = F.filter("roles", lambda r: ~r["company"].eqNullSafe(oldest["company"]))
    n_companies = F.size(F.array_distinct(F.array_compact(F.col("roles.company"))))
    named = aliases.where(F.size("aliases") > 0).select(F.col("founder_record_id").alias("record_id"), F.lit(True).alias("named"))
    out = (founders.select(F.col("founder_record_id").alias("record_id")).join(people, "record_id", "left")
           .join(tl.total_work_time(jobs), "record_id", "left").join(named, "record_id", "left"))
    known = lambda c, name: F.when(F.col("named"), c).alias(name)
    return out.select(
        "record_id", known(F.col("p_founder_at_startup_check"), "p_founder_at_startup_check"), "p_worked_abroad",
        known(F.when(n_companies > 1, "serial").when(F.size("roles") > 0, "first-time"), "p_serial_founder"),
        known(oldest["from_date"], "p_date_became_a_founder"), known(F.get(later, 0)["from_date"], "p_date_became_a_serial_founder"),
        known(F.col("left.to_date"), "p_founder_end_date"), known(F.col("current.institution_name"), "current_company"),
        known(F.col("current.position_title"), "current_position"), known(F.col("total_work_time"), "total_work_time"),
        known(oldest["next"]["institution_name"], "p_company_before_founding"),
        known(oldest["next"]["institution_linkedin_url"], "p_company_before_founding_linkedin_url"),
        known(oldest["next"]["position_title"], "p_position_before_founding"))


def capture_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder: usable capture or not, last success and failure, failed attempts, and whether to capture
    again. The work list of the profile capture job."""
    i = Inputs(spark, base_dir)
    return fo.capture_status(i.table("founders"), i.table("profiles"))


def extract_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work roles from captured profile cards, roles listed under one employer included."""
    return profile_items.extract_roles(Inputs(spark, base_dir).table("profile_items"))


def extract_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education and volunteering entries from captured profile cards."""
    return profile_items.extract_details(Inputs(spark, base_dir).table("profile_items"))


def profile_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """About text, location, skills, honours and certificates of each captured profile."""
    return profile_items.profile_lists(Inputs(spark, base_dir).table("profile_items"))


def startup_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, experience and education of each current firm's founding team."""
    i = Inputs(spark, base_dir, reuse=True)
    jobs, founders = i.jobs(), i.table("founders")
    levels = ed.classify_degree(i.educations(), i.terms("degree")).where("level = 'PhD'").select("record_id").distinct()
    facts = [i.latest_profiles().select("record_id", F.lit(True).alias("profile")), levels.withColumn("phd", F.lit(True)),
             fo.serial_founder(fo.cluster_company_names(fo.founder_roles(jobs, _titles(i)))),
             fo.worked_abroad(jobs, i.table("geocodes")), tl.total_work_time(jobs)]
    traits = founders.select("founder_record_id", F.col("founder_record_id").alias("record_id"), (F.col("gender") == "female").alias("woman"))
    for fact in facts:
        traits = traits.join(fact, "record_id", "left")
    return teams.startup_teams(i.firms(), teams.memberships(founders), traits.select(
        "founder_record_id", "profile", "phd", "woman", (F.col("p_serial_founder") == "serial").alias("serial"),
        (F.col("p_worked_abroad") == "has_worked_abroad").alias("abroad"), F.col("total_work_time").alias("work_time")))


def unknown_team_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Founders that list a firm which is not in the firm table, with the firm's id."""
    i = Inputs(spark, base_dir)
    return teams.memberships(i.table("founders")).join(i.firms().select("record_id"), "record_id", "left_anti").select("founder_record_id", "record_id")
