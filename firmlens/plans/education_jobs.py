"""Jobs over education histories. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.joins import left_lookup
from firmlens.operators import education as ed
from firmlens.operators import founders as fo
from firmlens.operators import timeline as tl
from firmlens.plans.common import Inputs
from firmlens.session import materialize


def classify_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Institution type per distinct education institution name: University, Hochschule or Other/Unknown."""
    return ed.classify_institution(Inputs(spark, base_dir).educations())


def normalize_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree text normalised for level matching (dots and hyphens after letters, trailing digits)."""
    return ed.normalize_degrees(Inputs(spark, base_dir).educations())


def match_institution_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country of each distinct education institution from the registry, priority countries first."""
    i = Inputs(spark, base_dir)
    return ed.match_institution_country(i.educations(), i.table("institutions"))


def link_universities(spark: SparkSession, base_dir: str) -> DataFrame:
    """University record ids per distinct education institution name, by close match of aliases and main names."""
    i = Inputs(spark, base_dir)
    return ed.link_universities(i.educations(), i.table("universities"))


def classify_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education levels of each degree, several where its text names several titles."""
    i = Inputs(spark, base_dir)
    return ed.classify_degree(i.educations(), i.terms("degree")).select(
        "record_id", "pos", "degree", "degree_norm", "level", "level_rank")


def extract_study_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field of study after the last degree title of each degree text, cleaned of administrative words."""
    i = Inputs(spark, base_dir)
    return ed.extract_study_field(i.educations(), i.terms("degree"), i.table("translations"))


def classify_study_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broad study area per degree: the first matching rule pattern, else the best token overlap with the study
    taxonomy."""
    i = Inputs(spark, base_dir)
    rules, taxonomy = ed.study_lookups(i.table("vocabularies"))
    return ed.classify_study_area(ed.extract_study_field(i.educations(), i.terms("degree"), i.table("translations")), rules, taxonomy)


def _classified(i: Inputs, with_fields: bool = True) -> DataFrame:
    """Classified degrees with institution type and country, and (optionally) field and study area."""
    edu = i.educations()
    rows = ed.classify_degree(edu, i.terms("degree"))
    countries = ed.match_institution_country(edu, i.table("institutions"))
    rows = left_lookup(rows, countries.withColumnRenamed("institution_name", "_institution"), "institution_name", "_institution").drop("_institution")
    rows = rows.withColumn("institution_type", ed.institution_type(F.col("institution_name")))
    if with_fields:
        rules, taxonomy = ed.study_lookups(i.table("vocabularies"))
        areas = ed.classify_study_area(ed.extract_study_field(edu, i.terms("degree"), i.table("translations")), rules, taxonomy)
        rows = rows.join(areas, ["record_id", "pos"], "left")
    return rows


def degree_abroad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder, whether a classified degree comes from a known country other than Germany."""
    i = Inputs(spark, base_dir, reuse=True)
    return ed.degree_abroad(_classified(i, with_fields=False))


def highest_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each founder's highest education level with its institution and field."""
    return ed.highest_degree(_classified(Inputs(spark, base_dir, reuse=True)))


def education_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per founder: levels, countries, institutions, last description per level, and the first Bachelors, Masters
    and PhD details."""
    return ed.education_summary(_classified(Inputs(spark, base_dir, reuse=True)))


def education_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seventeen education features per founder; unset for founders without a classified degree."""
    i = Inputs(spark, base_dir, reuse=True)
    rows = materialize(_classified(i))
    links = ed.link_universities(i.educations(), i.table("universities"))
    linked = (rows.select("record_id", "institution_name").join(links, "institution_name")
              .groupBy("record_id").agg(F.array_distinct(F.flatten(F.collect_list("university_ids")))
                                        .alias("p_all_linkable_higher_institutions")))
    founders = i.table("founders").select(F.col("founder_record_id").alias("record_id"))
    out = (founders.join(ed.education_summary(rows), "record_id", "left").join(ed.degree_abroad(rows), "record_id", "left")
           .join(ed.study_time(rows), "record_id", "left").join(linked, "record_id", "left"))
    return out.select(
        "record_id", "p_all_education_levels", "p_all_education_countries", "p_all_degree_descriptions",
        "p_degree_abroad", "p_study_time", "p_detected_higher_education_institution",
        "p_bachelor_education_country", "p_bachelor_study_area", "p_bachelor_institution_type",
        "p_masters_education_country", "p_masters_study_area", "p_masters_institution_type",
        "p_phd_education_country", "p_phd_study_area", "p_phd_institution_type", "p_all_higher_institutions",
        "p_all_linkable_higher_institutions")


def founder_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per founder: highest degree, years studied and worked, founding experience, current job, job before
    founding, certificates and voluntary work."""
    i = Inputs(spark, base_dir, reuse=True)
    jobs = i.jobs()
    roles = materialize(fo.founder_roles(jobs, [term.lower() for term, _ in i.terms("founder")]))
    lists = i.latest_profiles().select("record_id", fo.listed(F.col("scraped_certs"), "name").alias("certificates"),
                                       fo.listed(F.col("scraped_volunt_exp"), "institution_name").alias("social_engagement"))
    out = i.table("founders").select("founder_record_id", F.col("founder_record_id").alias("record_id"))
    for part in [lists, ed.highest_degree(_classified(i)), tl.total_study_time(i.educations()), tl.total_work_time(jobs),
                 fo.serial_founder(fo.cluster_company_names(roles)), tl.current_position(jobs), fo.job_before_founding(roles, jobs)]:
        out = out.join(part, "record_id", "left")
    named = {"p_highest_level": "highest_education_level", "p_highest_institution": "affiliated_university_founder",
             "p_highest_study_field": "field_of_study", "total_study_time": "study_time", "total_work_time": "work_experience",
             "p_serial_founder": "founding_experience", "current_company": "current_company", "current_position": "job_title",
             "p_position_before_founding": "last_job_before_founding"}
    return out.select("founder_record_id", *[F.col(c).alias(name) for c, name in named.items()], "certificates", "social_engagement")
