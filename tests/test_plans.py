"""Physical plans stay on the JVM and never pair two inputs without a key, except where stated."""

from __future__ import annotations

import pytest

from firmlens.functions.joins import bounded_broadcast
from firmlens.plans import catalog

# Jobs that score fuzzy matches or decode HTML entities in Arrow batches, and what needs Python there.
PYTHON_ALLOWED = {
    "match_company_alias": "partial_ratio", "match_founder_title": "token_set_ratio",
    "verify_founder": "partial_ratio, token_set_ratio", "last_role_at_startup": "partial_ratio",
    "cluster_company_names": "partial_ratio", "serial_founder": "partial_ratio", "founding_dates": "partial_ratio",
    "job_before_founding": "token_set_ratio", "career_features": "fuzzy matches",
    "match_institution_country": "ratio", "link_universities": "ratio", "degree_abroad": "ratio",
    "highest_degree": "ratio", "education_summary": "ratio", "education_features": "ratio",
    "founder_dataset": "ratio and fuzzy matches", "startup_teams": "token_set_ratio, partial_ratio",
    "page_descriptions": "HTML entities", "describe_startups": "HTML entities", "firm_dataset": "HTML entities",
    "university_founders": "ratio", "anonymize_founders": "ratio and fuzzy matches",
}
# Study-area rules are regular expressions matched against field text: a join without an equality key,
# against a rule table whose size is checked before it is broadcast.
NESTED_LOOP_ALLOWED = {"classify_study_area", "highest_degree", "education_summary", "education_features", "founder_dataset", "anonymize_founders"}


@pytest.mark.parametrize("name", sorted(n for n in catalog.JOBS if not n.startswith("stream_")))
def test_plan_shape(spark, sf_dir, name):
    plan = catalog.JOBS[name](spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert name in NESTED_LOOP_ALLOWED
    if "ArrowEvalPython" in plan or "BatchEvalPython" in plan:
        assert name in PYTHON_ALLOWED
    assert "BatchEvalPython" not in plan


def test_pages_are_not_shuffled(spark, sf_dir):
    plan = catalog.JOBS["page_descriptions"](spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)  # the plan lists the scan last
    assert "html#" not in above and "html#" in below


def test_only_tables_of_a_checked_size_are_broadcast(spark):
    small = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text", "array(id) AS list")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(bounded_broadcast(small, 100))
    assert not hinted(bounded_broadcast(small, 99)) and not hinted(bounded_broadcast(small, 100, max_bytes=100_000))
    assert hinted(bounded_broadcast(small.limit(0), 0))
