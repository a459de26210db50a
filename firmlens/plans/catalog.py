"""Every job of the package by name, for the command line and the tests.

A job is a function ``(spark, base_dir) -> DataFrame`` defined in one of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlens.plans import datasets, education_jobs, firm_jobs, founder_jobs, pipelines
from firmlens.streaming import upserts

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = [firm_jobs, founder_jobs, education_jobs, pipelines, datasets, upserts]


def _jobs() -> dict[str, Job]:
    out: dict[str, Job] = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and rest_have_defaults:
                out[name] = fn
    return out


JOBS: dict[str, Job] = _jobs()
