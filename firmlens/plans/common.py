"""Loading the inputs of a job from a folder of tables, and the shared views the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.session import materialize
from firmlens.sources import views
from firmlens.sources.tables import read_table


class Inputs:
    """Tables of one data-set folder, read lazily with their declared schemas.

    With ``reuse=True`` (for whole jobs that read the same view in many branches) each working view is
    computed once per job and materialised, instead of being re-derived from the raw tables per branch."""

    def __init__(self, spark: SparkSession, base_dir: str, reuse: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.reuse = reuse
        self._views: dict[str, DataFrame] = {}

    def _view(self, name: str, build) -> DataFrame:
        if not self.reuse:
            return build()
        if name not in self._views:
            self._views[name] = materialize(build())
        return self._views[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def terms(self, name: str) -> list[tuple[str, str | None]]:
        """Terms and labels of one list of the vocabulary table, whose lists are short and fixed, in their order."""
        rows = self.table("vocabularies").where(F.col("list") == name).orderBy("ord").select("term", "label").collect()
        return [(row["term"], row["label"]) for row in rows]

    def firms(self) -> DataFrame:
        """Current firm table: each firm's row from its latest snapshot."""
        return self._view("firms", lambda: views.current_firms(self.table("startups")))

    def latest_profiles(self) -> DataFrame:
        return self._view("latest_profiles", lambda: views.latest_profiles(self.table("profiles")))

    def jobs(self) -> DataFrame:
        return self._view("jobs", lambda: views.decode_experiences(self.latest_profiles()))

    def educations(self) -> DataFrame:
        return self._view("educations", lambda: views.decode_educations(self.latest_profiles()))
