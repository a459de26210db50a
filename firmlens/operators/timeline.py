"""Career and study timelines: job order, current position, time worked or studied, per-job durations.

Time covered by overlapping intervals is computed as a sweep line: every interval becomes a ``+1`` event
at its start and a ``-1`` event at its end, events are pre-aggregated per person and month (so even a
person with a huge history shrinks to at most one row per distinct month before the shuffle), and a
running sum over the months tells which stretches are covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.dates import as_of_month, is_bare_year, month_index

AS_OF = "2024-06-01"


def with_months(history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Adds ``start_month`` and ``end_month`` (bare years as January; ``Present`` as the ``as_of`` month).
    A missing end date means the interval ends where it starts."""
    start = month_index(F.col("from_date"), as_of)
    end = F.when(F.col("to_date").isNull(), start).otherwise(month_index(F.col("to_date"), as_of))
    return history.withColumn("start_month", start).withColumn("end_month", end)


def career_order(key: str = "record_id") -> Window:
    """Newest start first; unknown starts last; profile position breaks ties."""
    return Window.partitionBy(key).orderBy(F.col("start_month").desc_nulls_last(), F.col("pos").asc())


def order_career(jobs: DataFrame, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    """Rank each person's jobs newest first as ``seq``."""
    j = with_months(jobs, as_of)
    return j.withColumn("seq", F.row_number().over(career_order(key)))


def current_position(jobs: DataFrame, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    """The latest-starting job per person, even if it has ended."""
    ranked = order_career(jobs, as_of, key).where(F.col("seq") == 1)
    return ranked.select(key, F.col("institution_name").alias("current_company"),
                         F.col("position_title").alias("current_position"))


def covered_months(intervals: DataFrame, key: str = "record_id") -> DataFrame:
    """Per person the number of months covered by the union of ``[start_month, end_month)`` intervals,
    0 when any interval has an unknown start or end. Overlapping and touching intervals count once."""
    bad = F.col("start_month").isNull() | F.col("end_month").isNull()
    events = F.when(bad, F.array(F.struct(F.lit(None).cast("int").alias("m"), F.lit(0).alias("d"),
                                          F.lit(1).alias("bad"))))
    events = events.otherwise(F.when(F.col("end_month") > F.col("start_month"), F.array(
        F.struct(F.col("start_month").alias("m"), F.lit(1).alias("d"), F.lit(0).alias("bad")),
        F.struct(F.col("end_month").alias("m"), F.lit(-1).alias("d"), F.lit(0).alias("bad")),
    )).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("m"), F.lit(0).alias("d"), F.lit(0).alias("bad")))))
    ev = intervals.select(key, F.inline(events))
    per_month = ev.groupBy(key, "m").agg(F.sum("d").alias("d"), F.max("bad").alias("bad"))
    w = Window.partitionBy(key).orderBy(F.col("m").asc_nulls_first())
    running = F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.lead("m").over(w)
    swept = per_month.select(key, "bad", F.when(F.col("m").isNotNull() & (running > 0), nxt - F.col("m"))
                             .alias("span"))
    return swept.groupBy(key).agg(
        F.when(F.max("bad") > 0, F.lit(0)).otherwise(F.coalesce(F.sum("span"), F.lit(0))).cast("long").alias("months"))


def total_time(history: DataFrame, out_col: str, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    """Years covered by a person's history, overlaps counted once."""
    months = covered_months(with_months(history, as_of), key)
    return months.select(key, (F.col("months") / F.lit(12.0)).alias(out_col))


def total_work_time(jobs: DataFrame, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    return total_time(jobs, "total_work_time", as_of, key)


def total_study_time(educations: DataFrame, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    return total_time(educations, "total_study_time", as_of, key)


def timeline_columns(timeline: Column, as_of: str = AS_OF) -> dict[str, Column]:
    """Start and end text, inclusive month count, years and margin of a ``'start - end'`` timeline text.

    Without an end, the end is the start. Bare years count as June, with half a year of margin each. Inside one year a bare
    side tells little: such a timeline has six months (in the ``as_of`` year those up to its end) and one half-year of margin."""
    start_text = F.substring_index(timeline, " - ", 1)
    rest = F.regexp_extract(timeline, "(?s)^.*? - (.*)$", 1)
    end_text = F.when(rest != "", rest).otherwise(start_text)
    start, end = (month_index(text, as_of, bare_year_month=6) for text in (start_text, end_text))
    year, month = (lambda index: F.floor((index - 1) / 12)), lambda index: (index - 1) % 12 + 1
    bare = is_bare_year(start_text).cast("int") + is_bare_year(end_text).cast("int")
    vague = (year(start) == year(end)) & (bare > 0)
    this_year = year(end) == (as_of_month(as_of) - 1) // 12
    months = F.when(vague & this_year, month(end)).when(vague, F.lit(6)).otherwise(F.abs(end - start) + 1)
    known = start.isNotNull() & end.isNotNull()
    return {
        "start_text": F.when(known, start_text),
        "end_text": F.when(known, end_text),
        "months": F.when(known, months).cast("int"),
        "duration_years": F.when(known, months / F.lit(12.0)),
        "duration_margin": F.when(known, F.when(vague, F.lit(0.5)).otherwise(bare * 0.5)).cast("double"),
    }


def derive_timelines(jobs: DataFrame, as_of: str = AS_OF, key: str = "record_id") -> DataFrame:
    """Per job the parsed timeline: start, end, inclusive months, years and uncertainty margin."""
    cols = timeline_columns(F.col("timeline_text"), as_of)
    return jobs.select(key, "pos", *[c.alias(n) for n, c in cols.items()])


def split_dated_duration(text: Column) -> tuple[Column, Column, Column]:
    """The older timeline form ``'Aug 2020 – Present (3 yrs 2 mos)'`` split into start, end and duration
    text; a text without the dash and brackets gives three NULLs."""
    pattern = r"^(.*?) \u2013 (.*?) \((.*)\)$"
    hit = text.rlike(pattern)
    return tuple(F.when(hit, F.regexp_extract(text, pattern, i)) for i in (1, 2, 3))
