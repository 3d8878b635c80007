"""Feed history: figures over time, report-to-report revenue, late reports, repeated lines.

These read the typed feed rows without the dedup, keeping each report's
``reported_at`` and ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import title_key
from marquee.operators.cleaning import typed_film_rows
from marquee.operators.sequence import previous_in_sequence
from marquee.operators.versions import version_periods
from marquee.plans.latest import LATEST_ORDER
from marquee.session import checkpoint_root

FILM_KEY = ["title_key", "release_year"]
FIGURES = [
    "title",
    "genre",
    "director",
    "production_budget",
    "us_box_office",
    "global_box_office",
    "opening_day_sales",
    "first_week_us_sales",
]
FIGURES_ORDER = LATEST_ORDER + [
    (c, "desc") for c in ("production_budget", "us_box_office", "opening_day_sales", "first_week_us_sales")
]


def film_figures_history(feed: DataFrame) -> DataFrame:
    """Every version of each film's current figures and the period it was valid.

    At any time a film's figures are those of its latest report among the
    reports landed until then, so late reports that do not win and repeats
    begin no version. Filtered with ``versions.as_of`` it gives the film
    table as it stood at that time, from which any past KPI can be repeated.
    """
    rows = typed_film_rows(feed).select("release_year", "landed_at", "reported_at", *FIGURES)
    # Few rows share a spelling and a landing, so reducing them first would only shuffle the feed once more.
    keyed = rows.withColumn("title_key", title_key("title"))
    return version_periods(keyed, FILM_KEY, "landed_at", FIGURES_ORDER, FIGURES)


def report_revenue_deltas(feed: DataFrame) -> DataFrame:
    """Global revenue gained between successive reports of each film.

    Reports of one film with equal ``reported_at`` count once, with the
    largest revenue; late rows take their place by ``reported_at``.
    """
    rows = typed_film_rows(feed, keep=("reported_at",))
    # Reduce per spelling first, so the title key is computed on few rows.
    spelled = rows.groupBy("title", "release_year", "reported_at").agg(F.max("global_box_office").alias("g"))
    keyed = spelled.withColumn("title_key", title_key("title"))
    reports = keyed.groupBy(*FILM_KEY, "reported_at").agg(F.max("g").alias("global_box_office"))
    chained = previous_in_sequence(
        reports, FILM_KEY, "reported_at", "global_box_office", prev_ts="previous_reported_at", prev_value="previous_global"
    )
    return chained.select(
        *FILM_KEY,
        "reported_at",
        "global_box_office",
        "previous_global",
        (F.col("global_box_office") - F.col("previous_global")).alias("delta"),
    )


def out_of_order_reports(feed: DataFrame) -> DataFrame:
    """Rows that landed after a newer report of the same film had landed.

    Per film and landing time the newest ``reported_at`` is taken first (one
    row per film per landing). ``newer_reported_at`` of a landing is the
    running maximum over the film's earlier landings, split by landing day
    so that no window holds all landings of a film: a window within
    (film, day) covers the same day, and the maximum of earlier days comes
    from a per-(film, day) summary chained over at most one row per day.
    Title keys are computed once per spelling and landing.
    """
    rows = typed_film_rows(feed, keep=("reported_at", "landed_at", "source_file"))
    checkpoint_root(feed.sparkSession)
    spelled = rows.groupBy("title", "release_year", "landed_at").agg(F.max("reported_at").alias("__newest"))
    spelled = spelled.withColumn("title_key", title_key("title")).checkpoint()
    per_landing = spelled.groupBy(*FILM_KEY, "landed_at").agg(F.max("__newest").alias("__newest"))
    per_landing = per_landing.withColumn("__day", F.to_date("landed_at"))
    same_day = Window.partitionBy(*FILM_KEY, "__day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_landing = per_landing.withColumn("__same_day", F.max("__newest").over(same_day))
    days = per_landing.groupBy(*FILM_KEY, "__day").agg(F.max("__newest").alias("__day_newest"))
    earlier_days = Window.partitionBy(*FILM_KEY).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__before", F.max("__day_newest").over(earlier_days)).drop("__day_newest")
    newer = per_landing.join(days, [*FILM_KEY, "__day"]).select(
        *FILM_KEY, "landed_at", F.greatest("__same_day", "__before").alias("newer_reported_at")
    )
    newer = spelled.drop("__newest").join(newer.where("newer_reported_at is not null"), [*FILM_KEY, "landed_at"])
    joined = rows.join(newer, ["title", "release_year", "landed_at"])
    late = joined.where(F.col("newer_reported_at") > F.col("reported_at"))
    return late.select(
        "source_file", "landed_at", "reported_at", "title_key", "release_year", "global_box_office", "newer_reported_at"
    )


def duplicate_report(feed: DataFrame) -> DataFrame:
    """Per landed file: its rows and how many repeat another line of it.

    ``landed_at`` is the file's landing time (the earliest, should a file
    carry several).
    """
    cols = feed.columns
    distinct_lines = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
    )


def landing_window_counts(feed: DataFrame, hours: int = 6, late_after_days: int = 7) -> DataFrame:
    """Feed volume and lateness per landing window (batch form).

    ``late_rows`` counts rows landed more than ``late_after_days`` after
    they were reported; every row counts in the window of its landing.
    """
    late = F.col("landed_at") > F.col("reported_at") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return (
        feed.groupBy(F.window("landed_at", f"{hours} hours").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_distinct("source_file").alias("files"),
        )
    )
