"""Cleaning operators: from landed text rows to typed raw-zone tables.

The film cleaning runs, in this order (the order changes results):

1. keep one copy of rows equal in all twelve film columns (NULL equals
   NULL; empty strings count as NULL);
2. drop rows with no title or genre;
3. money columns to doubles, with non-numbers, NULL and NaN as 0.0;
4. ratings to doubles, non-numbers NULL, NaN kept;
5. release year to int (truncated toward zero), dropping rows without one;
6. add ``release_decade``.

Because the dedup runs before the zero fill, rows that differ only as NULL
versus ``'0'`` both survive. Text values are never trimmed or re-cased.

The dedup is one hash aggregate over the film columns; Spark combines
copies map-side before the shuffle, and the title/genre filter only reads
grouping columns, so Catalyst applies it below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.labels import decade_label
from marquee.functions.numbers import money_amount, rating_value, year_value
from marquee.functions.text import blank_to_null, fingerprint
from marquee.sources.tables import FILM_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS, RATINGS_COLUMNS

CLEAN_FILM_COLUMNS = FILM_COLUMNS + ["release_decade"]
CLEAN_FILM_SCHEMA = (
    "title string, genre string, director string, release_year int, release_date string, "
    "production_budget double, us_box_office double, global_box_office double, opening_day_sales double, "
    "first_week_us_sales double, imdb_rating double, rotten_tomatoes_score double, release_decade string"
)
REQUIRED_FILM_FIELDS = ["title", "genre"]


def normalize_name(name: str) -> str:
    """Header normalisation: trim, lower-case, each space to ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename every column by :func:`normalize_name`, then by ``aliases``.

    Raises ``ValueError`` when two columns end up with one name, instead of
    letting a later step pick one of them silently.
    """
    names = [normalize_name(c) for c in df.columns]
    if aliases:
        names = [aliases.get(n, n) for n in names]
    seen, repeated = set(), set()
    for n in names:
        (repeated if n in seen else seen).add(n)
    if repeated:
        raise ValueError(f"column names collide after normalisation: {sorted(repeated)}")
    return df.toDF(*names)


def blanks_to_null(df: DataFrame, columns) -> DataFrame:
    """Empty strings become NULL in the given text columns."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row dedup, NULL equal to NULL (one hash aggregate)."""
    return df.distinct()


def require_fields(df: DataFrame, columns) -> DataFrame:
    """Drop rows where any of the columns is NULL."""
    return df.na.drop(how="any", subset=list(columns))


def if_present(df: DataFrame, column: str, step) -> DataFrame:
    """Apply ``step(df)`` only when ``column`` exists in ``df``."""
    return step(df) if column in df.columns else df


def type_money(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Money columns present to doubles, missing and unreadable as 0.0."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: money_amount(c) for c in present})


def type_ratings(df: DataFrame, columns=RATING_COLUMNS) -> DataFrame:
    """Rating columns present to doubles, unreadable as NULL, NaN kept."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: rating_value(c) for c in present})


def type_year(df: DataFrame, column: str = "release_year", drop_invalid: bool = True) -> DataFrame:
    """The year column to int (truncated); rows without one dropped unless told not to."""
    if column not in df.columns:
        return df
    out = df.withColumn(column, year_value(column))
    return require_fields(out, [column]) if drop_invalid else out


def add_release_decade(df: DataFrame) -> DataFrame:
    """Adds ``release_decade`` when the table has a release year."""
    return if_present(df, "release_year", lambda d: d.withColumn("release_decade", decade_label("release_year")))


def _typed_film_columns(present) -> list:
    """Select list of cleaning steps 3 to 5 for the columns present."""
    out = []
    for c in present:
        if c in MONEY_COLUMNS:
            out.append(money_amount(c).alias(c))
        elif c in RATING_COLUMNS:
            out.append(rating_value(c).alias(c))
        elif c == "release_year":
            out.append(year_value(c).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return out


def typed_film_steps(df: DataFrame) -> DataFrame:
    """Steps 2 to 5 of the film cleaning on rows with blanks already NULL.

    One filter and one projection: title and genre required, money,
    ratings and year typed, rows without a valid year dropped.
    """
    present = df.where(F.col("title").isNotNull() & F.col("genre").isNotNull()).select(*_typed_film_columns(df.columns))
    if "release_year" not in df.columns:
        return present
    return present.where(F.col("release_year").isNotNull())


def _present(c: str):
    """Not NULL and not empty, on the raw column, so the scan can apply it."""
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def has_title_and_genre(df: DataFrame) -> DataFrame:
    """Rows with a title and a genre, tested on the landed text.

    The test only reads a row's own values, so it gives the same result
    before or after the dedup; applied first it reaches the Parquet scan as
    pushed filters and shrinks the dedup shuffle.
    """
    return df.where(_present("title") & _present("genre"))


def clean_films(feed: DataFrame, further=()) -> DataFrame:
    """The typed, deduplicated film table of the raw zone (all six steps).

    ``further`` columns are kept as they are; rows that differ in them are no copies.
    """
    rows = has_title_and_genre(feed).select(*[blank_to_null(c).alias(c) for c in FILM_COLUMNS], *further).distinct()
    typed = typed_film_steps(rows)
    return typed.select(*FILM_COLUMNS, decade_label("release_year").alias("release_decade"), *further)


def typed_film_rows(feed: DataFrame, keep=("reported_at", "landed_at")) -> DataFrame:
    """Cleaning steps 2 to 5 without the dedup, keeping extra columns.

    Used by jobs that need every report of a film with its timestamps
    (latest figures, revenue deltas, late reports).
    """
    keep = [c for c in keep if c not in FILM_COLUMNS]
    rows = has_title_and_genre(feed).select(*[blank_to_null(c).alias(c) for c in FILM_COLUMNS], *keep)
    return typed_film_steps(rows)


def clean_ratings(feed: DataFrame) -> DataFrame:
    """The raw-zone ratings table: dedup, require a title, type rating and year.

    Rows with a year that is not a number keep a NULL year.
    """
    rows = blanks_to_null(feed.select(*RATINGS_COLUMNS), RATINGS_COLUMNS)
    rows = require_fields(dedup_rows(rows), ["title"])
    rows = rows.withColumns({"rating": rating_value("rating"), "year": year_value("year")})
    return rows.select(*RATINGS_COLUMNS)


def typed_rating_rows(feed: DataFrame, keep=("landed_at",)) -> DataFrame:
    """Ratings rows typed as in :func:`clean_ratings`, without the dedup."""
    rows = blanks_to_null(feed.select(*RATINGS_COLUMNS, *keep), RATINGS_COLUMNS)
    rows = require_fields(rows, ["title"])
    return rows.withColumns({"rating": rating_value("rating"), "year": year_value("year")})


def film_cleaning_audit(feed: DataFrame) -> DataFrame:
    """Rows surviving each film cleaning stage, from one aggregation.

    Copies are counted per distinct film row (one shuffle, combined
    map-side); the stage totals are then a single global aggregate.
    """
    rows = blanks_to_null(feed.select(*FILM_COLUMNS), FILM_COLUMNS)
    groups = rows.groupBy(*FILM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    present = F.col("title").isNotNull() & F.col("genre").isNotNull()
    valid_year = present & year_value("release_year").isNotNull()
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("read"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(present).alias("title_genre_present"),
        F.count_if(valid_year).alias("year_valid"),
    )
    stages = ["read", "deduplicated", "title_genre_present", "year_valid"]
    stacked = ", ".join(f"'{s}', {i + 1}, `{s}`" for i, s in enumerate(stages))
    return totals.selectExpr(f"stack({len(stages)}, {stacked}) as (stage, stage_order, rows)").select(
        "stage", F.col("stage_order").cast("int"), F.col("rows").cast("bigint")
    )


def _quarantine(rows: DataFrame, value_columns, reason_of_kept) -> DataFrame:
    """Rows a dedup-then-filter cleaning removes, each with its reason.

    Within each group of rows equal in cleaning (blanks as NULL) one copy is
    kept: the smallest (values, origin). It is found per fingerprint of the
    group from the origin and the places of empty strings alone, in which its
    rows can differ, so the full rows are shuffled once. Every other copy is a
    'duplicate'; the kept copy is quarantined only when ``reason_of_kept``
    gives it a reason.
    """
    origin = ["source_file", "landed_at"]
    cols = [*value_columns, *origin, "reason"]
    empty = F.concat(*[F.when(F.col(c) == "", "1").otherwise("0") for c in value_columns])
    identity = F.struct(empty.alias("empty"), *origin)
    marked = rows.withColumn("__group", fingerprint([blank_to_null(c) for c in value_columns]))
    first = marked.groupBy("__group").agg(F.min(identity).alias("__first"), F.count(F.lit(1)).alias("__n"))
    flagged = marked.withColumn("reason", reason_of_kept).join(first, "__group").where((F.col("__n") > 1) | F.col("reason").isNotNull())
    is_first = identity.eqNullSafe(F.col("__first"))
    others = flagged.where(~is_first).withColumn("reason", F.lit("duplicate"))
    # Copies with one origin are the same row: one of them is kept.
    firsts = flagged.where(is_first).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    repeats = firsts.where("copies > 1").select("*", F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy"))
    repeats = repeats.withColumn("reason", F.lit("duplicate"))
    kept = firsts.where(F.col("reason").isNotNull())
    return others.select(*cols).unionByName(repeats.select(*cols)).unionByName(kept.select(*cols))


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def film_rejection():
    """Why the cleaning removes a film row that is no copy; NULL if it keeps it."""
    return (
        F.when(_blank("title"), F.lit("missing_title"))
        .when(_blank("genre"), F.lit("missing_genre"))
        .when(year_value(blank_to_null("release_year")).isNull(), F.lit("bad_year"))
    )


def quarantine_film_rows(feed: DataFrame) -> DataFrame:
    """Every film row the cleaning removes, as landed, with a reason.

    Reasons: 'duplicate' for each extra copy, else 'missing_title',
    'missing_genre' or 'bad_year' for the copy that the dedup kept.
    Quarantined rows plus clean rows equal the feed's row count.
    """
    rows = feed.select(*FILM_COLUMNS, "source_file", "landed_at")
    return _quarantine(rows, FILM_COLUMNS, film_rejection())


def quarantine_rating_rows(feed: DataFrame) -> DataFrame:
    """Every ratings row the ratings cleaning removes, with a reason."""
    rows = feed.select(*RATINGS_COLUMNS, "source_file", "landed_at")
    reason = F.when(_blank("title"), F.lit("missing_title"))
    return _quarantine(rows, RATINGS_COLUMNS, reason)
