"""Structured Streaming versions of the feed jobs.

Sources are file streams over a landing folder: new Parquet files of
``film_feed`` or ``landing_files`` rows are picked up as they arrive
(``max_files_per_trigger`` bounds a micro-batch). Every job keeps its
progress, and any state, in a checkpoint folder, so a restart resumes
without losing or repeating rows:

* ``clean_films_stream``: the film cleaning with an unbounded streaming
  dedup (state holds a 32-byte fingerprint of every distinct film row, on
  disk), appended to a Parquet sink whose commit log makes the appends
  exactly-once;
* ``quarantine_stream``: the rows that this cleaning removes, with reasons,
  appended per micro-batch and written idempotently by batch id;
* ``genre_totals_stream`` / ``opening_classes_stream``: stateful
  aggregations after the dedup, with the full (small) result table
  rewritten on every micro-batch;
* ``film_upsert_stream``: each micro-batch merged into the keyed
  current-film table, recorded by batch id so a replayed batch is skipped;
* ``landing_windows_stream``: per-batch partial counts per six-hour landing
  window and file, written idempotently by batch id and summed on read;
* ``daily_revenue_stream``: event-time windows on ``reported_at`` with a
  watermark: a day closes after the lateness allowance and rows arriving
  later are dropped;
* ``land_files_stream``: landed files copied and recorded once each.

``run_available`` drives a stream over everything present now and stops,
which is how a scheduled job (or a test) runs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.functions.labels import opening_class, opening_ratio
from marquee.functions.text import fingerprint
from marquee.operators import cleaning
from marquee.plans.jobs import merge_latest
from marquee.plans.latest import LATEST_COLUMNS, LATEST_SCHEMA, latest_film_figures
from marquee.session import path_exists
from marquee.sources.landing import MANIFEST_SCHEMA, land_copies, zone_paths
from marquee.sources.tables import FILM_COLUMNS

FILM_FEED_SCHEMA = (
    "source_file string, landed_at timestamp_ntz, reported_at timestamp_ntz, title string, genre string, "
    "director string, release_year string, release_date string, production_budget string, "
    "us_box_office string, global_box_office string, opening_day_sales string, first_week_us_sales string, "
    "imdb_rating string, rotten_tomatoes_score string"
)
ORIGIN = ["source_file", "landed_at"]
LANDING_FILES_SCHEMA = (
    "file_id bigint, source string, file_name string, landed_at timestamp_ntz, content string"
)


def file_stream(spark: SparkSession, folder: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, table: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a whole table, be it one Parquet file or a folder of part files.

    A stream's plain path must be a folder; a pattern also takes a file.
    """
    return file_stream(spark, f"{table[:-1]}[{table[-1]}]", schema, max_files_per_trigger)


def run_available(query: StreamingQuery) -> None:
    """Wait for a stream started with an ``availableNow`` trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _start_on_disk(spark: SparkSession, writer, trigger: dict | None):
    """Starts a stream whose state lies on the executors' disks, not in their memory.

    A stream keeps the settings that it was started with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return _start(writer, trigger)
    finally:
        spark.conf.set(STATE_STORE, before)


def deduplicated_film_rows(feed: DataFrame) -> DataFrame:
    """Streaming step 1 of the film cleaning: each distinct row once, ever."""
    rows = cleaning.blanks_to_null(feed.select(*FILM_COLUMNS), FILM_COLUMNS)
    return rows.withColumn("fingerprint", fingerprint(FILM_COLUMNS)).dropDuplicates(["fingerprint"]).drop("fingerprint")


def cleaned_stream(feed: DataFrame) -> DataFrame:
    """The film cleaning on a stream (same rules as the batch job)."""
    kept = cleaning.typed_film_steps(deduplicated_film_rows(feed))
    return cleaning.add_release_decade(kept).select(*cleaning.CLEAN_FILM_COLUMNS)


def clean_films_stream(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned film rows to the raw film table as they land."""
    writer = cleaned_stream(feed).writeStream.format("parquet").option("path", table)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return _start_on_disk(feed.sparkSession, writer, trigger)


def quarantine_stream(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the film rows that cleaning removes, as they land, each with its reason.

    A streaming dedup hands on what it keeps and not what it rejects. So each
    micro-batch brings its rows and, from the dedup, the fingerprints never
    seen before. One row of a new fingerprint is judged on its values; all
    others are duplicates.
    """
    rows = cleaning.blanks_to_null(feed.select(*FILM_COLUMNS, *ORIGIN), FILM_COLUMNS)
    rows = rows.withColumn("fingerprint", fingerprint(FILM_COLUMNS))
    unseen = rows.select("fingerprint").dropDuplicates(["fingerprint"]).withColumn("unseen", F.lit(True))

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies")).persist()
        try:
            _rejected(counted).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        finally:
            counted.unpersist()

    both = rows.unionByName(unseen, allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start_on_disk(feed.sparkSession, writer, trigger)


def _rejected(counted: DataFrame, step: int = 10_000) -> DataFrame:
    """Rejected rows of a micro-batch, from its distinct rows with their copies.

    Rows repeat by way of two short sequences, so that no array grows with
    the number of copies.
    """
    landed = counted.where("unseen is null")
    origin = F.struct(*ORIGIN)
    groups = counted.groupBy("fingerprint").agg(
        F.min(F.when(F.col("unseen").isNull(), origin)).alias("first"), F.bool_or("unseen").alias("is_unseen")
    )
    judged = landed.drop("unseen").join(groups, "fingerprint").withColumn(
        "is_judged", F.coalesce("is_unseen", F.lit(False)) & origin.eqNullSafe(F.col("first"))
    )
    columns = [*FILM_COLUMNS, *ORIGIN, "reason"]
    extra = judged.withColumn("extra", F.col("copies") - F.col("is_judged").cast("int")).where("extra > 0")
    duplicates = (
        extra.withColumn("from", F.explode(F.sequence(F.lit(1).cast("long"), "extra", F.lit(step).cast("long"))))
        .withColumn("copy", F.explode(F.sequence("from", F.least("extra", F.col("from") + (step - 1)))))
        .withColumn("reason", F.lit("duplicate"))
    )
    failed = judged.where("is_judged").withColumn("reason", cleaning.film_rejection()).where("reason is not null")
    return duplicates.select(*columns).unionByName(failed.select(*columns))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The rows quarantined so far."""
    columns = [*FILM_COLUMNS, *ORIGIN, "reason"]
    if not path_exists(spark, table):
        text = ", ".join(f"{c} string" for c in [*FILM_COLUMNS, "source_file"])
        return spark.createDataFrame([], f"{text}, landed_at timestamp_ntz, reason string")
    return spark.read.parquet(table).select(*columns)


def _rewrite_each_batch(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write


def genre_totals_stream(feed: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running film rows, revenue and budget per genre of the cleaned feed."""
    totals = cleaned_stream(feed).groupBy("genre").agg(
        F.count(F.lit(1)).alias("peliculas"),
        F.sum("global_box_office").alias("revenue_total"),
        F.sum("production_budget").alias("budget_total"),
    )
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _start_on_disk(feed.sparkSession, writer.foreachBatch(_rewrite_each_batch(result_path)), trigger)


def opening_classes_stream(feed: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running film rows per genre and opening class of the cleaned feed."""
    films = cleaned_stream(feed).where((F.col("opening_day_sales") > 0) & (F.col("us_box_office") > 0))
    classed = films.withColumn("tipo_arranque", opening_class(opening_ratio("opening_day_sales", "us_box_office")))
    counts = classed.groupBy("genre", "tipo_arranque").agg(F.count(F.lit(1)).alias("peliculas"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _start_on_disk(feed.sparkSession, writer.foreachBatch(_rewrite_each_batch(result_path)), trigger)


def film_upsert_stream(feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch into the keyed current-film table.

    The table is stored as versions ``v=<batch id>``; a batch whose version
    already exists (a replay after a restart) is not merged again, so late
    rows are merged once and never overwrite newer figures.
    """
    spark = feed.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        already, previous = _version_state(spark, table, batch_id)
        if already:
            return
        current = spark.read.parquet(f"{table}/v={previous}") if previous is not None else None
        merged = merge_latest(current, latest_film_figures(batch))
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id}")
        spark.createDataFrame([(batch_id,)], "v long").write.mode("overwrite").parquet(f"{table}/_committed/b={batch_id}")

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)


def _version_state(spark: SparkSession, table: str, batch_id: int | None = None):
    """Whether ``batch_id`` is merged already, and the last version before it.

    Two scalars from one aggregate over the commit markers; the list of
    versions itself never comes to the driver.
    """
    if not path_exists(spark, f"{table}/_committed"):
        return False, None
    v = F.col("v")
    before = v if batch_id is None else F.when(v < batch_id, v)
    merged = F.lit(0) if batch_id is None else F.count_if(v == batch_id)
    count, last = spark.read.parquet(f"{table}/_committed").agg(merged, F.max(before)).first()
    return bool(count), (int(last) if last is not None else None)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The current-film table as of the last merged micro-batch."""
    _, last = _version_state(spark, table)
    if last is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return spark.read.parquet(f"{table}/v={last}").select(*LATEST_COLUMNS)


def landing_windows_stream(
    feed: DataFrame, partials: str, checkpoint: str, hours: int = 6, late_after_days: int = 7, trigger: dict | None = None
) -> StreamingQuery:
    """Per micro-batch, rows and late rows per (landing window, file)."""
    late = F.col("landed_at") > F.col("reported_at") + F.expr(f"INTERVAL {late_after_days} DAYS")

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(F.window("landed_at", f"{hours} hours").start.alias("window_start"), "source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
        )
        part.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger)


def read_landing_windows(spark: SparkSession, partials: str) -> DataFrame:
    """Window totals from the partial counts of all committed batches."""
    parts = spark.read.parquet(partials)
    return parts.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.count_distinct("source_file").alias("files"),
    )


def daily_revenue_stream(
    feed: DataFrame, table: str, checkpoint: str, allowed_lateness: str = "3 days", trigger: dict | None = None
) -> StreamingQuery:
    """Daily reported revenue per genre by ``reported_at``, with a watermark.

    A day is emitted once the watermark (latest ``reported_at`` seen minus
    ``allowed_lateness``) passes its end; rows for a closed day arriving
    later are dropped.
    """
    # Watermarks need an instant: read the zone-less report time as UTC, so
    # days run from midnight to midnight whatever the session time zone.
    as_utc = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', reported_at)"))
    rows = cleaning.typed_film_steps(
        cleaning.blanks_to_null(feed.select(*FILM_COLUMNS, "reported_at"), FILM_COLUMNS)
    ).withColumn("event_time", as_utc)
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / F.lit(86_400_000_000)).cast("int"))
    daily = (
        rows.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "genre")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("global_box_office").alias("revenue_reported"))
        .select(day.alias("report_date"), "genre", "reports", "revenue_reported")
    )
    writer = daily.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def land_files_stream(files: DataFrame, landing_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy each arriving file into the landing zone and record it once.

    Copies are rewritten per file folder and manifest entries per batch id,
    so a replayed batch leaves the same files and entries.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        for source in ("films", "ratings"):
            part = batch.where(F.col("source") == source)
            if part.isEmpty():
                continue
            files_folder, manifest_folder = zone_paths(landing_root, source)
            land_copies(part, source, files_folder, f"{manifest_folder}/batch_id={batch_id}")

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return _start(writer, trigger)


def read_stream_manifests(spark: SparkSession, landing_root: str) -> DataFrame:
    """Manifest entries written by the landing stream, both sources."""
    parts = []
    for source in ("films", "ratings"):
        _, manifest_folder = zone_paths(landing_root, source)
        if path_exists(spark, manifest_folder):
            parts.append(spark.read.schema(MANIFEST_SCHEMA).json(manifest_folder).select(*MANIFEST_SCHEMA.names))
    if not parts:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
