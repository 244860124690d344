"""The hourly demand rollup, maintained by Structured Streaming.

New trip files are picked up as they land in a folder. Each line is cleaned
and signed exactly as in batch; a stateful aggregation keeps exact running
sums per drop-off date and hour. There is no watermark: a line that arrives
late still updates the hour it belongs to, and the state holds one row per
hour of the data, which grows with the time span, not with the lines.

Every micro-batch emits the hours it changed (update mode). ``foreachBatch``
writes them under ``batch_id=<n>`` with overwrite, so a batch that is run
again after a failure replaces its own output instead of adding to it. The
source offsets and the aggregation state live in the checkpoint folder, so
a stopped query resumes where it left off without losing or double counting
lines. Readers take, per hour, the row of the latest batch; an occasional
compaction (:func:`compact_hourly_table`) writes a snapshot that later reads
start from, so reads stay bounded on a stream that runs for months.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.timekeys import date_id, iso_date
from cabflow.operators import cleaning, rollups
from cabflow.plans import trip_sql
from cabflow.schemas import RAW_TRIP_SCHEMA
from cabflow.session import run_folder
from cabflow.sources.tables import table_path


def stream_trip_lines(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = None) -> DataFrame:
    """Trip-line files (``source_file`` plus 17 text fields) as they land in ``source_dir``.

    Files are found at any depth, so a delivery may be one file or a folder of
    part files; ``file_glob`` filters file names.
    """
    reader = (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def hourly_running_sums(lines: DataFrame) -> DataFrame:
    """Running exact sums per drop-off date and hour of a stream of trip lines."""
    kept = cleaning.drop_zero_trips(cleaning.valid_trips(lines))
    return rollups.hourly_sums(cleaning.sign_trips(kept))


def batch_writer(table: str):
    """Write every micro-batch to a folder of its own, so that a repeated batch replaces its rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def start_hourly_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start maintaining the hourly table ``table`` from the stream ``lines``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it runs on a processing-time trigger of ``interval``.
    """
    writer = (
        hourly_running_sums(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _latest_rows(updates: DataFrame) -> DataFrame:
    """Per hour, the sums of the row with the greatest ``batch_id``."""
    latest = F.max_by(F.struct("amount", "passenger", "distance", "tripcount"), "batch_id").alias("t")
    return updates.groupBy("day", "hour_of_day").agg(latest, F.max("batch_id").alias("batch_id")).select(
        "day", "hour_of_day", "t.*", "batch_id"
    )


def _latest_snapshot(spark: SparkSession, snapshots: str):
    """The ``through`` value of the newest snapshot, or None when there is none."""
    try:
        row = spark.read.parquet(snapshots).agg(F.max("through").alias("through")).first()
    except AnalysisException:
        return None
    return None if row is None else row["through"]


def current_hourly_sums(spark: SparkSession, table: str, snapshots: str = None) -> DataFrame:
    """Exact running sums per hour: the newest snapshot plus the batches after it.

    Batch folders up to the snapshot are pruned from the read by their
    ``batch_id`` partition value, so the cost of a read does not grow with
    the number of batches already compacted.
    """
    updates = spark.read.parquet(table)
    through = _latest_snapshot(spark, snapshots) if snapshots else None
    if through is not None:
        snapshot = spark.read.parquet(snapshots).where(F.col("through") == through).drop("through")
        updates = snapshot.unionByName(updates.where(F.col("batch_id") > through))
    return _latest_rows(updates)


def compact_hourly_table(spark: SparkSession, table: str, snapshots: str) -> int:
    """Write the current totals as the snapshot ``through=<last batch>``; return that batch.

    Meant to run now and then beside a long-running stream. The snapshot
    covers every batch folder complete at the time; later batches are read on
    top of it. Rerunning it for the same batch rewrites the same snapshot.
    """
    through = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    current = current_hourly_sums(spark, table, snapshots).where(F.col("batch_id") <= through)
    current.write.mode("overwrite").parquet(f"{snapshots}/through={through}")
    return through


def read_hourly_stream_table(spark: SparkSession, table: str, snapshots: str = None) -> DataFrame:
    """The current hourly rollup: per hour, the totals of the latest batch that changed it."""
    current = current_hourly_sums(spark, table, snapshots)
    label = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    return rollups.as_doubles(current).select(
        F.concat(iso_date("day"), F.lit(" "), label).alias("realdate"),
        date_id("day").alias("date"),
        *rollups.SUM_COLUMNS,
        label.alias("hour"),
    )


def hourly_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip-line table of ``folder`` into a fresh hourly table and read it."""
    out = run_folder(spark, "hourly-stream")
    lines = stream_trip_lines(spark, table_path(folder, "trip_records"))
    query = start_hourly_stream(lines, f"{out}/hourly", f"{out}/checkpoint")
    query.awaitTermination()
    return read_hourly_stream_table(spark, f"{out}/hourly")


# The hourly rollup over every file of the trip-line table, in DuckDB SQL.
HOURLY_STREAM_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT strftime(date_trunc('hour', dropoff_ts), '%Y-%m-%d %H') AS realdate,
       strftime(date_trunc('hour', dropoff_ts), '%d%m%Y') AS date, {trip_sql.NET_MEASURES},
       strftime(date_trunc('hour', dropoff_ts), '%H') AS hour
FROM signed_trips GROUP BY date_trunc('hour', dropoff_ts)"""
