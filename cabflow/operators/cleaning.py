"""Cleaning of raw trip lines: noise removal, validation, zero filters, signing.

A raw line is noise when it repeats the file header (trimmed ``vendor_id`` is
``VendorID``) or has every field null (the blank line after a header). Every
other line is either valid or rejected with the first rule it breaks:

1. ``pickup_ts`` / ``dropoff_ts``: an exact ``yyyy-MM-dd HH:mm:ss`` calendar time;
2. ``passenger_count``: an integer;
3. ``trip_distance`` / ``total_amount``: a plain decimal;
4. ``location``: both zones non-empty.

Fields are trimmed of spaces and tabs before the checks. A cancellation is a
second line with negated money; it is never matched to its trip, so netting
is done by signing each line and summing (see :func:`sign_trips`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.fields import decimal_value, exact_timestamp, integer_value, strip_blanks
from cabflow.schemas import MEASURE, MONEY, TRIP_FIELDS
from cabflow.sources.trips import file_month, within_months

HEADER_VENDOR = "VendorID"

# Reasons a line is rejected, in the order the rules are checked.
REJECT_REASONS = ["pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "total_amount", "location"]

# Raw columns that parsing reads.
PARSED_FIELDS = [
    "source_file",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "start_location",
    "end_location",
]

TYPED_TRIP_COLUMNS = [
    "source_month",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "startlocation",
    "endlocation",
]


# Column holding the id of the task that parsed a line (see parse_trip_fields).
PARSE_TASK = "_parse_task"


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Filter parsed lines on their parsed values, evaluating each parse once.

    The condition also refers to the parse step's task-id column, so the
    optimizer keeps the filter above the parse step instead of copying the
    parsing expressions into it: every field is parsed once per line.
    """
    if PARSE_TASK in df.columns:
        condition = condition & (F.col(PARSE_TASK) >= 0)
    return df.where(condition)


def is_header_line() -> Column:
    """A repeated file header: trimmed ``vendor_id`` equals the header name."""
    return F.coalesce(strip_blanks("vendor_id") == F.lit(HEADER_VENDOR), F.lit(False))


def is_null_line() -> Column:
    """A line whose 17 fields are all null, such as the blank line after a header."""
    return F.coalesce(*[F.col(c) for c in TRIP_FIELDS]).isNull()


def is_empty_line() -> Column:
    """A line whose 17 fields are all null or empty after trimming."""
    blank = [F.coalesce(strip_blanks(c) == F.lit(""), F.lit(True)) for c in TRIP_FIELDS]
    out = blank[0]
    for b in blank[1:]:
        out = out & b
    return out


def drop_noise_lines(raw: DataFrame) -> DataFrame:
    """Remove header lines and all-null lines; every other line stays."""
    return raw.where(~is_header_line() & ~is_null_line())


def classify_trip_lines(raw: DataFrame) -> DataFrame:
    """Parse every non-noise line and name the first rule it breaks.

    Adds ``source_month``, the trimmed text of the checked fields (suffix
    ``_text``), the typed values and ``reason`` (null for a valid line). The
    raw columns are kept, so rejects can be reported exactly as delivered.
    Unused columns are pruned by the optimizer.
    """
    return parse_trip_fields(drop_noise_lines(raw))


def parse_trip_fields(lines: DataFrame) -> DataFrame:
    """Add trimmed text, typed values and ``reason`` without dropping any line."""
    trimmed = {
        "vendor_text": strip_blanks("vendor_id"),
        "pickup_text": strip_blanks("pickup_ts"),
        "dropoff_text": strip_blanks("dropoff_ts"),
        "passenger_text": strip_blanks("passenger_count"),
        "distance_text": strip_blanks("trip_distance"),
        "total_text": strip_blanks("total_amount"),
        "startlocation": strip_blanks("start_location"),
        "endlocation": strip_blanks("end_location"),
    }
    lines = lines.select("*", *[e.alias(n) for n, e in trimmed.items()])
    typed = lines.select(
        "*",
        file_month("source_file").alias("source_month"),
        exact_timestamp("pickup_text").alias("pickup_value"),
        exact_timestamp("dropoff_text").alias("dropoff_value"),
        integer_value("passenger_text").alias("passenger_value"),
        decimal_value("distance_text").alias("distance_value"),
        decimal_value("total_text").alias("total_value"),
    )
    empty_location = (
        F.col("startlocation").isNull()
        | (F.col("startlocation") == "")
        | F.col("endlocation").isNull()
        | (F.col("endlocation") == "")
    )
    reason = (
        F.when(F.col("pickup_value").isNull(), F.lit("pickup_ts"))
        .when(F.col("dropoff_value").isNull(), F.lit("dropoff_ts"))
        .when(F.col("passenger_value").isNull(), F.lit("passenger_count"))
        .when(F.col("distance_value").isNull(), F.lit("trip_distance"))
        .when(F.col("total_value").isNull(), F.lit("total_amount"))
        .when(empty_location, F.lit("location"))
    )
    # The task id is not deterministic, which pins this projection: filters on
    # its columns (keep_where) stay above it and read the parsed values.
    return typed.select("*", reason.alias("reason"), F.spark_partition_id().alias(PARSE_TASK))


def is_valid_line() -> Column:
    """On parsed lines: not noise and no broken rule."""
    return ~is_header_line() & ~is_null_line() & F.col("reason").isNull()


def typed_trips(classified: DataFrame, keep=()) -> DataFrame:
    """Valid lines as typed trips, with the columns ``keep``; no zero filter and no signing."""
    return keep_where(classified, F.col("reason").isNull()).select(
        *keep,
        "source_month",
        F.col("vendor_text").alias("vendor_id"),
        F.col("pickup_value").alias("pickup_ts"),
        F.col("dropoff_value").alias("dropoff_ts"),
        F.col("passenger_value").alias("passenger_count"),
        F.col("distance_value").alias("trip_distance"),
        F.col("total_value").alias("total_amount"),
        "startlocation",
        "endlocation",
    )


def valid_trips(raw: DataFrame, first_month: str = None, last_month: str = None) -> DataFrame:
    """Typed trips of every valid line of ``raw``, repeats kept.

    With ``first_month`` and ``last_month``, only lines of files of that
    month range are read. A valid line has a pickup time, so it is never an
    all-null line; only the header test is applied before parsing, and the
    scan reads just the fields the caller uses.
    """
    if first_month or last_month:
        raw = within_months(raw, first_month or "0000-00", last_month or "9999-99")
    return typed_trips(parse_trip_fields(raw.where(~is_header_line())))


def published(trips: DataFrame) -> DataFrame:
    """Trips with the narrower types of published rows.

    Counts become ``int``, distances and amounts ``decimal(12,2)``, rounded; a
    value too large for its type is null. Sums are made before this step.
    """
    narrow = {"passenger_count": "int", "passengers": "int"} | dict.fromkeys(["trip_distance", "total_amount", "distance", "amount"], MONEY)
    return trips.select(*(F.col(c).try_cast(narrow[c]).alias(c) if c in narrow else F.col(c) for c in trips.columns))


def trip_rejects(raw: DataFrame) -> DataFrame:
    """Every non-noise line that fails validation, with the first broken rule.

    The reported fields are the delivered, untrimmed text.
    """
    return keep_where(classify_trip_lines(raw), F.col("reason").isNotNull()).select(
        "source_file", "reason", "vendor_id", "pickup_ts", "passenger_count", "total_amount"
    )


def drop_zero_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose passengers, distance and total are all nonzero as numbers.

    Every spelling of zero (``.00``, ``0.00``, ``0``, ``.0``, ``-0.00``) is
    zero here, unlike :func:`drop_literal_zero_trips`.
    """
    return trips.where(
        (F.col("passenger_count") != 0) & (F.col("trip_distance") != 0) & (F.col("total_amount") != 0)
    )


def drop_literal_zero_trips(classified: DataFrame) -> DataFrame:
    """Keep valid lines unless a zero is written in one exact spelling.

    A line is dropped only when its trimmed distance text is ``.00``, its
    passenger text is ``0`` or its total text is ``0``. Other spellings of zero
    pass. This text rule matches monthly outputs built by comparing the text;
    the numeric rule of :func:`drop_zero_trips` is the default.
    """
    valid = keep_where(classified, F.col("reason").isNull())
    literal_zero = (
        (F.col("distance_text") == ".00") | (F.col("passenger_text") == "0") | (F.col("total_text") == "0")
    )
    return typed_trips(valid.where(~literal_zero))


def sign_trips(trips: DataFrame, keep=("source_month",)) -> DataFrame:
    """Turn kept trips into signed contributions.

    ``s`` is -1 for a line with a negative total (a cancellation) and 1
    otherwise. ``amount`` keeps the total with its own sign; ``passengers``,
    ``distance`` and ``trips`` are multiplied by ``s``, so a cancellation
    subtracts its trip from every measure.
    """
    s = F.when(F.col("total_amount") < 0, F.lit(-1)).otherwise(F.lit(1))
    extra = [c for c in keep if c in trips.columns]
    return trips.select(
        *extra,
        "pickup_ts",
        "dropoff_ts",
        "startlocation",
        "endlocation",
        F.col("total_amount").alias("amount"),
        (s * F.col("passenger_count")).alias("passengers"),
        (F.col("trip_distance") * s).cast(MEASURE).alias("distance"),
        s.cast("int").alias("trips"),
    )


# What a trip and its cancellation have in common, beside the size of the total.
TRIP_IDENTITY = [
    "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "startlocation", "endlocation",
]


def identified_trips(raw: DataFrame) -> DataFrame:
    """Kept trips and cancellations: what identifies them, their ``total_amount`` and ``line``, a digest of all delivered fields."""
    line = F.unhex(F.md5(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}))).alias("line")
    lines = raw.where(~is_header_line()).select("*", line)
    kept = drop_zero_trips(typed_trips(parse_trip_fields(lines), keep=["line"]))
    return kept.select("line", *TRIP_IDENTITY, "total_amount")


def trip_balances(identified: DataFrame) -> DataFrame:
    """Trips less cancellations per trip identity and total of :func:`identified_trips`, repeated lines counted once.

    ``surplus`` is the number of trips that no cancellation takes out, or below
    zero the number of cancellations that match no trip. Lines are told apart
    by a digest of all their fields, so whole lines are never shuffled, and
    repeats combine before the shuffle.
    """
    sign = F.signum("total_amount").cast("bigint")
    once = identified.distinct()
    return once.groupBy(*TRIP_IDENTITY, F.abs("total_amount").alias("total_amount")).agg(F.sum(sign).alias("surplus"))


def settled_rows(balances: DataFrame, sign: int = 1) -> DataFrame:
    """One row for every trip that no cancellation takes out, or with ``sign`` -1 for every cancellation without a trip."""
    rows = balances.where(F.col("surplus") * sign > 0).select("*", F.explode(F.sequence(F.lit(1), F.abs("surplus"))).alias("copy"))
    return rows.select(
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        F.col("trip_distance").cast("double").alias("trip_distance"),
        "startlocation",
        "endlocation",
        (sign * F.col("total_amount")).cast("double").alias("total_amount"),
    )
