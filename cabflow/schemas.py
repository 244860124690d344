"""Column layouts shared by the readers, operators and writers."""

from pyspark.sql import types as T

# Names of the 17 fields of a raw trip line, in file order.
TRIP_FIELDS = [
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "rate_code",
    "store_fwd_flag",
    "start_location",
    "end_location",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "surcharge",
    "total_amount",
]

# A raw trip line: the file it came from, then every field as delivered text.
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in TRIP_FIELDS]
)

# Text of a CSV line, read positionally before the source file is attached.
TRIP_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRIP_FIELDS]
)

# Distances and amounts as they are read and summed: no delivered digit is lost.
MEASURE = T.DecimalType(30, 10)
# The same values in published trip rows.
MONEY = T.DecimalType(12, 2)

# Measures of every demand rollup, in output order.
MEASURES = ["amount", "passenger", "distance", "tripcount"]
DAILY_COLUMNS = ["realdate", "date"] + MEASURES
ROUTE_COLUMNS = DAILY_COLUMNS + ["startlocation", "endlocation"]
HOURLY_COLUMNS = DAILY_COLUMNS + ["hour"]

# The daily model input: demand, calendar, weather and the day number.
FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("distance_travelled", T.DoubleType()),
        T.StructField("no_of_trips", T.DoubleType()),
        T.StructField("date_id2", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("mon_year", T.StringType()),
        T.StructField("year_mon_num", T.StringType()),
        T.StructField("qtr_num", T.IntegerType()),
        T.StructField("qtr_year", T.StringType()),
        T.StructField("mon_num", T.IntegerType()),
        T.StructField("mon_long_name", T.StringType()),
        T.StructField("mon_short_name", T.StringType()),
        T.StructField("wk_num", T.DoubleType()),
        T.StructField("day_of_year", T.DoubleType()),
        T.StructField("day_of_mon", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_long_name", T.StringType()),
        T.StructField("day_short_name", T.StringType()),
        T.StructField("temprature", T.DoubleType()),
        T.StructField("day", T.StringType()),
        T.StructField("rain", T.IntegerType()),
        T.StructField("snw", T.IntegerType()),
        T.StructField("ID", T.IntegerType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_TABLE_SCHEMA.fields]

# The seven model features, in the order the models pack them.
MODEL_FEATURES = [
    "rain",
    "snw",
    "temprature",
    "day_of_week",
    "mon_num",
    "day_of_mon",
    "day_of_year",
]
MODEL_LABEL = "no_of_trips"
