"""DuckDB SQL of the trip-line rules, shared by the SQL statements of the queries.

These common table expressions restate, in SQL over the ``trip_records``
view, the validation, zero filter and signing of
:mod:`cabflow.operators.cleaning`. Query modules compose them into the
reference SQL that the tests compare each Spark query with.
"""

# Trim of spaces and tabs, the field pattern checks and the parsed values.
PARSED_TRIP_LINES = r"""
parsed_lines AS (
  SELECT t.*,
    nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.csv$', 1), '') AS source_month,
    trim(vendor_id, ' ' || chr(9)) AS vendor_text,
    trim(pickup_ts, ' ' || chr(9)) AS pickup_text,
    trim(dropoff_ts, ' ' || chr(9)) AS dropoff_text,
    trim(passenger_count, ' ' || chr(9)) AS passenger_text,
    trim(trip_distance, ' ' || chr(9)) AS distance_text,
    trim(total_amount, ' ' || chr(9)) AS total_text,
    trim(start_location, ' ' || chr(9)) AS startlocation,
    trim(end_location, ' ' || chr(9)) AS endlocation,
    coalesce(trim(vendor_id, ' ' || chr(9)) = 'VendorID', false) AS is_header,
    coalesce(vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code,
             store_fwd_flag, start_location, end_location, payment_type, fare_amount, extra,
             mta_tax, tip_amount, tolls_amount, surcharge, total_amount) IS NULL AS is_null_line
  FROM trip_records t
),
typed_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') END AS pickup_value,
    CASE WHEN regexp_full_match(dropoff_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') END AS dropoff_value,
    CASE WHEN regexp_full_match(passenger_text, '[+-]?[0-9]+')
         THEN try_cast(passenger_text AS BIGINT) END AS passenger_value,
    CASE WHEN regexp_full_match(distance_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(distance_text AS DECIMAL(30,10)) END AS distance_value,
    CASE WHEN regexp_full_match(total_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN try_cast(total_text AS DECIMAL(30,10)) END AS total_value
  FROM parsed_lines
),
classified_lines AS (
  SELECT *,
    CASE WHEN pickup_value IS NULL THEN 'pickup_ts'
         WHEN dropoff_value IS NULL THEN 'dropoff_ts'
         WHEN passenger_value IS NULL THEN 'passenger_count'
         WHEN distance_value IS NULL THEN 'trip_distance'
         WHEN total_value IS NULL THEN 'total_amount'
         WHEN startlocation IS NULL OR startlocation = '' OR endlocation IS NULL OR endlocation = ''
         THEN 'location' END AS reason
  FROM typed_lines
  WHERE NOT is_header AND NOT is_null_line
)"""

# Valid lines as typed trips, every month.
VALID_TRIPS = PARSED_TRIP_LINES + r""",
valid_trips AS (
  SELECT source_file, source_month, vendor_text AS vendor_id, pickup_value AS pickup_ts,
         dropoff_value AS dropoff_ts, passenger_value AS passenger_count,
         distance_value AS trip_distance, total_value AS total_amount,
         startlocation, endlocation, distance_text, passenger_text, total_text
  FROM classified_lines WHERE reason IS NULL
)"""

# Kept (numerically nonzero) trips as signed contributions, every month.
SIGNED_TRIPS = VALID_TRIPS + r""",
signed_trips AS (
  SELECT source_month, pickup_ts, dropoff_ts, startlocation, endlocation,
         total_amount AS amount,
         CAST((CASE WHEN total_amount < 0 THEN -1 ELSE 1 END) * passenger_count AS BIGINT) AS passengers,
         CAST((CASE WHEN total_amount < 0 THEN -1 ELSE 1 END) * trip_distance AS DECIMAL(30,10)) AS distance,
         CASE WHEN total_amount < 0 THEN -1 ELSE 1 END AS trips
  FROM valid_trips
  WHERE passenger_count <> 0 AND trip_distance <> 0 AND total_amount <> 0
),
range_trips AS (
  SELECT * FROM signed_trips WHERE source_month BETWEEN '2016-07' AND '2017-12'
)"""

# The four published measures of a group of signed trips.
NET_MEASURES = """CAST(sum(amount) AS DOUBLE) AS amount,
  CAST(sum(passengers) AS BIGINT) AS passenger,
  CAST(sum(distance) AS DOUBLE) AS distance,
  CAST(sum(trips) AS BIGINT) AS tripcount"""
