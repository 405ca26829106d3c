"""Column names and constants for the trip data and the fare study."""

# Spark resolves column names case-insensitively, so files with ``PULocationID`` work unchanged.
TRIP_ID = "trip_id"
SOURCE_FILE = "source_file"
PICKUP_TIME = "pickup_ts"
DROPOFF_TIME = "dropoff_ts"
DISTANCE = "trip_distance"
PASSENGERS = "passenger_count"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
ZONE_ID = "locationid"
FARE_CLASS = "fare_class"

# Model input columns, in feature vector order.
FEATURES = (DISTANCE, PASSENGERS, PICKUP_ZONE, DROPOFF_ZONE, PAYMENT)
MODEL_COLUMNS = (*FEATURES, FARE)

# Columns that must be greater than zero for a trip to be valid.
POSITIVE_COLUMNS = (FARE, DISTANCE, PASSENGERS)

# Inclusive lower bounds of the middle and high fare bands.
FARE_CLASS_THRESHOLDS = (15, 40)
FARE_CLASSES = tuple(range(len(FARE_CLASS_THRESHOLDS) + 1))

# Glob pattern for the monthly files in a landing folder.
MONTHLY_PATTERN = "yellow*.parquet"

SEED = 42
TEST_FRACTION = 0.2

# The value of the ``library`` column in timing and model reports.
LIBRARY = "PySpark"
