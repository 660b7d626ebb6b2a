"""Feed descriptors: the four trip feeds and the zone lookup.

Each feed names its raw columns differently.  A descriptor maps them to the
canonical names used across the library (the high-volume for-hire spelling),
so that rows of different feeds can be unioned, counted and joined alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The whole monthly file name, as it appears at the end of a path or as a folder name.
FILE_NAME_IN_PATH = r"([a-z]+_tripdata_\d{4}-\d{2}(?:\.[A-Za-z0-9]+)*)"


@dataclass(frozen=True)
class Feed:
    """How one feed spells its columns and whether its times are still text."""

    name: str
    table: str
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    text_times: bool
    text_zone_ids: bool
    amounts: bool
    columns: tuple[str, ...] = field(default=())


# The seven for-hire columns in the for-hire feed's own spelling and order.
FHV_COLUMNS = (
    "dispatching_base_num",
    "pickup_datetime",
    "dropOff_datetime",
    "PUlocationID",
    "DOlocationID",
    "SR_Flag",
    "Affiliated_base_number",
)

# The same seven columns in the high-volume feed's spelling.
FHVHV_COLUMNS = (
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "SR_Flag",
    "Affiliated_base_number",
)

GREEN_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
)

YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

FHV = Feed("fhv", "fhv_trips", "pickup_datetime", "dropOff_datetime",
           "PUlocationID", "DOlocationID", text_times=True, text_zone_ids=True,
           amounts=False, columns=FHV_COLUMNS)
FHVHV = Feed("fhvhv", "fhvhv_trips", "pickup_datetime", "dropoff_datetime",
             "PULocationID", "DOLocationID", text_times=False, text_zone_ids=False,
             amounts=False, columns=FHVHV_COLUMNS)
GREEN = Feed("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
             "PULocationID", "DOLocationID", text_times=True, text_zone_ids=False,
             amounts=True, columns=GREEN_COLUMNS)
YELLOW = Feed("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "PULocationID", "DOLocationID", text_times=False, text_zone_ids=False,
              amounts=True, columns=YELLOW_COLUMNS)

FEEDS = {f.name: f for f in (FHV, FHVHV, GREEN, YELLOW)}

# Column types of each feed's raw monthly CSV files: times are text until parsed,
# the for-hire feed is text throughout, other numbers have their stored types.
RAW_TYPES = {
    "fhv": {c: "string" for c in FHV_COLUMNS},
    "fhvhv": {
        "dispatching_base_num": "string", "pickup_datetime": "string", "dropoff_datetime": "string",
        "PULocationID": "bigint", "DOLocationID": "bigint", "SR_Flag": "bigint",
        "Affiliated_base_number": "string",
    },
    "green": {
        "VendorID": "bigint", "lpep_pickup_datetime": "string", "lpep_dropoff_datetime": "string",
        "store_and_fwd_flag": "string", "RatecodeID": "bigint", "PULocationID": "bigint",
        "DOLocationID": "bigint", "passenger_count": "bigint", "trip_distance": "double",
        "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double",
        "tolls_amount": "double", "ehail_fee": "double", "improvement_surcharge": "double",
        "total_amount": "double", "payment_type": "bigint", "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
    "yellow": {
        "VendorID": "bigint", "tpep_pickup_datetime": "string", "tpep_dropoff_datetime": "string",
        "passenger_count": "double", "trip_distance": "double", "RatecodeID": "double",
        "store_and_fwd_flag": "string", "PULocationID": "bigint", "DOLocationID": "bigint",
        "payment_type": "bigint", "fare_amount": "double", "extra": "double", "mta_tax": "double",
        "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double",
        "total_amount": "double", "congestion_surcharge": "double", "airport_fee": "double",
    },
}


def raw_schema_ddl(feed: str) -> str:
    """DDL schema of a feed's raw monthly CSV files, columns in file order."""
    return ", ".join(f"`{c}` {t}" for c, t in RAW_TYPES[feed].items())
