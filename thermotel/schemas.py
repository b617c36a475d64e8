"""DDL schemas for the input tables. All columns are nullable."""

HOTEL_TEXT_COLUMNS = ("name", "country", "city", "address")
HOTEL_FIELDS = (*HOTEL_TEXT_COLUMNS, "latitude", "longitude")
HOTEL_COLUMNS = ("id", *HOTEL_FIELDS)
DATE_PARTS = ("year", "month", "day")
READING_COLUMNS = ("lat", "lng", "avg_tmpr_f", "avg_tmpr_c", *DATE_PARTS)

_HOTEL_BASE_SCHEMA = (
    "id BIGINT, name STRING, country STRING, city STRING, address STRING"
)
HOTELS_SCHEMA = f"{_HOTEL_BASE_SCHEMA}, latitude FLOAT, longitude FLOAT"
HOTEL_LINES_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"
HOTEL_CHANGES_SCHEMA = (
    f"change_id BIGINT, changed_at TIMESTAMP_NTZ, is_deleted BOOLEAN, {HOTELS_SCHEMA}"
)

DATE_SCHEMA = "year INT, month INT, day INT"
WEATHER_SCHEMA = (
    f"lat DOUBLE, lng DOUBLE, avg_tmpr_f DOUBLE, avg_tmpr_c DOUBLE, {DATE_SCHEMA}"
)
WEATHER_FEED_SCHEMA = f"message_id BIGINT, sent_at TIMESTAMP_NTZ, {WEATHER_SCHEMA}"

COUNTRIES_SCHEMA = "country_code STRING, country_name STRING"
GAZETTEER_SCHEMA = "address_query STRING, lat DOUBLE, lng DOUBLE"
GEOCODER_RESPONSES_SCHEMA = (
    "address_query STRING, status INT, latency_ms INT, "
    "results ARRAY<STRUCT<formatted: STRING, confidence: INT, geometry: STRUCT<lat: DOUBLE, lng: DOUBLE>>>"
)

# Output schemas. Geocoded coordinates are doubles, so the source coordinates are widened to match.
GEOCODED_HOTELS_SCHEMA = f"{_HOTEL_BASE_SCHEMA}, latitude DOUBLE, longitude DOUBLE"
HOTEL_WEATHER = (
    f"{GEOCODED_HOTELS_SCHEMA}, {DATE_SCHEMA}, avgTempF DOUBLE, avgTempC DOUBLE"
)
