"""Declared schemas of the input tables.

Jobs read with these instead of inferring, so a drifted file fails loudly at
the scan and Spark can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_HOBBIES = ("sports tvsports exercise dining museums art hiking gaming clubbing "
            "reading tv theater movies concerts music shopping yoga").split()

_RATINGS = ["attr", "sinc", "intel", "fun", "amb", "shar"]

DDL = {
    "rentals": (
        "rental_id BIGINT, car_id BIGINT, checkin_type STRING, state STRING, "
        "delay_at_checkout_in_minutes DOUBLE, previous_ended_rental_id BIGINT, "
        "time_delta_with_previous_rental_in_minutes DOUBLE"),
    "car_prices": (
        "listing_id BIGINT, model_key STRING, mileage BIGINT, engine_power BIGINT, "
        "fuel STRING, paint_color STRING, car_type STRING, "
        "private_parking_available BOOLEAN, has_gps BOOLEAN, has_air_conditioning BOOLEAN, "
        "automatic_car BOOLEAN, has_keyless_connect BOOLEAN, has_speed_regulator BOOLEAN, "
        "winter_tires BOOLEAN, rental_price_per_day BIGINT"),
    "price_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, model_key STRING, mileage STRING, "
        "engine_power STRING, fuel STRING, paint_color STRING, car_type STRING, "
        "private_parking_available STRING, has_gps STRING, has_air_conditioning STRING, "
        "automatic_car STRING, has_keyless_connect STRING, has_speed_regulator STRING, "
        "winter_tires STRING"),
    "store_weeks": (
        "store DOUBLE, date STRING, weekly_sales DOUBLE, holiday_flag DOUBLE, "
        "temperature DOUBLE, fuel_price DOUBLE, cpi DOUBLE, unemployment DOUBLE"),
    "speed_dates": (
        "iid BIGINT, id INT, gender INT, wave BIGINT, round INT, position INT, `order` INT, "
        "partner INT, pid BIGINT, match INT, samerace INT, age DOUBLE, age_o DOUBLE, "
        "race INT, race_o INT, field_cd INT, met INT, dec INT, dec_o INT, like DOUBLE, "
        "prob DOUBLE, match_es DOUBLE, income STRING, "
        + ", ".join(f"{r} DOUBLE" for r in _RATINGS) + ", "
        + ", ".join(f"{r}_o DOUBLE" for r in _RATINGS) + ", "
        + ", ".join(f"{r}1_1 DOUBLE" for r in _RATINGS) + ", "
        + ", ".join(f"{h} INT" for h in _HOBBIES)),
    "messages": (
        "msg_id BIGINT, received_at TIMESTAMP_NTZ, v1 STRING, v2 STRING, "
        "unnamed_2 STRING, unnamed_3 STRING, unnamed_4 STRING"),
    "geo_responses": (
        "request_id BIGINT, query STRING, requested_at TIMESTAMP_NTZ, status INT, body STRING"),
    "forecast_responses": (
        "response_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, requested_at TIMESTAMP_NTZ, "
        "status INT, body STRING"),
    "hotel_pages": (
        "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, status INT, search_city STRING, "
        "search_id BIGINT, referer STRING, html STRING"),
    "destinations": "dest_id BIGINT, name STRING",
    "lexicon": "entry_id BIGINT, kind STRING, term STRING, replacement STRING",
    "pickups": (
        "pickup_id BIGINT, pickup_time TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, base STRING"),
}

HOBBY_COLUMNS = list(_HOBBIES)
RATING_COLUMNS = list(_RATINGS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, Spark simple type name) pairs of a declared table, without a session."""
    out = []
    for part in DDL[name].split(", "):
        col, typ = part.rsplit(" ", 1)
        out.append((col.strip("`"), typ.lower()))
    return out
