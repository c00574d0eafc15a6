"""Declared schemas of the input tables. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "BINARY": T.BinaryType(),
    "ARRAY<FLOAT>": T.ArrayType(T.FloatType()),
}


def _schema(spec: str) -> T.StructType:
    """Nullable fields from ``"name TYPE, name TYPE, ..."`` with the type names above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SHOP_SALES = _schema("id BIGINT, time STRING, product INT, sold INT")
PRODUCTS = _schema("id STRING, item STRING, value STRING")
SURVEY_RESPONSES = _schema("response_id BIGINT, age INT, gender STRING, score INT")
DESSERT_MENU = _schema("menuId STRING, name STRING, price INT, kcal INT")
DESSERT_ORDERS = _schema("orderId STRING, menuId STRING, num INT")
WEATHER_DAILY = _schema(
    "date STRING, day_of_week STRING, avg_temp DOUBLE, max_temp DOUBLE, min_temp DOUBLE, "
    "rainfall DOUBLE, daylight_hours DOUBLE, max_depth_snowfall DOUBLE, total_snowfall DOUBLE, "
    "solar_radiation DOUBLE, mean_wind_speed DOUBLE, max_wind_speed DOUBLE, "
    "max_instantaneous_wind_speed DOUBLE, avg_humidity DOUBLE, avg_cloud_cover DOUBLE")
SHOP_DAILY_SALES = _schema("shop_id BIGINT, date STRING, sale DOUBLE")
CORPUS_LINES = _schema(
    "line_id BIGINT, file_name STRING, line_no INT, arrived_at TIMESTAMP_NTZ, value STRING")
RECORD_LINES = _schema("line_id BIGINT, file_name STRING, line_no INT, value STRING")
RAIL_STATIONS = _schema(
    "station_cd BIGINT, station_g_cd BIGINT, station_name STRING, station_name_k STRING, "
    "station_name_r STRING, line_cd BIGINT, pref_cd INT, add STRING, lon DOUBLE, lat DOUBLE, "
    "open_ymd STRING, close_ymd STRING, e_status INT, e_sort BIGINT")
RAIL_LINKS = _schema("line_cd BIGINT, station_cd1 BIGINT, station_cd2 BIGINT")
BROKER_MESSAGES = _schema(
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, key BINARY, "
    "value BINARY")
GRAPH_PEOPLE = _schema("id BIGINT, name STRING, pos STRING")
GRAPH_RELATIONS = _schema("src BIGINT, dst BIGINT, relation STRING")
EVENTS = _schema(
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING")
EMBEDDINGS = _schema("vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")

TABLES: dict[str, T.StructType] = {
    "shop_sales": SHOP_SALES,
    "products": PRODUCTS,
    "survey_responses": SURVEY_RESPONSES,
    "dessert_menu": DESSERT_MENU,
    "dessert_orders": DESSERT_ORDERS,
    "weather_daily": WEATHER_DAILY,
    "shop_daily_sales": SHOP_DAILY_SALES,
    "corpus_lines": CORPUS_LINES,
    "record_lines": RECORD_LINES,
    "rail_stations": RAIL_STATIONS,
    "rail_links": RAIL_LINKS,
    "broker_messages": BROKER_MESSAGES,
    "embeddings": EMBEDDINGS,
    "events": EVENTS,
    "graph_people": GRAPH_PEOPLE,
    "graph_relations": GRAPH_RELATIONS,
}
