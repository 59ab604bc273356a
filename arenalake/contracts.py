"""Table contracts: the typed columns of the five telemetry tables.

Every column is nullable, because the loader lands whatever the game clients
send. ``STAGED_ORDER`` is the column order of a staged table, before
``distinct_count, year, month, day``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BUFFER_META = _schema(
    ("etl_id", S), ("msg_id", S), ("checksum", S), ("headers", S), ("key", S),
    ("offset", L), ("partition", L), ("serialized_key_size", L),
    ("serialized_value_size", L), ("timestamp", TS), ("timestamp_type", L),
    ("topic", S), ("_is_protocol", B),
)
ETL_META = _schema(
    ("etl_id", S), ("service", S), ("mode", S), ("timestamp_start", TS), ("timestamp_end", TS),
)
LOG_META = _schema(
    ("etl_id", S), ("msg_id", S), ("level", S), ("timestamp", TS), ("name", S), ("log_message", S),
)
GAME = _schema(
    ("etl_id", S), ("msg_id", S), ("timestamp", TS), ("game_token", S), ("user_token", S),
    ("action", S), ("enemy_token", S), ("enemy_damage", L), ("enemy_health_prior", L),
    ("enemy_health_post", L),
)
LOBBY = _schema(
    ("etl_id", S), ("msg_id", S), ("timestamp", TS), ("game_token", S), ("user_token", S),
    ("superhero_id", L), ("superhero_attack", L), ("superhero_health", L),
)
CHECKPOINTS = _schema(("topic", S), ("partition", L), ("last_offset", L), ("taken_at", TS))

# Landed tables by name, as they appear in the lake's folder names.
TABLES: dict[str, T.StructType] = {
    "buffer_meta": BUFFER_META,
    "etl_meta": ETL_META,
    "log_meta": LOG_META,
    "lib_server_game": GAME,
    "lib_server_lobby": LOBBY,
}

# Staged column order; the lobby table puts its timestamp after user_token.
STAGED_ORDER: dict[str, list[str]] = {name: s.fieldNames() for name, s in TABLES.items()}
STAGED_ORDER["lib_server_lobby"] = [
    "etl_id", "msg_id", "game_token", "user_token", "timestamp",
    "superhero_id", "superhero_attack", "superhero_health",
]

# Kind of each raw JSON key, used by the raw-zone validators.
RAW_KINDS: dict[str, list[tuple[str, str]]] = {
    name: [
        (f.name, "timestamp" if isinstance(f.dataType, T.TimestampNTZType)
         else "integer" if isinstance(f.dataType, T.LongType)
         else "boolean" if isinstance(f.dataType, T.BooleanType)
         else "string")
        for f in schema.fields
    ]
    for name, schema in TABLES.items()
}
# The lobby's raw files list keys in the staged order.
RAW_KINDS["lib_server_lobby"] = [
    (c, dict(RAW_KINDS["lib_server_lobby"])[c]) for c in STAGED_ORDER["lib_server_lobby"]
]

PATH_COLUMN = "source_file"
PARTITION_COLUMNS = ["year", "month", "day"]


def staged_schema(table: str) -> T.StructType:
    """Schema of a staged table: contract columns, copy count and landing date parts."""
    base = {f.name: f for f in TABLES[table].fields}
    fields = [base[c] for c in STAGED_ORDER[table]]
    fields += [
        T.StructField("distinct_count", L, True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
    ]
    return T.StructType(fields)


def landed_schema(table: str) -> T.StructType:
    """Schema of a landed table as read back with its file path attached."""
    return T.StructType(TABLES[table].fields + [T.StructField(PATH_COLUMN, S, True)])
