"""Table specifications for the staging tables and the star schema.

One spec per table holds its columns and Spark types, the columns that must
not be NULL, declared text widths, its key, and its storage layout
(distribution and sort key). The specs drive the DDL, the type coercion of
loads, the constraint checks and the clustered writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    dist_key: str | None = None
    sort_key: str | None = None
    generated_key: bool = False

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def ddl(self) -> str:
        """Column list as Spark DDL, e.g. ``"a string, b int"``."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns)

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


# The 18 event keys of a log record, in staging column order.
EVENT_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)

STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
        ("itemInSession", "int"), ("lastName", "string"), ("length", "decimal(9,5)"),
        ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
        ("registration", "string"), ("sessionId", "int"), ("song", "string"), ("status", "int"),
        ("ts", "bigint"), ("userAgent", "string"), ("userId", "bigint"),
    ),
    widths={"gender": 1, "registration": 15},
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "decimal(5,2)"),
        ("artist_longitude", "decimal(5,2)"), ("artist_location", "string"),
        ("artist_name", "string"), ("song_id", "string"), ("title", "string"),
        ("duration", "decimal(9,5)"), ("year", "int"),
    ),
    widths={"artist_location": 512, "artist_name": 512, "title": 512},
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        ("songplay_id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "bigint"),
        ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
        ("session_id", "int"), ("location", "string"), ("user_agent", "string"),
    ),
    required=("songplay_id", "start_time", "user_id", "level"),
    key=("songplay_id",),
    dist_key="songplay_id",
    sort_key="start_time",
    generated_key=True,
)

USERS = TableSpec(
    name="users",
    columns=(
        ("user_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("gender", "string"), ("level", "string"),
    ),
    required=("user_id", "first_name", "last_name", "level"),
    widths={"gender": 1},
    key=("user_id",),
    dist_key="user_id",
    sort_key="last_name",
)

SONGS = TableSpec(
    name="songs",
    columns=(
        ("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
        ("duration", "decimal(9,5)"),
    ),
    required=("song_id", "title", "artist_id", "duration"),
    key=("song_id",),
    dist_key="song_id",
    sort_key="title",
)

ARTISTS = TableSpec(
    name="artists",
    columns=(
        ("artist_id", "string"), ("name", "string"), ("location", "string"),
        ("latitude", "decimal(5,2)"), ("longitude", "decimal(5,2)"),
    ),
    required=("artist_id", "name"),
    key=("artist_id",),
    dist_key="artist_id",
    sort_key="name",
)

TIME = TableSpec(
    name="time",
    columns=(
        ("start_time", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("week", "int"),
        ("month", "int"), ("year", "int"), ("weekday", "int"),
    ),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key=("start_time",),
    dist_key="month",
    sort_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Columns of the activity log as a JSON reader types it (the raw event table).
RAW_EVENT_DDL = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId bigint, song string, status bigint, ts bigint, "
    "userAgent string, userId string, file_path string"
)

# Default path mapping of the event log: column i is fed by the key of the same name.
DEFAULT_EVENT_JSON_PATHS = tuple(f"$['{name}']" for name in EVENT_COLUMNS)

# Records refused by a load, with where and why.
LOAD_ERRORS = TableSpec(
    name="load_errors",
    columns=(
        ("source", "string"), ("file_path", "string"), ("line_no", "int"), ("column_name", "string"),
        ("raw_value", "string"), ("reason", "string"),
    ),
)

# Each user's latest described state, with the time it was seen; kept beside the
# user dimension so that new log files update it without re-reading old logs.
USER_STATE = TableSpec(
    name="user_state",
    columns=(("user_id", "bigint"), ("ts", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("gender", "string"), ("level", "string")),
    key=("user_id",),
)

# Plays, listeners and seconds per day; ``refreshed`` marks days redone for files that arrived later.
DAILY_SUMMARY = TableSpec(
    name="daily_summary",
    columns=(("day", "date"), ("plays", "bigint"), ("listeners", "bigint"), ("seconds", "double"), ("refreshed", "boolean")),
    key=("day",),
)
