"""Declared schemas of the raw inputs and of the tables the pipelines build.

Readers always pass these schemas, so no job pays for schema inference and a
file with an unexpected type fails early instead of silently changing a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw inputs -----------------------------------------------------------------

LISTEN_LOG = struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S), ("file_name", S),
)

SONG_FILES = struct(
    ("song_id", S), ("num_songs", L), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S), ("title", S),
    ("duration", D), ("year", L), ("file_name", S),
)

ARRIVALS = struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
)

CITY_TEMPS = struct(
    ("dt", S), ("AverageTemperature", S), ("AverageTemperatureUncertainty", S),
    ("City", S), ("Country", S), ("Latitude", S), ("Longitude", S),
)

LABEL_LINES = struct(("file", S), ("line_no", I), ("line", S))

AIRPORT_CODES = struct(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", D), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S),
)

RAW_TABLES: dict[str, T.StructType] = {
    "listen_log": LISTEN_LOG,
    "song_files": SONG_FILES,
    "arrivals": ARRIVALS,
    "city_temps": CITY_TEMPS,
    "label_lines": LABEL_LINES,
    "airport_codes": AIRPORT_CODES,
}


# Warehouse tables (typed staging plus the star) -------------------------------

DEC = T.DecimalType(18, 0)
NTZ = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: ordered columns, declared key and NOT NULL columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default=())

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


STAGING_EVENTS = TableSpec(
    "staging_events",
    struct(
        ("artist", S), ("auth", S), ("firstname", S), ("gender", S), ("iteminsession", I),
        ("lastname", S), ("length", DEC), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", DEC), ("sessionid", I), ("song", S), ("status", I),
        ("ts", L), ("useragent", S), ("userid", I),
    ),
)

# The event staging table keeps each row's source month (the log folder it was
# read from) as a partition, so a scheduled run can replace its own slice.
STAGING_EVENTS_BY_MONTH = TableSpec(
    "staging_events",
    T.StructType(STAGING_EVENTS.schema.fields + [T.StructField("log_month", S, True)]),
    partition_by=("log_month",),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    struct(
        ("num_songs", I), ("artist_id", S), ("artist_name", S), ("artist_latitude", DEC),
        ("artist_longitude", DEC), ("artist_location", S), ("song_id", S), ("title", S),
        ("duration", DEC), ("year", I),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    struct(
        ("playid", S), ("start_time", NTZ), ("userid", I), ("level", S), ("songid", S),
        ("artistid", S), ("sessionid", I), ("location", S), ("user_agent", S),
    ),
    key=("playid",),
    not_null=("playid", "start_time", "userid"),
)

USERS = TableSpec(
    "users",
    struct(("userid", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key=("userid",),
    not_null=("userid",),
)

SONGS = TableSpec(
    "songs",
    struct(("songid", S), ("title", S), ("artistid", S), ("year", I), ("duration", DEC)),
    key=("songid",),
    not_null=("songid",),
)

ARTISTS = TableSpec(
    "artists",
    struct(("artistid", S), ("name", S), ("location", S), ("latitude", DEC), ("longitude", DEC)),
    not_null=("artistid",),
)

TIME = TableSpec(
    "time",
    struct(("start_time", NTZ), ("hour", I), ("day", I), ("week", I), ("month", I),
           ("year", I), ("weekday", I)),
    key=("start_time",),
    not_null=("start_time",),
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    STAGING_EVENTS_BY_MONTH, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME,
)
STAR_TABLES: tuple[TableSpec, ...] = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)


# Immigration star ---------------------------------------------------------------

ARRIVAL_FACT = struct(
    ("i94port", S), ("Arrival_Date", D), ("Visa", D), ("Mode", D),
    ("AverageTemperature", S), ("Id", L), ("Arrival_Date_dt", S),
)

IMMIGRATION_DIM = struct(
    ("i94port", S), ("i94cit", D), ("i94mode", D), ("i94visa", D), ("i94bir", D),
    ("arrdate", D), ("i94mon", D), ("i94yr", D), ("depdate", D),
)

WEATHER_DIM = struct(
    ("i94port", S), ("AverageTemperature", S), ("City", S), ("Country", S),
    ("Latitude", S), ("Longitude", S),
)

IMMIGRATION_STAR: dict[str, T.StructType] = {
    "fact": ARRIVAL_FACT,
    "immigration": IMMIGRATION_DIM,
    "weather": WEATHER_DIM,
}

CHECK_REPORT = struct(
    ("table_name", S), ("check_name", S), ("column_name", S), ("observed", L),
    ("passed", T.BooleanType()),
)
