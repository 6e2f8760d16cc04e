"""Data-quality checks: constraint violations, duplicate keys and star-schema integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import discard, scratch_path
from encore.functions import truncate_to_long, user_id
from encore.operators.constraints import violation_counts
from encore.plans import star
from encore.sources.json_records import is_blank

CATALOG_COLUMNS = ("num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                   "artist_name", "song_id", "title", "duration", "year")


def constraint_violations(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows that would break the NOT NULL and width rules of the target tables.

    One aggregate pass per input: the log (fact, time and staging rules), the
    users' chosen rows, and the catalogue (song, artist and staging rules).
    """
    play = F.col("page") == "NextSong"
    uid = user_id("userId")
    registration = truncate_to_long("registration").cast("string")
    log_rules = [
        ("songplays", "user_id", "not_null", play & uid.isNull()),
        ("songplays", "level", "not_null", play & F.col("level").isNull()),
        ("songplays", "start_time", "not_null", play & F.col("ts").isNull()),
        ("time", "start_time", "not_null", F.col("ts").isNull()),
        ("staging_events", "gender", "max_length", F.char_length("gender") > 1),
        ("staging_events", "registration", "max_length", F.char_length(registration) > 15),
    ]
    user_rules = [("users", c, "not_null", F.col(c).isNull()) for c in ("first_name", "last_name", "level")]
    catalog_rules = [
        *[("songs", c, "not_null", F.col(src).isNull()) for c, src in
          (("song_id", "song_id"), ("title", "title"), ("artist_id", "artist_id"), ("duration", "duration"))],
        ("artists", "artist_id", "not_null", F.col("artist_id").isNull()),
        ("artists", "name", "not_null", F.col("artist_name").isNull()),
        *[("staging_songs", c, "max_length", F.char_length(c) > 512) for c in ("artist_location", "artist_name", "title")],
    ]
    parts = [
        _counts(events, log_rules),
        _counts(star.users(events), user_rules),
        _counts(catalog, catalog_rules),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _counts(df: DataFrame, rules) -> DataFrame:
    """``violation_counts`` for rules naming their own table."""
    tagged = [(f"{t}\u0000{c}", r, p) for t, c, r, p in rules]
    out = violation_counts(df, "", tagged)
    parts = F.split(F.col("column_name"), "\u0000")
    return out.select(parts[0].alias("table_name"), parts[1].alias("column_name"), "rule", "violations")


def duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Song ids held by several records, and artist ids whose records describe the artist differently."""
    record = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    songs = catalog.groupBy(F.col("song_id").alias("key_value")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(record).alias("variants")
    ).where(F.col("records") > 1)
    description = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    artists = catalog.groupBy(F.col("artist_id").alias("key_value")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(record).alias("variants"),
        F.countDistinct(description).alias("_descriptions"),
    ).where(F.col("_descriptions") > 1)
    return songs.select(F.lit("song_id").alias("key_name"), "key_value", "records", "variants").unionByName(
        artists.select(F.lit("artist_id").alias("key_name"), "key_value", "records", "variants")
    )


# Each dimension's key, with the name of the check that fact rows find it there.
DIMENSION_KEYS = {"user_id": "fact_user_in_users", "song_id": "fact_song_in_songs", "artist_id": "fact_artist_in_artists",
                  "start_time": "fact_time_in_time"}


def _keys(df: DataFrame, names: Sequence[str], where: str) -> DataFrame:
    """``key_name, value, facts, dims``: one row per row and key, counted in the column ``where``."""
    entries = F.explode(F.array(*[F.struct(F.lit(name).alias("key_name"), F.col(name).cast("string").alias("value")) for name in names]))
    counts = [F.lit(int(column == where)).cast("bigint").alias(column) for column in ("facts", "dims")]
    return df.select(entries.alias("_key")).select("_key.*", *counts)


def key_violations(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``check_name, violations`` for the uniqueness of all keys and for fact keys missing in their dimension.

    ``dimensions`` maps each key to its dimension. The keys of all tables are
    stacked and counted in one grouped pass: each table is read once, only its
    keys are, and equal keys are counted together before they are shuffled.
    Every NULL in a unique key counts as a violation; NULL fact keys do not.
    """
    stacked = _keys(facts, ["songplay_id"], "facts").unionByName(_keys(facts, list(dimensions), "facts").where("value IS NOT NULL"))
    for name, dimension in dimensions.items():
        stacked = stacked.unionByName(_keys(dimension, [name], "dims"))
    counts = stacked.groupBy("key_name", "value").agg(F.sum("facts").alias("facts"), F.sum("dims").alias("dims"))
    unique = F.when(F.col("key_name") == "songplay_id", F.col("facts")).otherwise(F.col("dims"))
    surplus = F.greatest(unique - F.when(F.col("value").isNull(), 0).otherwise(1), F.lit(0))
    missing = F.when((F.col("dims") == 0) & (F.col("key_name") != "songplay_id"), F.col("facts")).otherwise(0)
    totals = counts.groupBy("key_name").agg(F.sum(surplus).alias("surplus"), F.sum(missing).alias("missing"))
    names = F.create_map(*[F.lit(text) for pair in DIMENSION_KEYS.items() for text in pair])
    checks = F.array(F.struct(F.concat("key_name", F.lit("_unique")).alias("check_name"), F.col("surplus").alias("violations")),
                     F.struct(F.try_element_at(names, "key_name").alias("check_name"), F.col("missing").alias("violations")))
    return totals.select(F.inline(checks)).where("check_name IS NOT NULL")


def integrity_checks(events: DataFrame, catalog: DataFrame) -> list[tuple[str, int]]:
    """Key uniqueness, fact keys present in dimensions, and the fact row-count law."""
    folder = scratch_path(events.sparkSession, "integrity")
    facts = star.songplays(events, catalog, folder=folder)
    dims = {"user_id": star.users(events), "song_id": star.songs(catalog), "artist_id": star.artists(catalog),
            "start_time": star.time_dimension(events)}
    records = catalog.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("_matches"))
    # Plays per (song, artist) first: each weighs max(1, matching records).
    p = star.plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_plays"))
    per_pair = p.join(records, (p["song"] == records["title"]) & (p["artist"] == records["artist_name"]), "left")
    weight = F.col("_plays") * F.greatest(F.lit(1), F.coalesce("_matches", F.lit(0)))
    law = per_pair.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("rows")).unionByName(facts.agg(F.count(F.lit(1)).alias("rows")))
    # |fact rows - law| as the spread of the two one-row totals.
    law = law.agg((F.max("rows") - F.min("rows")).alias("violations")).select(F.lit("fact_rows_law").alias("check_name"), "violations")
    try:
        found = {row.check_name: int(row.violations) for row in key_violations(facts, dims).unionByName(law).collect()}
    finally:
        discard(events.sparkSession, folder)
    # Without rows there is no key to count.
    wanted = [*(f"{name}_unique" for name in ("songplay_id", *DIMENSION_KEYS)), *DIMENSION_KEYS.values(), "fact_rows_law"]
    return [(name, found.get(name, 0)) for name in wanted]


class LoadIncomplete(RuntimeError):
    """Stored tables do not hold what their raw lines account for."""


def load_account(lines: DataFrame, parsed: DataFrame, songs: DataFrame) -> DataFrame:
    """What became of every raw log line, per file: ``file_path, lines, blank, rejected, loaded, plays, fact_rows``.

    ``parsed`` are the same lines as the load parses them, ``songs`` the staged
    song records. A play gives a fact row per matching record, or one. Plays are
    counted per file and song before they meet the records.
    """
    raw = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col("line"))).alias("blank"))
    refused, play = F.col("_error").isNotNull(), F.col("_error").isNull() & F.coalesce(F.col("page") == "NextSong", F.lit(False))
    counted = parsed.groupBy("file_path", F.when(play, F.col("song")).alias("song"), F.when(play, F.col("artist")).alias("artist")).agg(
        F.count_if(refused).alias("rejected"), F.count_if(~refused).alias("loaded"), F.count_if(play).alias("plays")
    )
    records = songs.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("_matches"))
    met = counted.join(records, (counted["song"] == records["title"]) & (counted["artist"] == records["artist_name"]), "left")
    rows = met.withColumn("fact_rows", F.col("plays") * F.coalesce("_matches", F.lit(1)))
    names = ("rejected", "loaded", "plays", "fact_rows")
    totals = rows.groupBy(F.col("file_path").alias("_file")).agg(*(F.sum(name).alias(name) for name in names))
    return raw.join(totals, raw["file_path"].eqNullSafe(totals["_file"]), "left").select(
        "file_path", "lines", "blank", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names)
    )


def require_complete(account: DataFrame, staged: int, facts: int) -> None:
    """Raise :class:`LoadIncomplete` unless the account adds up, and to the stored rows of staging and fact table."""
    found = account.agg(
        F.coalesce(F.sum("loaded"), F.lit(0)).alias("loaded"), F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
        F.count_if(F.col("lines") != F.col("blank") + F.col("rejected") + F.col("loaded")).alias("open"),
    ).first()
    if found.open:
        raise LoadIncomplete(f"{found.open} files have lines that were neither loaded nor refused")
    for name, counted, stored in (("staging_events", found.loaded, staged), ("songplays", found.fact_rows, facts)):
        if counted != stored:
            raise LoadIncomplete(f"{name} holds {stored} rows, but the log accounts for {counted}")


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH e AS (SELECT *, page = 'NextSong' AS play,
                  TRY_CAST(regexp_extract(userId, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS BIGINT) AS uid
           FROM listen_events),
u AS ({star.USERS_SQL})
SELECT 'songplays' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE play AND uid IS NULL) AS violations FROM e
UNION ALL SELECT 'songplays', 'level', 'not_null', count(*) FILTER (WHERE play AND level IS NULL) FROM e
UNION ALL SELECT 'songplays', 'start_time', 'not_null', count(*) FILTER (WHERE play AND ts IS NULL) FROM e
UNION ALL SELECT 'time', 'start_time', 'not_null', count(*) FILTER (WHERE ts IS NULL) FROM e
UNION ALL SELECT 'staging_events', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 1) FROM e
UNION ALL SELECT 'staging_events', 'registration', 'max_length',
   count(*) FILTER (WHERE length(CAST(CAST(trunc(registration) AS DECIMAL(38,0)) AS VARCHAR)) > 15) FROM e
UNION ALL SELECT 'users', 'first_name', 'not_null', count(*) FILTER (WHERE first_name IS NULL) FROM u
UNION ALL SELECT 'users', 'last_name', 'not_null', count(*) FILTER (WHERE last_name IS NULL) FROM u
UNION ALL SELECT 'users', 'level', 'not_null', count(*) FILTER (WHERE level IS NULL) FROM u
UNION ALL SELECT 'songs', 'song_id', 'not_null', count(*) FILTER (WHERE song_id IS NULL) FROM song_catalog
UNION ALL SELECT 'songs', 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM song_catalog
UNION ALL SELECT 'songs', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM song_catalog
UNION ALL SELECT 'songs', 'duration', 'not_null', count(*) FILTER (WHERE duration IS NULL) FROM song_catalog
UNION ALL SELECT 'artists', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM song_catalog
UNION ALL SELECT 'artists', 'name', 'not_null', count(*) FILTER (WHERE artist_name IS NULL) FROM song_catalog
UNION ALL SELECT 'staging_songs', 'artist_location', 'max_length', count(*) FILTER (WHERE length(artist_location) > 512) FROM song_catalog
UNION ALL SELECT 'staging_songs', 'artist_name', 'max_length', count(*) FILTER (WHERE length(artist_name) > 512) FROM song_catalog
UNION ALL SELECT 'staging_songs', 'title', 'max_length', count(*) FILTER (WHERE length(title) > 512) FROM song_catalog
"""

DUPLICATE_KEYS_SQL = """
SELECT 'song_id' AS key_name, song_id AS key_value, count(*) AS records,
       count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year)) AS variants
FROM song_catalog GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artist_id', artist_id, count(*),
       count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year))
FROM song_catalog GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
"""

STAR_INTEGRITY_SQL = """
SELECT check_name, 0::BIGINT AS violations FROM (VALUES ('songplay_id_unique'), ('user_id_unique'), ('song_id_unique'),
    ('artist_id_unique'), ('start_time_unique'), ('fact_user_in_users'), ('fact_song_in_songs'),
    ('fact_artist_in_artists'), ('fact_time_in_time'), ('fact_rows_law')) AS t(check_name)
"""
