"""Reports over the activity log, the catalogue and the song-play fact rows.

Every report is a DataFrame plan. Counting reports aggregate with partial
(map-side) aggregation, so a hot user, song or day never lands whole in one
task; distinct counts use Spark's two-level distinct aggregation. Reports
"over the fact table" use the fact rows without their surrogate key, which
they do not need.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables ``listen_events`` and ``song_catalog``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_timestamp, loose_text, platform_of, user_id, utc_date, week_start
from encore.functions import weekday_sunday0
from encore.operators.keys import ntz_micros
from encore.operators.relational import first_per_key
from encore.operators.sequences import segments, with_previous
from encore.plans.star import START_TIME_SQL, USER_ID_SQL, plays
from encore.plans.warehouse import dealt_out

SESSION_GAP_MS = 1_800_000


def _pair_counts(events: DataFrame, *extra: F.Column) -> DataFrame:
    """Plays counted per (extra keys, song, artist): one map-side partial aggregate.

    Joining these counts to the catalogue gives the same totals as joining
    every play, with one row per distinct pair instead of one per play.
    """
    return plays(events).groupBy(*extra, "song", "artist").agg(F.count(F.lit(1)).alias("_n"))


def catalog_plays(events: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Fact rows per catalogue ``key`` (song_id or artist_id): matching plays summed per record."""
    pairs = _pair_counts(events)
    records = catalog.select("title", "artist_name", key).where(F.col(key).isNotNull())
    joined = pairs.join(records, (pairs["song"] == records["title"]) & (pairs["artist"] == records["artist_name"]))
    return joined.groupBy(key).agg(F.sum("_n").alias("plays"))


def _top(counted: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most plays: rank by plays descending, key ascending."""
    top = counted.orderBy(F.desc("plays"), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), key, "plays")


def top_songs(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    return _top(catalog_plays(events, catalog, "song_id"), "song_id", n)


def top_artists(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    return _top(catalog_plays(events, catalog, "artist_id"), "artist_id", n)


def fact_counts(events: DataFrame, catalog: DataFrame, group: F.Column, name: str) -> DataFrame:
    """Fact rows per (group, user) without building the fact rows.

    A play yields max(1, m) fact rows, m being the catalogue records of its
    (song, artist), and m of them carry a song id. The plays, cut to four
    columns, are joined to the per-pair record counts and weighted: ``_rows``
    and ``_matched`` per (group, user).
    """
    played = plays(events).select(group.alias(name), user_id("userId").alias("user_id"), "song", "artist")
    matches = catalog.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("_m"))
    joined = played.join(matches, (played["song"] == matches["title"]) & (played["artist"] == matches["artist_name"]), "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    return joined.groupBy(name, "user_id").agg(
        F.sum(F.greatest(m, F.lit(1))).alias("_rows"), F.sum(m).alias("_matched")
    )


def _plays_and_listeners(events: DataFrame, catalog: DataFrame, group: F.Column, name: str) -> DataFrame:
    counted = fact_counts(events, catalog, group, name)
    return counted.groupBy(name).agg(F.sum("_rows").alias("plays"), F.count("user_id").alias("listeners"))


def _start_time() -> F.Column:
    return epoch_ms_to_timestamp("ts")


def plays_by_hour(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return _plays_and_listeners(events, catalog, F.hour(_start_time()), "hour")


def plays_by_weekday(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return _plays_and_listeners(events, catalog, weekday_sunday0(_start_time()), "weekday")


def plays_by_location(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return _plays_and_listeners(events, catalog, F.col("location"), "location")


def plays_by_platform(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return _plays_and_listeners(events, catalog, platform_of("userAgent"), "platform")


def plays_by_level(events: DataFrame, catalog: DataFrame) -> DataFrame:
    counted = fact_counts(events, catalog, F.col("level"), "level")
    return counted.groupBy("level").agg(
        F.sum("_rows").alias("plays"), F.count("user_id").alias("listeners"), F.sum("_matched").alias("matched_plays"),
    )


def _song_counts(events: DataFrame, catalog: DataFrame, *extra: F.Column) -> DataFrame:
    """Fact rows with a song id, counted per (extra keys, song_id) from per-pair play counts."""
    pairs = _pair_counts(events, *extra)
    records = catalog.select("title", "artist_name", "song_id").where(F.col("song_id").isNotNull())
    return pairs.join(records, (pairs["song"] == records["title"]) & (pairs["artist"] == records["artist_name"]))


def top_songs_per_day(events: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    daily = _song_counts(events, catalog, F.to_date(_start_time()).alias("day")).groupBy("day", "song_id").agg(
        F.sum("_n").alias("plays")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("plays"), F.asc("song_id")))
    return daily.select("day", rank.cast("int").alias("rank"), "song_id", "plays").where(F.col("rank") <= n)


def approx_listeners_per_song(events: DataFrame, catalog: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct listeners per song, with a relative error of about 0.8 %.

    Each (song, artist) gets one sketch of fixed size, built before the
    shuffle; sketches of the pairs that name the same song id are merged.
    """
    sketches = plays(events).groupBy("song", "artist").agg(
        F.hll_sketch_agg(user_id("userId"), F.lit(log2_buckets)).alias("_users")
    )
    records = catalog.select("title", "artist_name", "song_id").where(F.col("song_id").isNotNull()).distinct()
    rows = sketches.join(records, (sketches["song"] == records["title"]) & (sketches["artist"] == records["artist_name"]))
    return rows.groupBy("song_id").agg(F.hll_sketch_estimate(F.hll_union_agg("_users")).cast("double").alias("listeners"))


def _logged_in(events: DataFrame) -> DataFrame:
    return events.withColumn("user_id", user_id("userId")).where(F.col("user_id").isNotNull())


def daily_active_users(events: DataFrame) -> DataFrame:
    return _logged_in(events).groupBy(utc_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    return _logged_in(events).groupBy(week_start("ts").alias("week_start")).agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    first_seen = _logged_in(events).groupBy("user_id").agg(F.min("ts").alias("ts"))
    return first_seen.groupBy(utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    active = _logged_in(events).select("user_id", week_start("ts").alias("week")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return active.join(cohort, "user_id").groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("users")
    )


def listening_time_per_user_day(events: DataFrame) -> DataFrame:
    return _logged_in(plays(events)).groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds")
    )


def free_to_paid_conversion(events: DataFrame) -> DataFrame:
    """Users whose first row is on the free tier, and those of them who submitted an upgrade."""
    per_user = _logged_in(events).groupBy("user_id").agg(
        # Least ts first; among tied rows False (free) sorts before True.
        F.min(F.struct("ts", (F.col("level") != "free").alias("not_free"))).alias("first"),
        F.max(F.col("page") == "Submit Upgrade").alias("upgraded"),
    )
    free = per_user.where(~F.col("first.not_free"))
    return free.agg(
        F.count(F.lit(1)).alias("free_users"), F.count_if("upgraded").alias("upgraded_users")
    ).select(
        "free_users", "upgraded_users",
        F.when(F.col("free_users") > 0, F.col("upgraded_users") / F.col("free_users")).alias("conversion_rate"),
    )


def churned_users(events: DataFrame) -> DataFrame:
    confirmation = F.col("page") == "Cancellation Confirmation"
    per_user = _logged_in(events).groupBy("user_id").agg(
        # Earliest confirmation; among tied rows 'paid' (False) sorts first.
        F.min(F.when(confirmation, F.struct("ts", (F.col("level") != "paid").alias("not_paid"), "level"))).alias("c"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )
    churned = per_user.where(F.col("c").isNotNull())
    return churned.select(
        "user_id", epoch_ms_to_timestamp("c.ts").alias("churn_time"), F.col("c.level").alias("level"), "plays"
    )


def page_funnel(events: DataFrame, steps=("Home", "NextSong", "Upgrade", "Submit Upgrade")) -> DataFrame:
    """Users reaching each step; step k counts from the first step-k page after reaching step k-1.

    Each step is one aggregate (least qualifying ts per user) over that page's
    rows joined to the previous step's one-row-per-user table.
    """
    logged = _logged_in(events).select("user_id", "page", "ts")
    reached = logged.where(F.col("page") == steps[0]).groupBy("user_id").agg(F.min("ts").alias("at"))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step"), "users")]
    for i, page in enumerate(steps[1:], start=2):
        rows = logged.where(F.col("page") == page)
        later = rows.join(reached.withColumnRenamed("at", "_prev"), "user_id").where(F.col("ts") > F.col("_prev"))
        reached = later.groupBy("user_id").agg(F.min("ts").alias("at"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(i).alias("step"), "users"))
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    names = F.create_map(*[x for i, p in enumerate(steps, start=1) for x in (F.lit(i), F.lit(p))])
    return total.select(F.col("step").cast("int"), names[F.col("step")].alias("page"), F.col("users"))


def user_level_history(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Validity intervals of each user's tier: one row per uninterrupted run at one level."""
    rows = _logged_in(events).select("user_id", "ts", "level").distinct()
    with_prev = with_previous(rows, ["user_id"], "ts", ["ts", "level"], ["level"], chunk_ms)
    starts = with_prev.where(
        F.col("_prev_level").isNull() | ~F.col("_prev_level").eqNullSafe(F.col("level"))
    )
    nxt = Window.partitionBy("user_id").orderBy("ts", "level")
    return starts.drop("_chunk").select(
        "user_id", "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(nxt)).alias("valid_to"),
    )


def sessionize_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = 3_600_000) -> DataFrame:
    """Sessions rebuilt from event times: a new one after more than ``gap_ms`` of silence."""
    rows = _logged_in(events).select("user_id", "ts", "page")
    with_prev = with_previous(rows, ["user_id"], "ts", ["ts"], ["ts"], chunk_ms)
    starts = F.col("_prev_ts").isNull() | (F.col("ts") - F.col("_prev_ts") > gap_ms)
    segs = segments(
        with_prev, ["user_id"], "ts", starts,
        [F.count(F.lit(1)), F.count_if(F.col("page") == "NextSong")], chunk_ms,
    )
    return segs.select(
        "user_id",
        epoch_ms_to_timestamp("segment_start").alias("session_start"),
        epoch_ms_to_timestamp("segment_end").alias("session_end"),
        F.col("_m0").cast("bigint").alias("events"),
        F.col("_m1").cast("bigint").alias("plays"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    play = F.col("page") == "NextSong"
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(user_id("userId")).alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
    )


def favorite_artist_per_user(events: DataFrame) -> DataFrame:
    counted = _logged_in(plays(events)).where(F.col("artist").isNotNull()).groupBy("user_id", "artist").agg(
        F.count(F.lit(1)).alias("plays")
    )
    return first_per_key(counted, ["user_id"], [("plays", "desc"), ("artist", "asc")])


def late_arrival_report(events: DataFrame) -> DataFrame:
    arrival = F.to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    rows = events.select(arrival.alias("arrival_day"), utc_date("ts").alias("event_day"))
    late = rows.where(F.col("arrival_day") > F.col("event_day"))
    return late.groupBy("arrival_day", "event_day").agg(F.count(F.lit(1)).alias("rows")).select(
        "arrival_day", "event_day", F.datediff("arrival_day", "event_day").cast("int").alias("delay_days"), "rows"
    )


def approx_play_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per tier, approximate 50th, 90th and 99th percentiles of played length (one sketch per tier)."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays(events).where(F.col("length").isNotNull()).groupBy("level").agg(q.alias("q")).select(
        "level", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_songs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays of a known song.

    Counts are exact per pair (partial aggregation keeps the shuffle to one row
    per pair and task); the total is a scalar subquery.
    """
    known = plays(events).where(F.col("song").isNotNull()).select("song", "artist")
    total = known.select(F.count(F.lit(1))).scalar()
    counted = known.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counted.where(F.col("plays") >= total * F.lit(share)).select(
        "song", "artist", F.col("plays").cast("double").alias("plays")
    )


def sample_plays_by_day(events: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each play kept with probability ``fraction``, decided by a seeded hash of the row.

    The decision depends on the seed, the row and the row's place in its file,
    not on partitioning or task order. A rerun with the same seed keeps the
    same rows, and copies of a row are kept independently. ``events`` must be
    read from Parquet files.
    """
    places = events.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("_place"))
    p = plays(places)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in p.columns])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2**63))
    return p.where(u < fraction).drop("_place").withColumn("day", utc_date("ts"))


def catalog_year_distribution(catalog: DataFrame) -> DataFrame:
    year = F.col("year")
    decade = F.when(year.isNull() | (year == 0), F.lit(None)).otherwise(year - year % 10).cast("int")
    return catalog.groupBy(decade.alias("decade")).agg(
        F.countDistinct("song_id").alias("songs"), F.count(F.lit(1)).alias("records")
    )


def _catalogue_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("title", "artist_name").distinct()


def songs_never_played(events: DataFrame, catalog: DataFrame) -> DataFrame:
    played = plays(events).select("song", "artist").distinct()
    matched = catalog.join(played, (catalog["title"] == played["song"]) & (catalog["artist_name"] == played["artist"]), "left_semi")
    return catalog.select("song_id").distinct().join(matched.select("song_id").distinct(), "song_id", "left_anti")


def unmatched_plays_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = _catalogue_keys(catalog)
    p = _pair_counts(events, user_id("userId").alias("user_id"))
    unmatched = p.join(keys, (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]), "left_anti")
    return unmatched.groupBy("song", "artist").agg(
        F.sum("_n").alias("plays"), F.count("user_id").alias("listeners")
    )


def _with_match_flag(p: DataFrame, keys: DataFrame, left: list, right: list, flag: str) -> DataFrame:
    k = keys.select(*[c.alias(f"_k{i}") for i, c in enumerate(right)]).distinct().withColumn(flag, F.lit(True))
    cond = None
    for i, c in enumerate(left):
        term = c == F.col(f"_k{i}")
        cond = term if cond is None else cond & term
    joined = p.join(k, cond, "left")
    return joined.select(*p.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def match_rate_by_day(events: DataFrame, catalog: DataFrame) -> DataFrame:
    p = _pair_counts(events, utc_date("ts").alias("day"))
    flagged = _with_match_flag(p, catalog, [F.col("song"), F.col("artist")], [F.col("title"), F.col("artist_name")], "matched")
    return flagged.groupBy("day").agg(
        F.sum("_n").alias("plays"), F.sum(F.when(F.col("matched"), F.col("_n")).otherwise(0)).alias("matched")
    ).withColumn("match_rate", F.col("matched") / F.col("plays"))


def normalized_song_match(events: DataFrame, catalog: DataFrame) -> DataFrame:
    p = _pair_counts(events)
    exact = _with_match_flag(p, catalog, [F.col("song"), F.col("artist")], [F.col("title"), F.col("artist_name")], "exact")
    both = _with_match_flag(
        exact, catalog, [loose_text("song"), loose_text("artist")],
        [loose_text("title"), loose_text("artist_name")], "loose",
    )
    weight = F.col("_n")
    return both.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("plays"),
        F.coalesce(F.sum(F.when(F.col("exact"), weight).otherwise(0)), F.lit(0)).alias("exact_matched"),
        F.coalesce(F.sum(F.when(F.col("loose"), weight).otherwise(0)), F.lit(0)).alias("normalized_matched"),
    )


def play_length_mismatch(events: DataFrame, catalog: DataFrame) -> DataFrame:
    p = _pair_counts(events, F.col("length"))
    s = catalog.select("title", "artist_name", "song_id", "duration")
    pairs = p.join(s, (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]))
    off = F.abs(F.col("length") - F.col("duration")) > 1
    return pairs.groupBy("song_id").agg(
        F.sum("_n").alias("pairs"), F.sum(F.when(off, F.col("_n")).otherwise(0)).alias("mismatched")
    )


def artist_conflicts(catalog: DataFrame) -> DataFrame:
    both = F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    per = catalog.groupBy("artist_id").agg(
        F.countDistinct("artist_name").alias("names"),
        (F.countDistinct("artist_location") + F.max(F.col("artist_location").isNull().cast("int"))).alias("locations"),
        F.countDistinct(F.when(both, F.struct("artist_latitude", "artist_longitude"))).alias("coordinates"),
    )
    return per.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coordinates") > 1))


def plays_in_time_range(stored_facts: DataFrame, from_time: dt.datetime | str, to_time: dt.datetime | str) -> DataFrame:
    """Fact rows with ``from_time <= start_time < to_time``.

    ``stored_facts`` is the stored table with its ``start_date`` folder column:
    the date bounds prune folders, so only the days of the window are read.
    """
    lo = F.lit(str(from_time)).cast("timestamp_ntz")
    hi = F.lit(str(to_time)).cast("timestamp_ntz")
    days = (F.col("start_date") >= F.to_date(lo)) & (F.col("start_date") <= F.to_date(hi))
    rows = stored_facts.where(days & (F.col("start_time") >= lo) & (F.col("start_time") < hi))
    return rows.drop("start_date")


# Reference SQL (DuckDB) over listen_events and song_catalog.

_FACTS = f"""facts AS (
  SELECT {START_TIME_SQL} AS start_time, {USER_ID_SQL} AS user_id, e.level, s.song_id, s.artist_id,
         CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e LEFT JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong')"""
_LOGGED = f"""logged AS (SELECT *, {USER_ID_SQL} AS user_id, CAST({START_TIME_SQL} AS DATE) AS day
  FROM listen_events WHERE {USER_ID_SQL} IS NOT NULL)"""
_PLAYS = "plays AS (SELECT * FROM listen_events WHERE page = 'NextSong')"

TOP_SONGS_SQL = f"""WITH {_FACTS}, c AS (SELECT song_id, count(*) AS plays FROM facts WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM c ORDER BY plays DESC, song_id LIMIT 10"""

TOP_ARTISTS_SQL = f"""WITH {_FACTS}, c AS (SELECT artist_id, count(*) AS plays FROM facts WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays
FROM c ORDER BY plays DESC, artist_id LIMIT 10"""

PLAYS_BY_HOUR_SQL = f"""WITH {_FACTS}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY 1"""

PLAYS_BY_WEEKDAY_SQL = f"""WITH {_FACTS}
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY 1"""

PLAYS_BY_LOCATION_SQL = f"""WITH {_FACTS}
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY 1"""

PLAYS_BY_PLATFORM_SQL = f"""WITH {_FACTS}
SELECT CASE WHEN contains(user_agent, 'iPhone') THEN 'iPhone' WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Linux') OR contains(user_agent, 'X11') THEN 'Linux' ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY 1"""

PLAYS_BY_LEVEL_SQL = f"""WITH {_FACTS}
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(song_id) AS matched_plays FROM facts GROUP BY 1"""

TOP_SONGS_PER_DAY_SQL = f"""WITH {_FACTS}, c AS (
  SELECT CAST(start_time AS DATE) AS day, song_id, count(*) AS plays FROM facts WHERE song_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays FROM c)
SELECT * FROM r WHERE rank <= 3"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {_LOGGED}
SELECT day, count(DISTINCT user_id) AS users, count(*) AS events FROM logged GROUP BY day"""

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {_LOGGED}
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users FROM logged GROUP BY 1"""

NEW_USERS_PER_DAY_SQL = f"""WITH {_LOGGED}, f AS (SELECT user_id, min(day) AS day FROM logged GROUP BY user_id)
SELECT day, count(*) AS new_users FROM f GROUP BY day"""

WEEKLY_COHORT_RETENTION_SQL = f"""WITH {_LOGGED},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM logged),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
FROM a JOIN c USING (user_id) GROUP BY 1, 2"""

LISTENING_TIME_SQL = f"""WITH {_LOGGED}
SELECT user_id, day, count(*) AS plays, sum(length) AS seconds FROM logged WHERE page = 'NextSong' GROUP BY 1, 2"""

FREE_TO_PAID_SQL = f"""WITH {_LOGGED},
f AS (SELECT user_id, min(ts) AS t0 FROM logged GROUP BY user_id),
free AS (SELECT DISTINCT l.user_id FROM logged l JOIN f ON l.user_id = f.user_id AND l.ts = f.t0 WHERE l.level = 'free'),
up AS (SELECT DISTINCT user_id FROM logged WHERE page = 'Submit Upgrade')
SELECT count(*) AS free_users, count(up.user_id) AS upgraded_users,
       CASE WHEN count(*) > 0 THEN count(up.user_id) / count(*) END AS conversion_rate
FROM free LEFT JOIN up USING (user_id)"""

CHURNED_USERS_SQL = f"""WITH {_LOGGED},
c AS (SELECT user_id, min(ts) AS t FROM logged WHERE page = 'Cancellation Confirmation' GROUP BY user_id),
lv AS (SELECT c.user_id, c.t, CASE WHEN bool_or(l.level = 'paid') THEN 'paid' ELSE min(l.level) END AS level
       FROM c JOIN logged l ON l.user_id = c.user_id AND l.ts = c.t AND l.page = 'Cancellation Confirmation'
       GROUP BY c.user_id, c.t),
p AS (SELECT user_id, count(*) AS plays FROM logged WHERE page = 'NextSong' GROUP BY user_id)
SELECT lv.user_id, TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(lv.t) AS churn_time, lv.level,
       coalesce(p.plays, 0) AS plays FROM lv LEFT JOIN p USING (user_id)"""

PAGE_FUNNEL_SQL = f"""WITH {_LOGGED},
s1 AS (SELECT user_id, min(ts) AS t FROM logged WHERE page = 'Home' GROUP BY user_id),
s2 AS (SELECT l.user_id, min(l.ts) AS t FROM logged l JOIN s1 ON l.user_id = s1.user_id AND l.ts > s1.t WHERE l.page = 'NextSong' GROUP BY l.user_id),
s3 AS (SELECT l.user_id, min(l.ts) AS t FROM logged l JOIN s2 ON l.user_id = s2.user_id AND l.ts > s2.t WHERE l.page = 'Upgrade' GROUP BY l.user_id),
s4 AS (SELECT l.user_id, min(l.ts) AS t FROM logged l JOIN s3 ON l.user_id = s3.user_id AND l.ts > s3.t WHERE l.page = 'Submit Upgrade' GROUP BY l.user_id)
SELECT 1 AS step, 'Home' AS page, (SELECT count(*) FROM s1) AS users
UNION ALL SELECT 2, 'NextSong', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'Upgrade', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'Submit Upgrade', (SELECT count(*) FROM s4)"""

USER_LEVEL_HISTORY_SQL = f"""WITH {_LOGGED},
d AS (SELECT DISTINCT user_id, ts, level FROM logged),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev FROM d),
s AS (SELECT user_id, ts, level FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(ts) AS valid_from,
       TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level)) AS valid_to
FROM s"""

SESSIONIZE_BY_GAP_SQL = f"""WITH {_LOGGED},
o AS (SELECT user_id, ts, page, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM logged),
m AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END AS start FROM o),
g AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT user_id, TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(min(ts)) AS session_start,
       TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(max(ts)) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM g GROUP BY user_id, sid"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, min({USER_ID_SQL}) AS user_id,
       TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(min(ts)) AS start_time,
       TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(max(ts)) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs
FROM listen_events GROUP BY sessionId"""

FAVORITE_ARTIST_SQL = f"""WITH {_LOGGED},
c AS (SELECT user_id, artist, count(*) AS plays FROM logged WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist) AS rn FROM c)
SELECT user_id, artist, plays FROM r WHERE rn = 1"""

LATE_ARRIVAL_SQL = f"""WITH r AS (
  SELECT CAST(regexp_extract(file_path, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE) AS arrival_day,
         CAST({START_TIME_SQL} AS DATE) AS event_day FROM listen_events)
SELECT arrival_day, event_day, CAST(arrival_day - event_day AS INTEGER) AS delay_days, count(*) AS rows
FROM r WHERE arrival_day > event_day GROUP BY 1, 2"""

CATALOG_YEAR_SQL = """
SELECT CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL ELSE year - year % 10 END AS INTEGER) AS decade,
       count(DISTINCT song_id) AS songs, count(*) AS records FROM song_catalog GROUP BY 1"""

SONGS_NEVER_PLAYED_SQL = f"""WITH {_PLAYS},
m AS (SELECT DISTINCT s.song_id FROM song_catalog s JOIN plays p ON p.song = s.title AND p.artist = s.artist_name)
SELECT DISTINCT song_id FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM m)"""

UNMATCHED_PLAYS_SQL = f"""WITH {_PLAYS}
SELECT song, artist, count(*) AS plays, count(DISTINCT {USER_ID_SQL}) AS listeners FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY song, artist"""

MATCH_RATE_SQL = f"""WITH {_PLAYS},
f AS (SELECT CAST({START_TIME_SQL} AS DATE) AS day,
             EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist) AS m FROM plays p)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE m) AS matched,
       (count(*) FILTER (WHERE m)) / count(*) AS match_rate FROM f GROUP BY day"""

_LOOSE = "lower(regexp_replace(regexp_replace(replace({c}, '’', ''''), '\\s+', ' ', 'g'), '^ | $', '', 'g'))"
NORMALIZED_MATCH_SQL = f"""WITH {_PLAYS},
k AS (SELECT DISTINCT {_LOOSE.format(c='title')} AS t, {_LOOSE.format(c='artist_name')} AS a FROM song_catalog),
f AS (SELECT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist) AS exact,
             EXISTS (SELECT 1 FROM k WHERE k.t = {_LOOSE.format(c='p.song')} AND k.a = {_LOOSE.format(c='p.artist')}) AS loose
      FROM plays p)
SELECT count(*) AS plays, count(*) FILTER (WHERE exact) AS exact_matched, count(*) FILTER (WHERE loose) AS normalized_matched FROM f"""

PLAY_LENGTH_MISMATCH_SQL = f"""WITH {_PLAYS}
SELECT s.song_id, count(*) AS pairs, count(*) FILTER (WHERE abs(p.length - s.duration) > 1) AS mismatched
FROM plays p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name GROUP BY s.song_id"""

ARTIST_CONFLICTS_SQL = """WITH a AS (
  SELECT artist_id, count(DISTINCT artist_name) AS names,
         count(DISTINCT coalesce(artist_location, chr(0) || 'null')) AS locations,
         count(DISTINCT CASE WHEN artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
                        THEN (artist_latitude, artist_longitude) END) AS coordinates
  FROM song_catalog GROUP BY artist_id)
SELECT * FROM a WHERE names > 1 OR locations > 1 OR coordinates > 1"""


def play_completion_by_song(events: DataFrame, catalog: DataFrame, share: float = 0.95) -> DataFrame:
    """Per catalogue song, matched plays and those whose length reaches ``share`` of its duration.

    A low completion rate flags streams that are cut short (or a wrong duration).
    """
    p = plays(events).select("song", "artist", "length")
    s = catalog.select("title", "artist_name", "song_id", "duration")
    pairs = p.join(s, (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]))
    done = F.col("length") >= F.col("duration") * F.lit(share)
    return pairs.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(done).alias("completed")
    ).withColumn("completion_rate", F.col("completed") / F.col("plays"))


def level_change_events(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Each change of a user's subscription tier: from which level to which, and when."""
    history = user_level_history(events, chunk_ms)
    before = Window.partitionBy("user_id").orderBy("valid_from", "level")
    return history.select(
        "user_id", F.lag("level").over(before).alias("from_level"), F.col("level").alias("to_level"),
        F.col("valid_from").alias("changed_at"),
    ).where(F.col("from_level").isNotNull())


SESSION_LENGTH_BUCKETS = (0, 5, 15, 30, 60, 120)


def session_length_distribution(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Gap sessions per length bucket (minutes from first to last event): sessions, events, plays."""
    sessions = sessionize_by_gap(events, gap_ms)
    minutes = (ntz_micros(F.col("session_end")) - ntz_micros(F.col("session_start"))) / 60_000_000.0
    highest_first = sorted(SESSION_LENGTH_BUCKETS, reverse=True)
    bucket = F.when(minutes >= highest_first[0], F.lit(highest_first[0]))
    for lo in highest_first[1:]:
        bucket = bucket.when(minutes >= lo, F.lit(lo))
    return sessions.groupBy(bucket.cast("int").alias("min_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.sum("plays").alias("plays")
    )


PLAY_COMPLETION_SQL = f"""WITH {_PLAYS}
SELECT s.song_id, count(*) AS plays, count(*) FILTER (WHERE p.length >= s.duration * 0.95) AS completed,
       (count(*) FILTER (WHERE p.length >= s.duration * 0.95)) / count(*) AS completion_rate
FROM plays p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name GROUP BY s.song_id"""

LEVEL_CHANGE_EVENTS_SQL = f"""WITH h AS ({USER_LEVEL_HISTORY_SQL}),
c AS (SELECT user_id, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS from_level,
             level AS to_level, valid_from AS changed_at FROM h)
SELECT * FROM c WHERE from_level IS NOT NULL"""

SESSION_LENGTH_SQL = f"""WITH s AS ({SESSIONIZE_BY_GAP_SQL}),
m AS (SELECT *, (epoch_ms(session_end) - epoch_ms(session_start)) / 60000.0 AS minutes FROM s)
SELECT CAST(CASE WHEN minutes >= 120 THEN 120 WHEN minutes >= 60 THEN 60 WHEN minutes >= 30 THEN 30
                 WHEN minutes >= 15 THEN 15 WHEN minutes >= 5 THEN 5 ELSE 0 END AS INTEGER) AS min_minutes,
       count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events, CAST(sum(plays) AS BIGINT) AS plays
FROM m GROUP BY 1"""


def artist_weekly_trend(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per catalogue artist and week (Monday start), with the change from the artist's previous week.

    ``change`` is NULL for an artist's first week with plays; weeks without
    plays have no row, so the previous week with plays is the comparison.
    Plays are counted per (week, song, artist) before the catalogue join.
    """
    day = F.to_date(_start_time())
    pairs = _pair_counts(events, F.date_sub(day, F.weekday(day)).alias("week_start"))
    records = catalog.select("title", "artist_name", "artist_id").where(F.col("artist_id").isNotNull())
    joined = pairs.join(records, (pairs["song"] == records["title"]) & (pairs["artist"] == records["artist_name"]))
    weekly = joined.groupBy("artist_id", "week_start").agg(F.sum("_n").alias("plays"))
    before = Window.partitionBy("artist_id").orderBy("week_start")
    return weekly.select("artist_id", "week_start", "plays", (F.col("plays") - F.lag("plays").over(before)).alias("change"))


ARTIST_WEEKLY_TREND_SQL = f"""WITH {_FACTS},
w AS (SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
      FROM facts WHERE artist_id IS NOT NULL GROUP BY 1, 2)
SELECT artist_id, week_start, plays, plays - lag(plays) OVER (PARTITION BY artist_id ORDER BY week_start) AS change FROM w"""


def listening_concurrency_by_hour(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per clock hour, the greatest number of gap sessions open at the same instant.

    A session is open from its first to its last event, both included. Each
    session is cut into one piece per clock hour it spans; within an hour a
    sweep adds 1 at a piece's start and removes it after its end (starts
    before ends at the same instant), and the peak of the running count is the
    hour's concurrency. The sweep is a window partitioned by hour, so its size
    is the number of sessions of that hour, not of the log.
    """
    hour_us = 3_600_000_000
    sessions = sessionize_by_gap(events, gap_ms).select(
        ntz_micros(F.col("session_start")).alias("s"), ntz_micros(F.col("session_end")).alias("e")
    )
    hours = F.sequence(F.floor(F.col("s") / hour_us), F.floor(F.col("e") / hour_us))
    pieces = sessions.select("s", "e", F.explode(hours).alias("h")).select(
        "h", F.greatest("s", F.col("h") * hour_us).alias("s"), F.least("e", (F.col("h") + 1) * hour_us - 1).alias("e")
    )
    marks = pieces.select("h", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        pieces.select("h", F.col("e").alias("t"), F.lit(-1).alias("d"))
    )
    sweep = Window.partitionBy("h").orderBy("t", F.desc("d")).rowsBetween(Window.unboundedPreceding, 0)
    running = marks.select("h", F.sum("d").over(sweep).alias("open"))
    peak = running.groupBy("h").agg(F.max("open").alias("peak_sessions"))
    return peak.select(
        epoch_ms_to_timestamp(F.col("h") * 3_600_000).alias("hour_start"), F.col("peak_sessions").cast("bigint")
    )


CONCURRENCY_BY_HOUR_SQL = f"""WITH s AS ({SESSIONIZE_BY_GAP_SQL}),
u AS (SELECT epoch_us(session_start) AS s, epoch_us(session_end) AS e FROM s),
p AS (SELECT h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000 - 1) AS e
      FROM u, LATERAL (SELECT unnest(range(s // 3600000000, e // 3600000000 + 1)) AS h)),
m AS (SELECT h, s AS t, 1 AS d FROM p UNION ALL SELECT h, e AS t, -1 AS d FROM p),
r AS (SELECT h, sum(d) OVER (PARTITION BY h ORDER BY t, d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM m)
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(h * 3600000) AS hour_start, CAST(max(open) AS BIGINT) AS peak_sessions
FROM r GROUP BY h"""


SKIP_MS = 30_000


def skip_rate_by_song(events: DataFrame, within_ms: int = SKIP_MS, chunk_ms: int = 3_600_000) -> DataFrame:
    """Per played (song, artist), the share of its plays followed by the same user's next play within 30 s.

    Plays are taken once per (user, time, song, artist), so a repeated log
    row is not a skip of itself. The next play comes from the chunked
    previous-row operator (each play looks back at its predecessor), which
    keeps a heavy user's plays spread over (user, hour) tasks.
    """
    p = _logged_in(plays(events)).select("user_id", "ts", "song", "artist").distinct()
    with_prev = with_previous(p, ["user_id"], "ts", ["ts", "song", "artist"], ["ts", "song", "artist"], chunk_ms)
    skipped = with_prev.where(F.col("ts") - F.col("_prev_ts") <= within_ms).groupBy(
        F.col("_prev_song").alias("song"), F.col("_prev_artist").alias("artist")
    ).agg(F.count(F.lit(1)).alias("skips"))
    played = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    joined = played.join(skipped, played["song"].eqNullSafe(skipped["song"]) & played["artist"].eqNullSafe(skipped["artist"]), "left")
    return joined.select(
        played["song"], played["artist"], "plays", F.coalesce("skips", F.lit(0)).alias("skips"),
        (F.coalesce("skips", F.lit(0)) / F.col("plays")).alias("skip_rate"),
    )


SKIP_RATE_SQL = f"""WITH {_LOGGED},
p AS (SELECT DISTINCT user_id, ts, song, artist FROM logged WHERE page = 'NextSong'),
o AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(song) OVER w AS prev_song, lag(artist) OVER w AS prev_artist FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, song NULLS FIRST, artist NULLS FIRST)),
k AS (SELECT prev_song AS song, prev_artist AS artist, count(*) AS skips FROM o WHERE ts - prev_ts <= 30000 GROUP BY 1, 2),
n AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT n.song, n.artist, n.plays, coalesce(k.skips, 0) AS skips, coalesce(k.skips, 0) / n.plays AS skip_rate
FROM n LEFT JOIN k ON n.song IS NOT DISTINCT FROM k.song AND n.artist IS NOT DISTINCT FROM k.artist"""


def repeat_listens_by_user(events: DataFrame) -> DataFrame:
    """Per user, plays and replays: plays of a (song, artist) the user already played that UTC day.

    Counted per (user, day, song, artist) with partial aggregation, then summed
    per user; repeated log rows count as plays.
    """
    daily = _logged_in(plays(events)).where(F.col("song").isNotNull()).groupBy(
        "user_id", utc_date("ts").alias("day"), "song", "artist"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_user = daily.groupBy("user_id").agg(
        F.sum("n").alias("plays"), F.sum(F.col("n") - 1).alias("replays")
    )
    return per_user.select("user_id", "plays", "replays", (F.col("replays") / F.col("plays")).alias("replay_share"))


REPEAT_LISTENS_SQL = f"""WITH {_LOGGED},
d AS (SELECT user_id, day, song, artist, count(*) AS n FROM logged WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(sum(n) AS BIGINT) AS plays, CAST(sum(n - 1) AS BIGINT) AS replays, sum(n - 1) / sum(n) AS replay_share
FROM d GROUP BY user_id"""


def repeat_listens_by_tier(events: DataFrame) -> DataFrame:
    """Per tier, plays and replays: plays of a (song, artist) that the user has already played that UTC day.

    Copies of an event in several log files count once. The first play of a
    song on a day belongs to the tier it was made on; of plays at the same
    time, the one with the smaller tier name comes first.
    """
    known = _logged_in(plays(events)).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    listened = ["user_id", "day", "song", "artist"]
    # Copies and replays meet in one task, so the rows are moved once for all three steps.
    dealt = dealt_out(known.drop("file_path").withColumn("day", utc_date("ts")), *listened)
    by_tier = dealt.distinct().groupBy(*listened, "level").agg(
        F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n")
    )
    # One entry per tier, so the list stays short however often a song is played.
    by_song = by_tier.groupBy(*listened).agg(
        F.min(F.struct("ts", "level")).alias("first"), F.collect_list(F.struct("level", "n")).alias("tiers")
    )
    tiers = by_song.select("first", F.inline("tiers"))
    opened = F.col("level").eqNullSafe(F.col("first.level")).cast("bigint")
    counted = tiers.groupBy("level").agg(F.sum("n").alias("plays"), F.sum(F.col("n") - opened).alias("replays"))
    return counted.withColumn("replay_share", F.col("replays") / F.col("plays"))


REPEAT_LISTENS_BY_TIER_SQL = f"""
WITH e AS (SELECT DISTINCT * EXCLUDE (file_path) FROM listen_events WHERE page = 'NextSong'),
p AS (SELECT level, row_number() OVER (PARTITION BY {USER_ID_SQL}, CAST({START_TIME_SQL} AS DATE), song, artist
                                       ORDER BY ts, level NULLS FIRST) AS rn
      FROM e WHERE song IS NOT NULL AND artist IS NOT NULL AND {USER_ID_SQL} IS NOT NULL)
SELECT level, count(*) AS plays, count(*) FILTER (rn > 1) AS replays, count(*) FILTER (rn > 1) / count(*) AS replay_share
FROM p GROUP BY level"""


def play_history(facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, times: DataFrame) -> DataFrame:
    """Every fact row with the names behind its keys; rows without a song keep NULL title and artist name."""
    people = users.select("user_id", "first_name", "last_name", "gender", F.col("level").alias("current_level"))
    # Songs and artists are named once per pair of ids, so that the facts are moved for one join less.
    works = (
        facts.select("song_id", "artist_id").where(F.col("song_id").isNotNull() | F.col("artist_id").isNotNull()).distinct()
        .join(songs.select("song_id", "title", "duration"), "song_id", "left")
        .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
        .select(F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"), "title", "duration", "artist_name")
    )
    named = (
        facts.join(times.select("start_time", "year", "month", "weekday"), "start_time", "left")
        .join(people, "user_id", "left")
        .join(works, F.col("song_id").eqNullSafe(F.col("_song_id")) & F.col("artist_id").eqNullSafe(F.col("_artist_id")), "left")
    )
    return named.select(
        "songplay_id", "start_time", "year", "month", "weekday", "user_id", "first_name", "last_name", "gender",
        "current_level", "level", "location", "title", "duration", "artist_name",
    )


def write_monthly(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder per year and month, crowded months in several files, and read them back."""
    rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
