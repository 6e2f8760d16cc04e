"""Plan invariants: no Python evaluation in the builds and reports, no single-task step over raw rows."""

from __future__ import annotations

import pytest

from encore.jobs import inspection, reports
from encore.plans import loading, star
from encore.schemas import STAGING_EVENTS
from encore.sources.json_records import accepted
from encore.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SMALL_CHILDREN = ("Aggregate", "TakeOrderedAndProject", "Limit")


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _single_partition_children(lines: list[str]) -> list[str]:
    """The node under every single-partition exchange."""
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next((x for x in lines[i + 1:] if x.strip(" :+-") and "Project" not in x.split("[")[0]), "")
            found.append(child.strip(" :+-"))
    return found


def _plans(spark, data_dir):
    events, catalog = read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")
    built = {
        "matched_plays": star.matched_plays(events, catalog),
        "songplays": star.songplays(events, catalog),
        "users": star.users(events),
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "time": star.time_dimension(events),
        "time_with_key": star.time_with_key(events),
        "lookup_ids": star.lookup_ids(events, catalog),
    }
    for name in ("top_songs_by_plays", "plays_by_hour", "daily_active_users", "weekly_cohort_retention",
                 "free_to_paid_conversion", "churned_users", "page_funnel", "user_level_history", "sessionize_by_gap",
                 "session_summary", "favorite_artist_per_user", "songs_never_played", "normalized_song_match",
                 "top_songs_per_day", "approx_listeners_per_song", "artist_weekly_trend"):
        built[name] = getattr(reports, name)(spark, data_dir)
    built["dedupe_staging_events"] = inspection.dedupe_staging_events(spark, data_dir)
    return built


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    return {name: _plan(df) for name, df in _plans(spark, small_dir).items()}


def test_no_python_evaluation(plans):
    for name, lines in plans.items():
        assert not any(node in line for line in lines for node in PYTHON_NODES), name


def test_single_partition_steps_only_above_small_results(plans):
    # The key-offset table is the one single-partition step of the fact build.
    assert any("Aggregate" in c for c in _single_partition_children(plans["songplays"]))
    for name, lines in plans.items():
        for child in _single_partition_children(lines):
            assert any(kind in child for kind in SMALL_CHILDREN), f"{name}: single partition over {child[:80]}"


def test_scans_read_only_needed_columns(plans):
    for line in plans["users"]:
        if "FileScan parquet" in line:
            assert "song" not in line.split("ReadSchema")[-1]
    assert any("PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in line for line in plans["matched_plays"])


def test_each_record_is_parsed_once(spark, small_dir):
    parsed = loading.parse_event_lines(read_table(spark, small_dir, "log_lines"), loading.json_paths_of(None))
    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)
    try:
        for rows in (parsed, accepted(parsed, STAGING_EVENTS), loading.event_rejects(parsed)):
            assert "\n".join(_plan(rows)).count("parseJson") == 1
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def _before_shuffles(df) -> list[str]:
    """The parts of a plan that read a table, each up to its first shuffle."""
    return [part for part in "\n".join(_plan(df)).split("Exchange hashpartitioning")[1:] if "FileScan" in part]


@pytest.mark.parametrize("job", [inspection.dedupe_staging_events, reports.repeat_listens_by_tier])
def test_rows_that_are_hardly_ever_alike_are_not_gathered_before_the_shuffle(spark, small_dir, job):
    (reading,) = _before_shuffles(job(spark, small_dir))
    assert "Aggregate" not in reading


def test_copies_and_replays_are_found_with_one_shuffle_of_the_plays(spark, small_dir):
    plan = "\n".join(_plan(reports.repeat_listens_by_tier(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 2  # the plays, then one row per tier and task
