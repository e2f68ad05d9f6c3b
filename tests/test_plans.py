"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, filters reach the scan."""

import os
import re

import pytest

from starloom.plans import card_feeds, card_queries, cards, music_jobs, music_queries, music_runs, session_queries, table_checks
from starloom.session import SHUFFLE_PARTITIONS

PURE = {
    "dim_users_latest": music_queries.dim_users_latest,
    "dim_users_upsert": music_queries.dim_users_upsert,
    "fact_plays_lookup": music_queries.fact_plays_lookup,
    "listeners_by_artist_year": music_queries.listeners_by_artist_year,
    "listeners_by_artist_year_approx": music_queries.listeners_by_artist_year_approx,
    "songplay_rollup": music_queries.songplay_rollup,
    "table_user_library": session_queries.table_user_library,
    "fact_prices_day": card_queries.fact_prices_day,
    "top_prices_enriched": card_queries.top_prices_enriched,
    "price_cube": card_queries.price_cube,
    "column_profile": card_queries.column_profile,
    "duplicate_surplus": table_checks.duplicate_surplus,
    "user_engagement": music_queries.user_engagement,
    "top_songs_per_day": music_queries.top_songs_per_day,
    "set_price_index": card_queries.set_price_index,
    "price_arbitrage": card_queries.price_arbitrage,
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PURE))
def test_no_python_udfs_or_nested_loop_joins(spark, data_dir, name):
    text = plan(PURE[name](spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, f"{name} plans {bad}"


def test_latest_per_key_is_an_aggregate_not_a_window(spark, data_dir):
    text = plan(music_queries.dim_users_latest(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in text and "Aggregate" in text


def test_day_slice_filter_reaches_the_scan(spark, data_dir):
    text = plan(music_runs.play_log_day_slice(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in text


def test_projection_prunes_columns(spark, data_dir):
    text = plan(music_queries.dim_songs(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<song_id:string,title:string,artist_id:string,duration:double,year:int>" in text


TOP_K_PER_GROUP = {
    "top_songs_per_day": music_queries.top_songs_per_day,
    "price_moves": card_queries.price_moves,
    "column_profile": card_queries.column_profile,
}


@pytest.mark.parametrize("name", sorted(TOP_K_PER_GROUP))
def test_ranked_top_k_is_limited_before_its_shuffle(spark, data_dir, name):
    # A few groups (days, stores, columns) hold all ranked rows; each task must
    # keep only its own top rows per group before they are shuffled together.
    text = plan(TOP_K_PER_GROUP[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text, text


def test_engagement_is_a_grouped_aggregate_not_a_window(spark, data_dir):
    # A user holding a large share of the log must be combined map-side, not
    # gathered into one window partition.
    text = plan(music_queries.user_engagement(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in text and "partial_count" in text


def test_shuffles_start_with_many_partitions_whatever_the_session_has(spark, data_dir):
    assert f", {SHUFFLE_PARTITIONS}), ENSURE_REQUIREMENTS" in plan(table_checks.duplicate_surplus(spark, os.path.join(data_dir, "sf0.001")))


def test_reports_over_all_days_list_prices_after_the_last_shuffle(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    above_listing = plan(card_queries.price_arbitrage(spark, base)).split("Generate explode(")[0]
    assert "Exchange" not in above_listing


def test_the_price_key_is_never_shuffled(spark, data_dir):
    _, below = plan(card_queries.fact_prices_day(spark, os.path.join(data_dir, "sf0.001"))).split("Exchange", 1)
    assert "prices_id" not in below


def test_price_moves_shuffle_only_their_ranks_after_listing_prices(spark, data_dir):
    above_listing = plan(card_queries.price_moves(spark, os.path.join(data_dir, "sf0.001"))).split("Generate explode(")[0]
    assert above_listing.count("Exchange") == 1


def test_set_values_shuffle_only_their_groups_after_listing_prices(spark, data_dir):
    above_listing = plan(card_queries.set_price_index(spark, os.path.join(data_dir, "sf0.001"))).split("Generate explode(")[0]
    assert above_listing.count("Exchange hashpartitioning") == 1


def test_forecasts_start_from_prices_listed_without_a_further_shuffle(spark, data_dir):
    above_listing = plan(card_queries.all_prices_fact(spark, os.path.join(data_dir, "sf0.001"))).split("Generate explode(")[0]
    assert "Exchange" not in above_listing


def test_prices_of_all_days_are_shuffled_by_card_only(spark, data_dir):
    feed, prints, cat = [card_queries._t(spark, os.path.join(data_dir, "sf0.001"), t) for t in ("price_feed", "printings_feed", "card_catalogue")]
    xwalk = cards.crosswalk(cards.printings(prints), cat)
    fact = cards.prices_fact(cards.price_leaves(feed, distinct=False), xwalk)
    report = cards.reconcile_prices(cards.price_leaves(feed, distinct=False), cards.printings(prints), cat, fact)
    for text in (plan(fact), plan(report)):
        assert not re.search(r"hashpartitioning\(\w+#\d+, online_paper#\d+, store#\d+, price_type", text)


def test_reports_over_all_days_get_more_tasks_for_a_larger_feed(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cards, "CARDS_PER_TASK", 0.01)
    base = os.path.join(data_dir, "sf0.001")
    tasks = int(card_queries._t(spark, base, "price_feed").count() // 0.01)
    assert tasks > SHUFFLE_PARTITIONS and f", {tasks}), REPARTITION_BY_NUM" in plan(card_queries.price_moves(spark, base))


def test_good_landed_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("x",)], "value string")
    schema = spark.createDataFrame([], "id string, released_at string, life_modifier string, hand_modifier string").schema
    assert plan(card_feeds.parse_prices(lines).where("not bad")).count("from_csv(") == 1
    assert len(re.findall(r"parse_?json\(", plan(card_feeds.parse_cards(lines, schema).where("not bad")), re.I)) == 1


def test_erasing_users_shuffles_no_rows(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "user_id bigint")
    kept = music_jobs.without_users(rows, [1, 7])
    assert "hashpartitioning" not in plan(kept)
    assert {r.user_id for r in kept.collect()} == {2, None}
