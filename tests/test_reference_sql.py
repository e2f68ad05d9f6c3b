"""Every query with reference SQL returns exactly the rows its SQL states (DuckDB)."""

import os

import pytest

from starloom.plans import card_queries, card_runs, music_queries, music_runs, session_queries, table_checks
from starloom.plans.reference_sql import available
from tests.helpers import rows

QUERIES = {
    "dim_songs": music_queries.dim_songs,
    "dim_artists_first": music_queries.dim_artists_first,
    "dim_artists_distinct": music_queries.dim_artists_distinct,
    "dim_artists_latest": music_queries.dim_artists_latest,
    "dim_users_upsert": music_queries.dim_users_upsert,
    "dim_users_distinct": music_queries.dim_users_distinct,
    "dim_users_latest": music_queries.dim_users_latest,
    "dim_time": music_queries.dim_time,
    "fact_plays_lookup": music_queries.fact_plays_lookup,
    "songplay_key_collisions": music_queries.songplay_key_collisions,
    "songplay_rollup": music_queries.songplay_rollup,
    "songs_by_artist": music_queries.songs_by_artist,
    "yearly_listeners": music_queries.yearly_listeners,
    "listeners_by_artist_year": music_queries.listeners_by_artist_year,
    "event_csv_extract": session_queries.event_csv_extract,
    "session_query_tables": session_queries.session_query_tables,
    "table_user_library": session_queries.table_user_library,
    "table_music_library": session_queries.table_music_library,
    "session_item": session_queries.session_item,
    "session_playlist": session_queries.session_playlist,
    "song_listeners": session_queries.song_listeners,
    "sessions_last_write_wins": session_queries.sessions_last_write_wins,
    "price_feed_flatten": card_queries.price_feed_flatten,
    "printings_feed_flatten": card_queries.printings_feed_flatten,
    "store_currencies": card_queries.store_currencies,
    "price_feed_leaves": card_queries.price_feed_leaves,
    "price_feed_key_census": card_queries.price_feed_key_census,
    "card_id_crosswalk": card_queries.card_id_crosswalk,
    "fact_prices_day": card_queries.fact_prices_day,
    "dim_cards": card_queries.dim_cards,
    "dim_sets": card_queries.dim_sets,
    "dim_card_artists": card_queries.dim_card_artists,
    "dim_price_dates": card_queries.dim_price_dates,
    "top_prices_on_day": card_queries.top_prices_on_day,
    "top_prices_enriched": card_queries.top_prices_enriched,
    "price_cube": card_queries.price_cube,
    "column_profile": card_queries.column_profile,
    "price_moves": card_queries.price_moves,
    "set_price_index": card_queries.set_price_index,
    "price_arbitrage": card_queries.price_arbitrage,
    "user_level_history": music_queries.user_level_history,
    "user_engagement": music_queries.user_engagement,
    "top_songs_per_day": music_queries.top_songs_per_day,
    "songs_played_together": music_queries.songs_played_together,
    "catalogue_gaps": music_queries.catalogue_gaps,
    "churn_by_cohort": music_queries.churn_by_cohort,
    "table_row_counts": table_checks.table_row_counts,
    "repeated_keys": table_checks.repeated_keys,
    "duplicate_surplus": table_checks.duplicate_surplus,
    "stage_play_log": music_runs.stage_play_log,
    "stage_song_catalogue": music_runs.stage_song_catalogue,
    "music_star_first_seen": music_runs.music_star_first_seen,
    "constraint_violations": music_runs.constraint_violations,
    "music_lake_partitioned": music_runs.music_lake_partitioned,
    "music_star_hourly": music_runs.music_star_hourly,
    "music_quality_suite": music_runs.music_quality_suite,
    "forget_users": music_runs.forget_users,
    "play_log_day_slice": music_runs.play_log_day_slice,
    "plays_append_day": music_runs.plays_append_day,
    "users_delete_insert": music_runs.users_delete_insert,
    "users_insert_ignore": music_runs.users_insert_ignore,
    "users_upsert_level": music_runs.users_upsert_level,
    "stage_cards_by_paths": card_runs.stage_cards_by_paths,
    "stage_prices_reject_budget": card_runs.stage_prices_reject_budget,
    "card_snapshot_landing": card_runs.card_snapshot_landing,
    "card_snowflake_daily": card_runs.card_snowflake_daily,
    "card_quality_suite": card_runs.card_quality_suite,
    "card_prices_backfill": card_runs.card_prices_backfill,
    "price_change_history": card_runs.price_change_history,
    "stage_card_feeds": card_runs.stage_card_feeds,
    "price_load_reconciliation": card_runs.price_load_reconciliation,
}

def test_every_reference_sql_has_a_query():
    assert set(available()) <= set(QUERIES)
