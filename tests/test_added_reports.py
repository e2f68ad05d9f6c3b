"""Engagement and price spreads on rows built by the test, including odd ones."""

import datetime as dt

from starloom.plans import music as m

COLUMNS = "ts long, userId string, sessionId long, itemInSession long, page string, level string"


def test_engagement_counts_pages_latest_level_and_churn(spark):
    # Made-up log lines: user 7 plays, upgrades and cancels; user 9 has two
    # sessions with one tied timestamp; logged-out and non-numeric ids drop.
    rows = [
        (1000, "7", 1, 0, "NextSong", "free"),
        (2000, "7", 1, 1, "Thumbs Up", "free"),
        (3000, "7", 1, 2, "Submit Upgrade", "free"),
        (4000, "7", 1, 3, "NextSong", "paid"),
        (5000, "7", 1, 4, "Cancellation Confirmation", "paid"),
        (6000, "9", 2, 0, "NextSong", "free"),
        (6000, "9", 2, 1, "Roll Advert", "free"),
        (9000, "9", 3, 0, "NextSong", "paid"),
        (9000, "9", 3, 0, "NextSong", "paid"),
        (7000, "", 4, 0, "Home", None),
        (8000, "x1", 5, 0, "NextSong", "free"),
    ]
    out = {r.user_id: r for r in m.user_engagement(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(out) == {7, 9}
    a, b = out[7], out[9]
    assert (a.plays, a.sessions, a.thumbs_up, a.upgrades, a.level) == (2, 1, 1, 1, "paid")
    assert a.churned and a.churned_at == dt.datetime(1970, 1, 1, 0, 0, 5)
    assert a.first_seen == dt.datetime(1970, 1, 1, 0, 0, 1) and a.last_seen == dt.datetime(1970, 1, 1, 0, 0, 5)
    assert (b.plays, b.sessions, b.adverts, b.level, b.churned, b.churned_at) == (3, 2, 1, "paid", False, None)


FACT = ("prices_id string, card_id string, online_paper string, store string, price_type string, "
        "card_type string, currency string, dt date, price double")


def test_price_spread_ties_single_stores_and_null_prices(spark):
    from starloom.plans import cards

    d = dt.date(2024, 3, 1)
    # Made-up price facts: card a has a tie for the lowest price, card b one
    # store only, card c a null price that must not count as a store.
    rows = [
        ("1", "a", "paper", "tcgplayer", "retail", "normal", "USD", d, 2.0),
        ("2", "a", "paper", "cardkingdom", "retail", "normal", "USD", d, 2.0),
        ("3", "a", "paper", "zstore", "retail", "normal", "USD", d, 5.5),
        ("4", "b", "paper", "tcgplayer", "retail", "normal", "USD", d, 1.0),
        ("5", "c", "paper", "tcgplayer", "retail", "normal", "USD", d, 3.0),
        ("6", "c", "paper", "cardkingdom", "retail", "normal", "USD", d, None),
    ]
    out = cards.price_arbitrage(spark.createDataFrame(rows, FACT)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.card_id, r.stores, r.cheapest_store, r.min_price, r.dearest_store, r.max_price, r.spread) == (
        "a", 3, "cardkingdom", 2.0, "zstore", 5.5, 3.5)
