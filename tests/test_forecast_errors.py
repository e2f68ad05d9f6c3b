"""Errors of price forecasts on price series made up for the test."""

import datetime as dt

from starloom.plans.forecast import forecast_errors

SCHEMA = "card_id string, online_paper string, store string, price_type string, card_type string, currency string, dt date, price double"
START = dt.date(2024, 3, 1)


def _series(card, store, price, days=range(31), currency="USD"):
    return [(card, "paper", store, "retail", "normal", currency, START + dt.timedelta(d), price(d)) for d in days]


def test_errors_of_rising_flat_and_new_series(spark):
    rows = (_series("a", "s", lambda d: 10.0 + d) + _series("b", "t", lambda d: 5.0, currency=None)
            + _series("c", "s", lambda d: 1.0, range(25, 31)) + _series("d", "s", lambda d: None))
    got = {(r.store, r.days_ahead): r for r in forecast_errors(spark.createDataFrame(rows, SCHEMA), "2024-03-24").collect()}
    assert set(got) == {(s, n) for s in "st" for n in range(1, 8)}
    for n in range(1, 8):
        rising, flat = got["s", n], got["t", n]
        assert (rising.prices, rising.naive_error) == (1, n) and rising.forecast_error < 1e-6
        assert (flat.prices, flat.naive_error) == (1, 0) and flat.forecast_error < 1e-6


def test_later_prices_change_no_forecast(spark):
    # A flat past forecasts 10 whatever follows, so each error is the distance from 10.
    rows = _series("a", "s", lambda d: 10.0 if d < 24 else 70.0)
    got = forecast_errors(spark.createDataFrame(rows, SCHEMA), "2024-03-24").collect()
    assert len(got) == 7 and all(abs(r.forecast_error - 60) < 1e-6 and r.naive_error == 60 for r in got)
