"""Card versions and price periods, on snapshots and prices made up for the tests."""

import datetime
import itertools
import os
import random
import uuid

import pytest

from starloom.plans import histories
from starloom.sinks import Warehouse

CARDS = "id string, name string, colors array<string>, legalities struct<standard: string>"
LEAVES = ("card_id string, online_paper string, store string, price_type string, card_type string, dt date, "
          "price double, currency string")


def _wh(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"), suffix="_" + uuid.uuid4().hex[:8])


def test_card_versions_follow_the_snapshots(spark, scratch):
    wh = _wh(spark, scratch)
    card = lambda i, name, colors=None, legal=None: (i, name, colors, (legal,))
    snapshots = {
        "2024-01-01": [card("a", "Ann", ["G", "U"]), card("b", None), card("b", None), card("c", "Cy", None, "legal")],
        "2024-01-05": [card("a", "Ann", ["U", "G"]), card("b", None), card("d", "Di")],
        "2024-02-01": [card("a", "Ann", ["U", "G"]), card("c", "Cy", None, "legal"), card("d", "Di", None, "banned")],
    }
    day = lambda text: text and datetime.date.fromisoformat(text)
    for date, rows in snapshots.items():
        stored = histories.add_card_snapshot(wh, spark.createDataFrame(rows, CARDS), date)
    expected = sorted([("a", day("2024-01-01"), day("2024-01-04"), "Ann", None), ("a", day("2024-01-05"), None, "Ann", None),
                       ("b", day("2024-01-01"), day("2024-01-31"), None, None), ("c", day("2024-01-01"), day("2024-01-04"), "Cy", "legal"),
                       ("c", day("2024-02-01"), None, "Cy", "legal"), ("d", day("2024-01-05"), day("2024-01-31"), "Di", None),
                       ("d", day("2024-02-01"), None, "Di", "banned")], key=repr)
    found = lambda: sorted(map(tuple, histories.card_versions(wh.read("cards", "card_versions")).collect()), key=repr)
    assert found() == expected and stored.columns[:4] == ["id", "name", "colors", "legalities"]
    histories.add_card_snapshot(wh, spark.createDataFrame(snapshots["2024-02-01"], CARDS), "2024-02-01")
    assert found() == expected
    with pytest.raises(histories.SnapshotOrderError):
        histories.add_card_snapshot(wh, spark.createDataFrame([], CARDS), "2024-01-31")
    # The last day again with other contents: as if only these had ever been loaded for it.
    histories.add_card_snapshot(wh, spark.createDataFrame([], CARDS), "2024-02-01")
    assert [row for row in found() if row[2] is None] == [] and len(found()) == 5


def brute(prices):
    """Periods by definition, from {series: {date: price}}."""
    out = []
    for series, points in prices.items():
        groups = [(price, list(days)) for price, days in itertools.groupby(sorted(points), points.get)]
        for at, (price, days) in enumerate(groups):
            end = groups[at + 1][1][0] - datetime.timedelta(1) if at + 1 < len(groups) else None
            out.append((*series, "USD", days[0], end, price, len(days)))
    return sorted(map(repr, out))


def test_price_periods_do_not_depend_on_the_order_of_days(spark, scratch):
    random_ = random.Random(4)
    days = [datetime.date(2024, 2, 26) + datetime.timedelta(k) for k in range(7)]
    prices = {(f"c{k}", "paper", "x", "retail", "foil"): {d: float(random_.randint(1, 2)) for d in days if random_.random() < 0.8} for k in range(40)}
    leaves = spark.createDataFrame([(*s, d, p, "USD") for s, points in prices.items() for d, p in points.items()]
                                   + [("c0", "paper", "other", "retail", "foil", days[0], None, "USD")], LEAVES).coalesce(2)
    found = lambda table: sorted(repr(tuple(r)) for r in histories.price_changes(table).collect())
    assert found(histories.load_price_history(_wh(spark, scratch), leaves)) == brute(prices)
    shuffled = random_.sample(days, len(days))
    for name, order in (("forward", days), ("mixed", shuffled + shuffled[:1])):
        wh = _wh(spark, os.path.join(scratch, name))
        for day in order:
            stored = histories.add_price_date(wh, leaves, day.isoformat())
        assert found(stored) == brute(prices)
