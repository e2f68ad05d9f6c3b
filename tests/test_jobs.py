"""Warehouse jobs: reject budgets, write-once landing, day reloads, locks, reruns."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import QualityCheckError
from starloom.plans import card_feeds, card_jobs, cards, music_jobs
from starloom.session import RunInProgressError, exclusive_run
from starloom.sinks import Warehouse, TableMissingError, land_snapshot_once, write_jsonl_gzip
from starloom.sources import read_table


def _wh(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"), suffix="_" + uuid.uuid4().hex[:8])


def _price_csv(path, good, bad):
    os.makedirs(path, exist_ok=True)
    lines = ["card_id,online_paper,store,price_type,card_type,dt,price,currency"]
    lines += [f"u{i},paper,tcgplayer,retail,normal,2024-03-01,{i}.5,USD" for i in range(good)]
    lines += [f"u{i},paper,tcgplayer,retail,normal,not-a-date,1.0,USD" for i in range(bad)]
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_reject_budget(spark, scratch):
    wh = _wh(spark, scratch)
    card_jobs.reset_cards(wh)
    ok_path, bad_path = os.path.join(scratch, "ok"), os.path.join(scratch, "bad")
    _price_csv(ok_path, good=5, bad=99)
    staged, rejected = card_jobs.stage_prices(wh, ok_path)
    assert (staged.count(), rejected) == (5, 99)
    _price_csv(bad_path, good=3, bad=100)
    with pytest.raises(card_feeds.FeedRejectedError):
        card_jobs.stage_prices(wh, bad_path)
    assert wh.read(card_jobs.NS, "staging_prices").count() == 5


def test_staging_needs_its_table(spark, scratch, data_dir):
    wh = _wh(spark, scratch)
    with pytest.raises(TableMissingError):
        music_jobs.stage_events(wh, read_table(spark, os.path.join(data_dir, "sf0.001"), "play_log"))


def test_snapshot_is_landed_once_and_incomplete_ones_are_redone(spark, scratch):
    path = os.path.join(scratch, "snap")
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert land_snapshot_once(df, path, write_jsonl_gzip)
    assert not land_snapshot_once(df, path, write_jsonl_gzip)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert land_snapshot_once(df, path, write_jsonl_gzip)
    assert spark.read.json(path).count() == 1
    text = spark.read.text(path).first().value
    assert '"b":null' in text


def test_day_reload_with_empty_batch_keeps_other_days(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    wh = _wh(spark, scratch)
    card_jobs.reset_cards(wh)
    cat, prints, feed = (read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed"))
    fact = cards.prices_fact(cards.price_leaves(feed), cards.crosswalk(cards.printings(prints), cat))
    wh.replace_partitions(card_jobs.NS, "prices", fact)
    before = fact.where(F.col("dt") != F.lit("2024-03-15").cast("date")).count()
    out = card_jobs.replace_price_day(wh, fact.where("false"), "2024-03-15")
    assert out.where(F.col("dt") == F.lit("2024-03-15").cast("date")).count() == 0
    assert out.count() == before > 0


def test_backfill_rerun_adds_nothing(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed")}
    wh = _wh(spark, scratch)
    first = sorted(map(tuple, card_jobs.backfill(wh, tables, "2024-03-31", scratch).collect()))
    again = sorted(map(tuple, card_jobs.backfill(wh, tables, "2024-03-31", scratch).collect()))
    assert first == again and len(first) > 0


def test_daily_runs_keep_other_days(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed")}
    wh = _wh(spark, scratch)
    d1 = sorted(map(tuple, card_jobs.run_daily(wh, tables, "2024-03-10", "2024-03-31", scratch).collect()))
    card_jobs.run_daily(wh, tables, "2024-03-11", "2024-03-31", scratch)
    d1_again = sorted(map(tuple, card_jobs.read_day(wh, "2024-03-10").collect()))
    assert d1 == d1_again


@pytest.mark.parametrize("layout", [{}, {"partition_by": ["day"]}, {"bucket_by": ["n"], "sort_by": ["day"], "buckets": 2}])
def test_tables_are_replaced_whole_or_not_at_all(spark, scratch, layout):
    wh = _wh(spark, scratch)
    stored = lambda: sorted(tuple(r) for r in wh.read("music", "kept").select("n", "day").collect())
    wh.replace("music", "kept", spark.createDataFrame([(1, "a")], "n int, day string"), **layout)
    # Fails in its last task, when others have written their files.
    broken = spark.range(0, 3000, 1, 3).select(
        F.col("id").cast("int").alias("n"), F.when(F.col("id") < 2999, "a").otherwise(F.raise_error(F.lit("broken feed"))).alias("day"))
    for _ in range(2):
        with pytest.raises(Exception, match="broken feed"):
            wh.replace("music", "kept", broken, **layout)
        assert stored() == [(1, "a")]
    if "partition_by" in layout:
        with pytest.raises(Exception, match="broken feed"):
            wh.replace_partition("music", "kept", broken, "day", "a")
        assert stored() == [(1, "a")]
    for n in (2, 3, 4):
        old = wh.read("music", "kept")
        wh.replace("music", "kept", old.unionByName(spark.createDataFrame([(n, "b")], "n int, day string")), **layout)
        assert old.count() == n - 1
    wh.append("music", "kept", spark.createDataFrame([(5, "b")], "n int, day string"))
    assert stored() == [(1, "a"), (2, "b"), (3, "b"), (4, "b"), (5, "b")]
    wh.replace("music", "kept", spark.createDataFrame([("new",)], "day string"))
    assert wh.read("music", "kept").collect() == [("new",)]
    wh.clear_history("music", "kept")
    other = wh.path("music", "kept", wh.free_slot("music", "kept"))
    assert spark.read.schema("day string").option("recursiveFileLookup", "true").parquet(other).count() == 0


def test_replaced_partitions(spark, scratch):
    wh = _wh(spark, scratch)
    table = lambda *rows: spark.createDataFrame(list(rows), "n int, day string")
    stored = lambda: sorted(tuple(r) for r in wh.read("music", "days").collect())
    wh.create_table("music", "days", "n int, day string", partition_by=["day"])
    wh.replace_partitions("music", "days", table((1, "a"), (2, "b")))
    wh.replace_partition("music", "days", table((3, "b"), (9, "c")), "day", "b")
    assert stored() == [(1, "a"), (3, "b")]
    wh.replace_partition("music", "days", table((9, "c")), "day", "a")
    assert stored() == [(3, "b")]
    wh.replace_partitions("music", "days", table((4, "x y:z"), (5, "c")))
    wh.replace_partitions("music", "days", table((6, "c")), "day", ["b", "x y:z", "c", "new"])
    assert stored() == [(6, "c")]


def test_columns_that_follow_from_others_are_made_where_rows_are_written(spark, scratch):
    wh = _wh(spark, scratch)
    wh.create_table("cards", "days", "n bigint, twice bigint, day string", partition_by=["day"])
    rows = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "n bigint, twice bigint, day string")
    wh.replace_partitions("cards", "days", rows, derived={"twice": F.col("n") * 2})
    assert sorted(tuple(r) for r in wh.read("cards", "days").collect()) == [(1, 2, "a"), (2, 4, "b")]


def test_buckets_get_few_files(spark, scratch):
    wh = _wh(spark, scratch)
    wh.replace("music", "users", spark.range(0, 5000, 1, 7), bucket_by=["id"], sort_by=["id"], buckets=4)
    assert len(wh.read("music", "users").inputFiles()) == 4


def test_each_run_uses_its_own_snapshot_and_uncut_card_values(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed")}
    # A made-up name longer than its staging column, and more artists than the column for their ids holds.
    ids = F.array(*[F.lit(f"00000000-0000-0000-0000-00000000000{i}") for i in range(8)])
    long_name = F.concat("name", F.lit("x" * 300))
    tables["card_catalogue"] = tables["card_catalogue"].withColumns({"artist_ids": ids, "artist": F.lit("Ann & Bob & Cy"), "name": long_name})
    renamed = F.transform("cards", lambda x: F.struct(x["uuid"].alias("uuid"), F.concat(x["name"], F.lit("x" * 300)).alias("name"), x["number"].alias("number")))
    tables["printings_feed"] = tables["printings_feed"].withColumn("cards", renamed)
    later = tables | {"price_feed": tables["price_feed"].limit(1)}
    expected = cards.prices_fact(cards.price_leaves(tables["price_feed"]),
                                 cards.crosswalk(cards.printings(tables["printings_feed"]), tables["card_catalogue"]))
    wh = _wh(spark, scratch)
    card_jobs.run_daily(wh, tables, "2024-03-10", "2024-03-30", scratch)
    card_jobs.prepare_snapshot(wh, later, os.path.join(scratch, "landing"), "2024-03-31")
    found = card_jobs.run_daily(wh, tables, "2024-03-12", "2024-03-30", scratch)
    assert found.count() == expected.where("dt = DATE'2024-03-12'").count() > 0
    assert wh.read(card_jobs.NS, "artists").count() == 3


def test_a_day_follows_the_snapshot_of_its_latest_run(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first = {t: read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed")}
    second = first | {"price_feed": first["price_feed"].where("crc32(uuid) % 2 = 0")}
    wh = _wh(spark, scratch)
    run = lambda tables, snapshot: sorted(map(tuple, card_jobs.run_daily(wh, tables, "2024-03-10", snapshot, scratch).collect()))
    a, b = run(first, "2024-03-30"), run(second, "2024-03-31")
    assert 0 < len(b) < len(a)
    assert run(first, "2024-03-30") == a


def test_bad_records_stay_with_their_feed(spark, scratch):
    """Landed files with records made up for the test, some of them broken."""
    schema = spark.createDataFrame([], "id string, released_at string, cmc double, colors array<string>, life_modifier string, "
                                   "hand_modifier string, legalities struct<standard: string>").schema
    wh = _wh(spark, scratch)
    card_jobs.reset_cards(wh)
    wh.replace("cards", "staging_cards", spark.createDataFrame([], "id string"))
    good = ['{"id":"1","released_at":"2024-01-31","cmc":2.5,"colors":["G"],"life_modifier":"+2","legalities":{"standard":"legal"}}',
            '{"id":"2","released_at":" ","life_modifier":"","hand_modifier":"-1"}', "{}"]
    bad = ["[]", "not json", "", "7", '{"released_at":"2024-02-30"}', '{"released_at":"soon"}', '{"life_modifier":"two"}', '{"hand_modifier":"1.5"}']
    prints = ['u1,"Fire, ""Ice""",12a,ABC', "u2,,,"]
    prices = ["u1,paper,tcgplayer,retail,normal,2024-03-01,1.5,USD", "u1,paper,x,retail,normal,2024-03-01,,"]
    bad_prices = ["u1,paper,tcgplayer,retail,normal,2024-03-01,cheap,USD", "u1,paper,tcgplayer,retail,normal,,1.0,USD", "u1,2024-03-01,1.0"]
    for name, lines in (("cards", good), ("prints", ["card_id,name,collector_number,edition", *prints]), ("prices", prices)):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part-0"), "w") as f:
            f.write("\n".join(lines))
    paths = {"cards": f"{scratch}/cards", "printings": f"{scratch}/prints", "prices": f"{scratch}/prices"}
    feeds = card_feeds.card_feeds(schema)
    # Few columns are enough for this test, so cards keep the read ones.
    shaped = {name: card_feeds.Feed(f.table, f.parse, (lambda rows: rows) if name == "cards" else f.shape) for name, f in feeds.items()}
    staged = {name: card_feeds.stage_feed(wh, shaped[name], paths[name], extra) for name, extra in
              (("cards", bad), ("printings", ["u3,name only"] * 100), ("prices", bad_prices))}
    assert staged == {"cards": (11, 3, 8, True), "printings": (102, 2, 100, False), "prices": (5, 2, 3, True)}
    rows = {r.id: r for r in wh.read("cards", "staging_cards").collect()}
    assert (rows["1"].cmc, rows["1"].colors, rows["1"].legalities.standard, rows["2"].hand_modifier) == (2.5, ["G"], "legal", "-1")
    assert wh.read("cards", "staging_prints").count() == 0
    assert sorted(r.value for r in wh.read("cards", "rejected_cards").collect()) == sorted(bad)
    assert wh.read("cards", "rejected_prints").count() == 100
    assert sorted(r.price or 0 for r in wh.read("cards", "staging_prices").collect()) == [0, 1.5]


def test_lost_and_doubled_prices_are_reported_and_fail_the_backfill(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, base, t) for t in ("card_catalogue", "printings_feed", "price_feed")}
    wh = _wh(spark, scratch)
    fact = card_jobs.backfill(wh, tables, "2024-03-31", scratch)
    good = fact.count()
    day = fact.where("dt = DATE'2024-03-10'")
    one = day.limit(1).collect()[0]
    # Made-up damage: one price of a day is lost, another one stored three times.
    rest = day.where(F.col("prices_id") != one.prices_id)
    other = spark.createDataFrame(rest.limit(1).collect(), rest.schema)
    wh.replace_partition("cards", "prices", rest.unionByName(other).unionByName(other), "dt", "2024-03-10")
    with pytest.raises(QualityCheckError, match="on 2024-03-10$"):
        card_jobs.backfill(wh, tables, "2024-03-31", scratch)
    wrong = wh.read("cards", "price_reconciliation").where("missing + surplus > 0").agg(F.sum("missing"), F.sum("surplus")).first()
    assert tuple(wrong) == (1, 2)
    assert card_jobs.backfill(wh, tables, "2024-03-31", scratch).count() == good


def test_first_seen_rerun_adds_no_dimension_copies(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    cat, log = read_table(spark, base, "song_catalogue"), read_table(spark, base, "play_log")
    wh = _wh(spark, scratch)
    music_jobs.build_star_first_seen(wh, cat, log)
    counts = {t: wh.read(music_jobs.NS, t).count() for t in ("songs", "artists", "users", "time")}
    music_jobs.build_star_first_seen(wh, cat, log)
    assert counts == {t: wh.read(music_jobs.NS, t).count() for t in ("songs", "artists", "users", "time")}


def test_hourly_run_is_exclusive_and_stores_its_report_before_it_fails(spark, scratch, data_dir):
    base = os.path.join(data_dir, "odd")
    cat, log = read_table(spark, base, "song_catalogue"), read_table(spark, base, "play_log")
    wh, runs = _wh(spark, scratch), os.path.join(scratch, "runs")
    music_jobs.reset_music(wh, log, cat)
    with exclusive_run(spark, runs):
        with pytest.raises(RunInProgressError):
            music_jobs.build_star_hourly(wh, cat, log, "2024-04-01T00", runs)
    music_jobs.build_star_hourly(wh, cat, log, "2024-04-01T00", runs)
    without = cat.where("artist_id is null").select("song_id").distinct().count()
    assert wh.read(music_jobs.NS, "songs_set_aside").select("song_id").distinct().count() == without > 0
    assert wh.read(music_jobs.NS, "songs").where("artist_id is null").count() == 0
    # Two made-up versions of one song break its unique key.
    twice = cat.where("artist_id is not null").limit(1).unionByName(cat.where("artist_id is not null").limit(1).withColumn("year", F.lit(1)))
    with pytest.raises(QualityCheckError, match=r"unique\(songs\.song_id\)=1"):
        music_jobs.build_star_hourly(wh, twice, log, "2024-04-01T01", runs)
    failed = wh.read(music_jobs.NS, "load_checks").where("not passed")
    assert [(r.run_hour, r.table_name) for r in failed.collect()] == [("2024-04-01T01", "songs")]


def test_forgotten_users_leave_no_row_in_any_file(spark, scratch, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    cat, log = read_table(spark, base, "song_catalogue"), read_table(spark, base, "play_log")
    tables = ("staging_events", "songplays_hashed", "users", "time")
    contents = lambda wh: [sorted(map(repr, wh.read("music", t).collect())) for t in tables]
    users = [r.user for r in log.where("userId <> ''").groupBy(F.col("userId").cast("long").alias("user")).count().orderBy("count").tail(2)]
    without = _wh(spark, os.path.join(scratch, "without"))
    music_jobs.reset_music(without)
    music_jobs.load_star_hourly(without, cat, log.where(~F.col("userId").isin([str(u) for u in users])), "h")
    wh = _wh(spark, scratch)
    music_jobs.reset_music(wh)
    for _ in range(2):
        music_jobs.load_star_hourly(wh, cat, log, "h")
    music_jobs.forget_users(wh, users[:1])

    def stop(*_):
        raise RuntimeError("stopped")

    # The second user's erasure stops after its first table is written, and is then repeated.
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "clear_history", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            music_jobs.forget_users(wh, users)
    report = {r.table_name: (r.removed, r.kept) for r in music_jobs.forget_users(wh, users).collect()}
    assert report["songplays"][0] == 0 < report["users"][0]
    assert contents(wh) == contents(without)
    for table in tables[:3]:
        files = spark.read.schema("user_id bigint").option("recursiveFileLookup", "true").parquet(os.path.join(wh.root, "music", table))
        assert files.where(F.col("user_id").isin(users)).count() == 0 < files.count()
    assert all(r.removed == 0 for r in music_jobs.forget_users(wh, [*users, -5]).collect())


def test_a_run_that_never_ended_counts_as_dead_after_a_while(spark, scratch):
    with exclusive_run(spark, scratch):
        with pytest.raises(RunInProgressError):
            with exclusive_run(spark, scratch):
                pass
        with exclusive_run(spark, scratch, dead_after_hours=0):
            pass
