"""Card feeds and event CSV parsing on small hand-built inputs."""

import json

from starloom.plans import cards, sessions


def _feed(spark, docs):
    return spark.createDataFrame([(u, json.dumps(d) if not isinstance(d, str) else d) for u, d in docs],
                                 "uuid string, prices string")


def test_price_leaves_currency_and_odd_documents(spark):
    docs = [("u1", {"paper": {"tcgplayer": {"currency": "USD", "retail": {"normal": {"2024-03-01": 1.5,
                                                                                      "2024-03-02": None}},
                                            "buylist": {}},
                              "mystore": {"currency": "GBP", "retail": {"foil": {"2024-03-01": 2.0}}}}}),
            ("u2", "{}"), ("u3", {"mtgo": {}})]
    got = sorted(tuple(r) for r in cards.price_leaves(_feed(spark, docs)).collect())
    assert [(r[2], r[4], str(r[5]), r[6], r[7]) for r in got] == [
        ("mystore", "foil", "2024-03-01", 2.0, None),
        ("tcgplayer", "normal", "2024-03-01", 1.5, "USD"),
        ("tcgplayer", "normal", "2024-03-02", None, "USD"),
    ]
    currencies = {(r.online_paper, r.store): r.currencies for r in cards.store_currencies(_feed(spark, docs)).collect()}
    assert currencies == {("paper", "tcgplayer"): ["USD"], ("paper", "mystore"): ["GBP"]}


def test_printings_skip_empty_editions(spark):
    df = spark.createDataFrame([("AAA", [("p1", " Mor ", "1")]), ("BBB", [])],
                               "edition string, cards array<struct<uuid:string,name:string,number:string>>")
    assert [tuple(r) for r in cards.printings(df).collect()] == [("p1", " Mor ", "1", "AAA")]


def test_one_price_reaches_every_language_of_a_printing(spark):
    cat = spark.createDataFrame([("c-en", "en", "Mor", "1", "aaa"), ("c-de", "de", "MOR ", "1", "aaa"),
                                 ("c-x", "en", "Mor", "2", "aaa")],
                                "id string, lang string, name string, collector_number string, set string")
    prints = spark.createDataFrame([("p1", " mor", "1", "AAA")],
                                   "card_id string, name string, collector_number string, edition string")
    docs = [("p1", {"paper": {"tcgplayer": {"currency": "USD", "retail": {"normal": {"2024-03-01": 3.0}}}}})]
    fact = cards.prices_fact(cards.price_leaves(_feed(spark, docs)), cards.crosswalk(prints, cat))
    got = sorted((r.card_id, r.prices_id) for r in fact.collect())
    assert [g[0] for g in got] == ["c-de", "c-en"]
    assert got[0][1] != got[1][1]


def _lines(spark, lines):
    return spark.createDataFrame([("event_data/2024-03-01-events-000.csv", i, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no int, line string")


HEADER = ("artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,"
          "sessionId,song,status,ts,userId")


def test_event_extract_parses_quotes_and_skips_header_blank_and_artistless_lines(spark):
    # Made-up event lines for the test, including quoted commas and doubled quotes.
    lines = [HEADER,
             '"The ""Big"" Band",Logged In,Ann,F,0,Lee,200.5,free,"Town, ST",PUT,NextSong,1.7e12,41,"Song, A",200,1,7',
             ",Logged In,Ann,F,1,Lee,,free,\"Town, ST\",GET,Home,1.7e12,41,,200,2,7",
             "",
             "Solo,Logged In,,,2,,99.0,paid,,PUT,NextSong,,41,Tune,200,3,"]
    got = [tuple(r) for r in sessions.event_extract(_lines(spark, lines)).collect()]
    assert sorted(got, key=repr) == sorted([
        ('The "Big" Band', "Ann", "F", 0, "Lee", 200.5, "free", "Town, ST", 41, "Song, A", 7),
        ("Solo", None, None, 2, None, 99.0, "paid", None, 41, "Tune", None),
    ], key=repr)


def test_session_tables_keep_the_latest_line_per_key(spark):
    lines = [HEADER,
             "A,Logged In,Ann,F,0,Lee,1.0,free,X,PUT,NextSong,1,5,S1,200,1,7",
             "B,Logged In,Ann,F,0,Lee,2.0,free,X,PUT,NextSong,1,5,S2,200,2,7",
             "C,Logged In,Bo,M,1,Kim,3.0,free,X,PUT,NextSong,1,5,S2,200,3,8"]
    ex = sessions.extract_with_position(_lines(spark, lines))
    assert [tuple(r) for r in sessions.sessions_table(ex).orderBy("item_in_session").collect()] == [
        (5, 0, "B", "S2", 2.0), (5, 1, "C", "S2", 3.0)]
    listeners = sorted(tuple(r) for r in sessions.song_listeners(sessions.music_library_table(ex), "S2").collect())
    assert listeners == [(7, "Ann", "Lee"), (8, "Bo", "Kim")]
