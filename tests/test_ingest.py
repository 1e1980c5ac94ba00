"""Raw export lines: header, dropped, rejected and loaded rows."""

from __future__ import annotations

import pytest

from cinerank.sources import ingest


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


LINKS = [
    ("movieId,imdbId,tmdbId", "header", None),
    ("1,0012345,77", "ok", (1, 12345, 77)),
    ("2,0012346,", "dropped", None),
    ("3,,78", "rejected", None),
    ("4,5, N/A", "rejected", None),
    ("5, 6 ,7 ,extra", "ok", (5, 6, 7)),
    ("", "rejected", None),
]


@pytest.mark.parametrize("line,status,row", LINKS)
def test_links(spark, line, status, row):
    got = ingest.classify_link_lines(lines(spark, line)).first()
    assert got["status"] == status
    if row:
        assert (got["movie_id"], got["imdb_id"], got["tmdb_id"]) == row


MOVIES = [
    ('2,"Harbor, The (1998)",Drama', "ok", "Harbor, The (1998)", "Drama"),
    ('3,"The ""Big"" One, Again (2001)",Action', "ok", 'The "Big" One, Again (2001)', "Action"),
    ("4,Été (1990),(no genres listed)", "ok", "Été (1990)", "(no genres listed)"),
    ('6 , "Padded" ,Drama|War\r', "ok", "Padded", "Drama|War"),
    ("7,Title With Trailing Space ,Comedy", "ok", "Title With Trailing Space", "Comedy"),
    ('5,"Never closed (1999),Drama', "rejected", None, None),
    ("x5,A,B", "rejected", None, None),
    ("8,Two fields", "rejected", None, None),
    ("", "rejected", None, None),
    ("movieId,title,genres", "header", None, None),
    ("9,Ends in comma,", "dropped", None, None),
]


@pytest.mark.parametrize("line,status,title,genres", MOVIES)
def test_movies(spark, line, status, title, genres):
    got = ingest.classify_movie_lines(lines(spark, line)).first()
    assert got["status"] == status
    if status == "ok":
        assert (got["title"], got["genres"]) == (title, genres)


RATINGS = [
    ("userId,movieId,rating,timestamp", "header", None, None),
    (" USERID , movieid,Rating,timestamp\r", "header", None, None),
    ("7, 20 , 4.5 ,1400000000", "ok", None, (7, 20, 4.5, 1400000000)),
    ("7,21,good,1400000000", "rejected", "rating", None),
    ("7,22,3.0,4102444800", "ok", None, (7, 22, 3.0, 4102444800)),
    ("7,23,4.50,1400000000\r", "ok", None, (7, 23, 4.5, 1400000000)),
    ("7,24,3.0,", "dropped", None, None),
    ("7,25,3.0,1,extra", "ok", None, (7, 25, 3.0, 1)),
    ("x,25,3.0,1", "rejected", "user_id", None),
    ("7,,3.0,1", "rejected", "movie_id", None),
    ("7,25,3.0", "rejected", "ts", None),
    ("", "rejected", "user_id", None),
]


@pytest.mark.parametrize("line,status,reason,row", RATINGS)
def test_ratings(spark, line, status, reason, row):
    got = ingest.classify_rating_lines(lines(spark, line)).first()
    assert (got["status"], got["reason"]) == (status, reason)
    if row:
        assert (got["user_id"], got["movie_id"], got["rating"], got["ts"]) == row


TAGS = [
    ('7,20,"dark,funny",1400000000', "darkfunny"),
    ('7,21,"say ""hi""",1400000001', "say hi"),
    ("7,22,,1400000002", ""),
    ("7,23,1400000003", ""),
    ("7,24,“a,b”,1400000004", "“ab”"),
    ("7,25,slow, quiet,1400000005", "slow quiet"),
    ("7,26,  Mixed Case  ,1400000006", "Mixed Case"),
]


@pytest.mark.parametrize("line,tag", TAGS)
def test_tags(spark, line, tag):
    got = ingest.classify_tag_lines(lines(spark, line)).first()
    assert got["status"] == "ok"
    assert got["tag"] == tag


def test_tag_repair_is_idempotent(spark):
    from pyspark.sql import functions as F
    df = lines(spark, '7,20,"dark,funny",1', "7,20", "a", "1,2,x,y,z,3", 'q,"w",e"e,r')
    once = df.select(ingest.repair_tag_line(F.col("value")).alias("value"))
    twice = once.select(ingest.repair_tag_line(F.col("value")).alias("value"))
    assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in twice.collect())
    assert all(r[0].count(",") >= 3 for r in once.collect())


def test_every_line_has_one_status(spark, small_tables):
    from cinerank.plans.ingest_jobs import load_catalog_files
    report = {r["source"]: r for r in load_catalog_files(spark, small_tables).collect()}
    assert set(report) == {"links", "movies", "ratings", "tags"}
    for r in report.values():
        assert r["n_lines"] == r["n_header"] + r["n_dropped"] + r["n_rejected"] + r["n_loaded"]


def test_very_long_fields_are_parsed(spark):
    from pyspark.sql import functions as F

    from cinerank.functions.lines import csv_fields, is_well_quoted
    long = "x" * 100_000
    lines = [f'1,"{long}, ""a""",Drama', f'2,"{long},Drama', "," * 50_000]
    rows = spark.createDataFrame([(x,) for x in lines], "value string") \
        .select(is_well_quoted(F.col("value")).alias("ok"), csv_fields(F.col("value")).alias("fields")).collect()
    assert [r["ok"] for r in rows] == [True, False, True]
    assert rows[0]["fields"] == ["1", f'{long}, "a"', "Drama"] and len(rows[2]["fields"]) == 50_001
