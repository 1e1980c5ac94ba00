"""Message codec and audits."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.operators import messages as msg


def test_decode_reasons(spark):
    values = ["7|20|4.0", " 7 | 20 | 4.5 ", "bad", "", "a|b|c", "1|2|3|4", "1|2|", "1|x|3.0", "1|2|3.25"]
    df = spark.createDataFrame([(v, "t", 0, i) for i, v in enumerate(values)],
                               "value string, topic string, partition int, offset long")
    got = {r["value"]: (r["status"], r["reason"], r["user_id"], r["movie_id"], r["rating"])
           for r in msg.decode_messages(df).collect()}
    assert got["7|20|4.0"] == ("ok", None, 7, 20, 4.0)
    assert got[" 7 | 20 | 4.5 "] == ("ok", None, 7, 20, 4.5)
    assert got["bad"][:2] == ("invalid", "fields")
    assert got[""][:2] == ("invalid", "fields")
    assert got["a|b|c"][:2] == ("invalid", "user_id")
    assert got["1|2|3|4"][:2] == ("invalid", "fields")
    assert got["1|2|"][:2] == ("invalid", "rating")
    assert got["1|x|3.0"][:2] == ("invalid", "movie_id")
    assert got["1|2|3.25"] == ("ok", None, 1, 2, 3.25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), st.integers(0, 2**31 - 1),
                          st.sampled_from([0.5, 1.0, 4.5, 5.0, 3.25, -1.0, 10.0, 45.0])), min_size=1, max_size=20))
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    encoded = msg.encode_ratings(df).selectExpr("key", "value", "'t' AS topic", "0 AS partition", "0L AS offset")
    back = sorted((r["user_id"], r["movie_id"], r["rating"]) for r in msg.decode_messages(encoded).collect())
    assert back == sorted(rows)
    assert all(r["key"] == r["value"].split("|")[0] for r in encoded.collect())


def test_delivery_report(spark):
    rows = [("t", 0, 0), ("t", 0, 0), ("t", 0, 1), ("t", 0, 4), ("t", 1, 7)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = {r["partition"]: r for r in msg.delivery_report(df).collect()}
    assert (got[0]["n_rows"], got[0]["n_messages"], got[0]["n_redelivered"], got[0]["n_missing"]) == (4, 3, 1, 2)
    assert (got[1]["n_rows"], got[1]["n_missing"]) == (1, 0)
