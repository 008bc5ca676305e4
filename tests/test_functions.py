"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

from civicpulse.functions.json import decode_string_array
from civicpulse.functions.text import edge_trim
from pyspark.sql import functions as F

from civicpulse.functions import json as J
from civicpulse.functions import text as X
from civicpulse.functions.location import state_codes
from civicpulse.functions.subject import Contender, derive_stance, tag_subject
from civicpulse.functions.time import utc_day_of_month, utc_hour, whole_days_between


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_retweet_markers_and_mentions(spark):
    texts = ["RT @ann: hi @bob", "so RT @a: RT @b: x", "rt @ann: hi", "RT @ann hi",
             "a@b.c @josé @x @x", "RT @ann:", None]
    assert one_col(spark, texts, X.is_retweet) == [True, True, False, False, False, True, False]
    assert one_col(spark, texts, X.retweet_author) == ["ann", "a", None, None, None, "ann", None]
    assert one_col(spark, texts, lambda c: X.tidy_string(X.strip_retweet_markers(c))) == [
        "hi @bob", "so   x", "rt @ann: hi", "RT @ann hi", "a@b.c @josé @x @x", None, None]
    mentions = one_col(spark, texts, lambda c: X.empty_array_to_null(X.extract_mentions(X.strip_retweet_markers(c))))
    assert mentions == [["bob"], None, ["ann"], ["ann"], ["b", "jos", "x", "x"], None, None]


def test_client_name_from_anchor(spark):
    sources = ['<a href="x" rel="nofollow">Twitter for iPhone</a>', "Twitter Web App",
               '<A HREF="x">TweetDeck</A>', None, "<a>two\nlines</a> <a>second</a>", "<a href=x>open"]
    assert one_col(spark, sources, X.client_name) == [
        "Twitter for iPhone", None, None, None, "two\nlines", None]


def test_edge_trim_removes_controls_and_tabs(spark):
    values = ["\t a b \x0b\x01", " x ", "\x00y\x00", "  ", "", None, "inner\tkept"]
    assert one_col(spark, values, X.tidy_string) == ["a b", "x", "y", None, None, None, "inner\tkept"]


def test_json_arrays(spark):
    values = ['["a","b"]', '["Debate2028"', "[a,b]", "[]", None, '["é"]']
    assert one_col(spark, values, J.decode_string_array) == [["a", "b"], None, None, [], None, ["é"]]
    valid = one_col(spark, ['["a","b"]', "[]", '["a",1]', '["a",null]', "{}", '"x"', "[a]", None],
                    J.is_string_array_json)
    assert valid == [True, True, False, False, False, False, False, None]
    df = spark.createDataFrame([(["a", "é"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(J.encode_string_array("v")).collect()] == ['["a","é"]', None, None]


def test_first_exact_part_gives_the_state(spark):
    rows = [("CA", "CA"), ("New York", "NY"), ("PA", "PA"), ("Washington", "WA"), ("LA", "LA"), ("District of Columbia", "DC"), ("Texas", "TX")]
    # Far more aliases than there are states must change nothing.
    many = spark.range(200_001).selectExpr("concat('place ', id) AS alias", "'XX' AS code")
    aliases = spark.createDataFrame(rows, "alias string, code string").union(many)
    want = {"CA": "CA", "Albany, New York": "NY", "\tPA ,USA": "PA", "Washington, DC": "WA", "LA, CA": "LA",
            "District of Columbia": "DC", "Nowhere, Texas\u3000": "TX"}
    places = [(p,) for p in (*want, "CA", "DC", "texas", "Austin TX", "", None)]
    assert dict(map(tuple, state_codes(spark.createDataFrame(places, "location string"), aliases).collect())) == want


def test_tag_subject_handles_first_then_keywords(spark):
    # Invented contenders and posts, made up for this test.
    people = [Contender("ann", "AnnForUS", ("ann", "smith")), Contender("bo", "BoHQ", ("bo",))]
    rows = [(["AnnForUS"], "@AnnForUS on bo"), (["AnnForUS", "BoHQ"], "x"), (["annforus"], "hi bo"),
            (None, "SMITHERS solo"), (["zed"], "bonus"), (None, "Donald"), (None, None),
            (None, "ann and bo")]
    df = spark.createDataFrame(rows, "mentions array<string>, text string")
    got = [r[0] for r in df.select(tag_subject("mentions", "text", people)).collect()]
    assert got == ["ann", "both", "bo", "ann", "bo", None, None, "both"]


def test_stance_rules(spark):
    people = [Contender("ann", "A", ()), Contender("bo", "B", ())]
    rows = [("positive", "ann"), ("negative", "ann"), ("positive", "bo"), ("negative", "bo"), ("neutral", "bo")]
    df = spark.createDataFrame(rows, "s string, subj string")
    got = [r[0] for r in df.select(derive_stance("s", "subj", people)).collect()]
    assert got == ["ann", "bo", "bo", "ann", "neutral"]


def test_clean_text_and_blank(spark):
    texts = ["@Ann  #Vote\nnow https://x.y/z", "see http://x.y", "https://x.y/joe", "@ #", None, "use https now"]
    cleaned = one_col(spark, texts, X.clean_text)
    assert cleaned == ["Ann Vote now ", "see http://x.y", "", " ", None, "use https now"]
    assert one_col(spark, cleaned, X.has_content) == [True, True, False, False, False, True]


def test_tokens_strip_edge_punctuation(spark):
    got = one_col(spark, ["Hello, world!! (ok) -- isn't it?", "  ", None], X.tokens)
    assert got == [["Hello", "world", "ok", "isn't", "it"], [], None]


def test_utc_fields_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2028-10-01 02:30:00",)], "s string").select(
            F.to_timestamp(F.lit("2028-10-01T02:30:00Z")).alias("ts"))
        row = df.select(utc_day_of_month("ts"), utc_hour("ts"),
                        whole_days_between(F.col("ts"), F.col("ts") + F.expr("INTERVAL 47 HOURS"))).first()
        assert tuple(row) == (1, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_arrays_end_with_the_text(spark):
    rows = [('["a"]x', None), ('["a","b"]]', None), ("['a']", None), (' ["a", "b]"] ', ["a", "b]"]), ("[]", [])]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    assert [r[0] for r in df.select(decode_string_array("t")).collect()] == [r[1] for r in rows]


def test_edge_trim_keeps_a_space_before_a_line_separator(spark):
    df = spark.createDataFrame([("abc  ",), (" abc \x85",), ("\tabc \n",)], "t string")
    assert [r[0] for r in df.select(edge_trim("t")).collect()] == ["abc  ", "abc \x85", "abc"]
