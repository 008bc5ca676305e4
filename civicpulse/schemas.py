"""Fixed schemas of the tables the engine reads and writes.

Schemas are declared, never inferred: a scan of daily exports must agree on
types whatever the first file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw collected records, as the collector delivers them (16 columns), plus the
# collection time that the daily file name carries.
RAW_FIELDS = [
    ("tweet_id", T.StringType()),
    ("created_at", T.TimestampType()),
    ("user_id_str", T.StringType()),
    ("text", T.StringType()),
    ("hashtags", T.StringType()),
    ("retweet_count", T.LongType()),
    ("favorite_count", T.LongType()),
    ("in_reply_to_screen_name", T.StringType()),
    ("source", T.StringType()),
    ("retweeted", T.BooleanType()),
    ("lang", T.StringType()),
    ("location", T.StringType()),
    ("place_name", T.StringType()),
    ("place_lat", T.StringType()),
    ("place_lon", T.StringType()),
    ("screen_name", T.StringType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_SCHEMA_COLLECTED = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("collected_at", T.TimestampType(), True)]
)

STRING_ARRAY = T.ArrayType(T.StringType(), True)

# Normalised posts: one row per collected record.
POST_FIELDS = [
    ("tweet_id", T.StringType()),
    ("text", T.StringType()),
    ("user_id", T.StringType()),
    ("user_name", T.StringType()),
    ("in_reply_to_screen_name", T.StringType()),
    ("created_at", T.TimestampType()),
    ("hashtags", STRING_ARRAY),
    ("retweet_count", T.LongType()),
    ("favorite_count", T.LongType()),
    ("source", T.StringType()),
    ("retweeted", T.BooleanType()),
    ("lang", T.StringType()),
    ("location", T.StringType()),
    ("rt_from", T.StringType()),
    ("mentions", STRING_ARRAY),
]
POST_COLUMNS = [n for n, _ in POST_FIELDS]
POSTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POST_FIELDS])

# Posts as stored in the exchange CSV dialect: arrays travel as JSON text.
POSTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if isinstance(t, T.ArrayType) else t, True)
        for n, t in POST_FIELDS
    ]
)

# Timelines of the contender accounts: the posts columns, arrays as JSON text.
TIMELINE_STORED_SCHEMA = POSTS_CSV_SCHEMA

# Scored posts: English posts about exactly one contender.
SCORED_FIELDS = [
    ("tweet_id", T.StringType()),
    ("text", T.StringType()),
    ("user_id", T.StringType()),
    ("subject", T.StringType()),
    ("sentiment_score", T.FloatType()),
    ("sentiment", T.StringType()),
    ("stance", T.StringType()),
    ("location", T.StringType()),
    ("created_at", T.TimestampType()),
]
SCORED_COLUMNS = [n for n, _ in SCORED_FIELDS]
SCORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SCORED_FIELDS])
