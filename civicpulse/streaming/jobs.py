"""Structured Streaming jobs over raw collection files as they land.

Raw records arrive as Parquet files in a landing folder; a record may have been written
days before it is collected. A job handles each micro-batch with the same code as the batch
reports and writes what it derives to a folder of that batch's own. A batch repeated after a
failure replaces its folder, so no row is lost or counted twice.

Posts and scored posts are stored as they are. The reports store sums, which their ``read_*``
function adds up from a few folders: a late record changes its hour whenever it arrives, and
no state has to be kept in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.location import state_codes, with_state
from civicpulse.functions.subject import Contender, load_contenders
from civicpulse.functions.time import utc_date
from civicpulse.operators import election
from civicpulse.operators.activity import explode_values, top_k_per_group
from civicpulse.operators.normalize import normalize_posts, normalize_records
from civicpulse.operators.sentiment import enrich_sentiment
from civicpulse.schemas import RAW_SCHEMA_COLLECTED, SCORED_COLUMNS
from civicpulse.sources.tables import read_table
from civicpulse.streaming.sums import Merge, read_total, store_sums

BATCH = "batch"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str, name: str) -> "StreamPaths":
        return cls(f"{root}/{name}/checkpoint", f"{root}/{name}/output")


@dataclass
class Dimensions:
    """The tables that a stream is joined with."""

    aliases: DataFrame
    contenders: list[Contender]
    lexicon: DataFrame
    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables: str) -> "Dimensions":
        return cls(
            read_table(spark, tables, "state_aliases"),
            load_contenders(read_table(spark, tables, "contenders")),
            read_table(spark, tables, "tone_lexicon"),
            read_table(spark, tables, "state_weights"),
        )

    def posts(self, raw: DataFrame) -> DataFrame:
        return normalize_posts(raw, state_codes(raw, self.aliases))

    def scored(self, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        scored = enrich_sentiment(normalize_records(raw, keep), self.contenders, self.lexicon, ("place", *keep))
        return with_state(scored, state_codes(raw, self.aliases)).select(*SCORED_COLUMNS, *keep)


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Raw records as a stream of the files in ``landing`` and its subfolders, oldest file first."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(RAW_SCHEMA_COLLECTED).options(**options).parquet(landing)


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], paths: StreamPaths, available_now: bool):
    # The result of no records gives the output its columns before anything has landed.
    write(stream.sparkSession.createDataFrame([], RAW_SCHEMA_COLLECTED), -1)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _store(derive: Callable[[DataFrame], DataFrame], stream: DataFrame, paths: StreamPaths, available_now: bool):
    def write(raw: DataFrame, batch: int) -> None:
        derive(raw).write.mode("overwrite").parquet(f"{paths.output}/{BATCH}={batch}")

    return _run(stream, write, paths, available_now)


def read_stored(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All rows that a job has stored."""
    return spark.read.parquet(paths.output).drop(BATCH)


def ingest_stream(stream: DataFrame, dims: Dimensions, paths: StreamPaths, available_now: bool = True):
    """Append normalised posts."""
    return _store(dims.posts, stream, paths, available_now)


def enrich_stream(stream: DataFrame, dims: Dimensions, paths: StreamPaths, available_now: bool = True):
    """Append scored posts."""
    return _store(dims.scored, stream, paths, available_now)


def _sum_up(derive: Callable[[DataFrame], DataFrame], merge: Merge, stream: DataFrame, paths: StreamPaths, available_now: bool):
    def write(raw: DataFrame, batch: int) -> None:
        store_sums(derive(raw), merge, paths.output, batch)

    return _run(stream, write, paths, available_now)


def _by_hour(posts: DataFrame) -> DataFrame:
    start = F.window("created_at", "1 hour")["start"]
    return posts.where(F.col("created_at").isNotNull()).withColumn("window_start", start)


def _add_counts(*keys: str) -> Merge:
    return lambda sums: sums.groupBy(*keys).agg(F.sum("count").alias("count"))


def hourly_counts_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Posts per hour of creation time."""
    return _sum_up(lambda raw: _by_hour(raw).groupBy("window_start").count(), _add_counts("window_start"), stream, paths, available_now)


def read_hourly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_total(spark, _add_counts("window_start"), paths.output)


def trending_hashtags_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Uses of each hashtag per hour of creation time."""

    def derive(raw: DataFrame) -> DataFrame:
        tags = explode_values(_by_hour(normalize_records(raw)), "hashtags", "hashtag", "window_start")
        return tags.groupBy("window_start", "hashtag").count()

    return _sum_up(derive, _add_counts("window_start", "hashtag"), stream, paths, available_now)


def read_trending_hashtags(spark: SparkSession, paths: StreamPaths, k: int = 3) -> DataFrame:
    """The ``k`` most used hashtags of each hour."""
    uses = read_total(spark, _add_counts("window_start", "hashtag"), paths.output)
    return top_k_per_group(uses, ["window_start"], k, F.desc("count"), F.asc("hashtag"))


def _add_scores(sums: DataFrame) -> DataFrame:
    total = F.sum("total").cast("decimal(38,4)")
    return sums.groupBy("window_start", "subject").agg(F.sum("posts").alias("posts"), total.alias("total"))


def sentiment_by_hour_stream(stream: DataFrame, dims: Dimensions, paths: StreamPaths, available_now: bool = True):
    """Scored posts and the exact sum of their scores, per hour of creation time and contender."""

    def derive(raw: DataFrame) -> DataFrame:
        total = F.sum(F.col("sentiment_score").cast("decimal(12,4)")).cast("decimal(38,4)")
        return _by_hour(dims.scored(raw)).groupBy("window_start", "subject").agg(F.count("*").alias("posts"), total.alias("total"))

    return _sum_up(derive, _add_scores, stream, paths, available_now)


def read_sentiment_by_hour(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    sums = read_total(spark, _add_scores, paths.output)
    mean = F.col("total").cast("double") / F.col("posts")
    return sums.select("window_start", "subject", "posts", mean.alias("mean_sentiment_score"))


def _add_activity(sums: DataFrame) -> DataFrame:
    return sums.groupBy("user_id").agg(
        F.sum("posts").alias("posts"), F.sum("retweets").alias("retweets"), F.max("last_seen_at").alias("last_seen_at"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
    )


def user_activity_stream(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Posts, retweets, latest post and handles of each user."""

    def derive(raw: DataFrame) -> DataFrame:
        return normalize_records(raw).where("user_id IS NOT NULL").groupBy("user_id").agg(
            F.count("*").alias("posts"), F.count_if("retweeted").alias("retweets"),
            F.max("created_at").alias("last_seen_at"), F.collect_set("user_name").alias("names"),
        )

    return _sum_up(derive, _add_activity, stream, paths, available_now)


def read_user_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_total(spark, _add_activity, paths.output)


def _add_endorsements(sums: DataFrame) -> DataFrame:
    return sums.groupBy("user_id", "stance", "location", "as_of").agg(F.sum("n").alias("n"))


def electoral_tally_stream(stream: DataFrame, dims: Dimensions, paths: StreamPaths, available_now: bool = True):
    """The electoral tally as of the end of every collection date.

    Each batch stores its dates and its endorsements per user, state and date. Then the
    tallies from its earliest date on are made anew, all in one job, so files may land in
    any order.
    """
    spark = stream.sparkSession

    def write(raw: DataFrame, batch: int) -> None:
        as_of = utc_date("collected_at").alias("as_of")
        raw.select(as_of).distinct().write.mode("overwrite").parquet(f"{paths.output}/dates/{BATCH}={batch}")
        positive = election.endorsements(dims.scored(raw, ("collected_at",)), ("collected_at",))
        cells = positive.groupBy("user_id", "stance", "location", as_of).agg(F.count("*").alias("n"))
        store_sums(cells, _add_endorsements, f"{paths.output}/cells", batch)

        known = spark.read.parquet(f"{paths.output}/dates").where(F.col(BATCH) <= batch)
        first = known.where(F.col(BATCH) == batch).agg(F.min("as_of")).first()[0]
        dates = known.where(F.col("as_of") >= F.lit(first)).agg(F.sort_array(F.collect_set("as_of"))).first()[0]
        # Earlier cells count on all these dates alike, so they are summed up first.
        counted_from = F.greatest("as_of", F.lit(first).cast("date")).alias("from")
        history = read_total(spark, _add_endorsements, f"{paths.output}/cells", batch)
        history = history.groupBy("user_id", "stance", "location", counted_from).agg(F.sum("n").alias("n"))
        tally = election.tallies_by_date(history.withColumnRenamed("from", "as_of"), dates, dims.weights, dims.contenders)
        tally.write.mode("overwrite").parquet(f"{paths.output}/tally/{BATCH}={batch}")

    return _run(stream, write, paths, available_now)


def read_tally(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest tally of each date (as_of, candidate, electoral_votes)."""
    tallies = spark.read.parquet(f"{paths.output}/tally")
    latest = tallies.withColumn("latest", F.max(BATCH).over(Window.partitionBy("as_of")))
    return latest.where(F.col(BATCH) == F.col("latest")).select("as_of", "candidate", "electoral_votes")
