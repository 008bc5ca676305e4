"""Shared derivations of one folder of input tables.

A ``Corpus`` reads the tables of a folder and derives, lazily, the normalised posts, the
scored posts and the contender timelines that every report starts from. Aliases and
lexicons are joined as tables, whatever their size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from civicpulse.functions.location import state_codes, with_state
from civicpulse.functions.subject import Contender, load_contenders
from civicpulse.operators.normalize import normalize_posts, normalize_records
from civicpulse.operators.sentiment import enrich_sentiment
from civicpulse.operators.timeline import load_timelines
from civicpulse.schemas import SCORED_COLUMNS
from civicpulse.sources.daily import read_daily
from civicpulse.sources.tables import TableSet


class Corpus:
    """``stored`` names a daily table of scored posts; reports then read it and score nothing."""

    def __init__(self, spark: SparkSession, folder: str, stored: str | None = None):
        self.spark = spark
        self.stored = stored
        self.tables = TableSet(spark, folder)

    @cached_property
    def contenders(self) -> list[Contender]:
        return load_contenders(self.tables.contenders)

    def raw(self) -> DataFrame:
        return self.tables.tweet_raw

    def codes(self) -> DataFrame:
        """State codes of the locations in the raw records."""
        return state_codes(self.raw(), self.tables.state_aliases)

    def records(self, raw: DataFrame | None = None) -> DataFrame:
        """Posts without their state, for reports that do not read it."""
        return normalize_records(self.raw() if raw is None else raw)

    def posts(self, keep: tuple[str, ...] = (), raw: DataFrame | None = None) -> DataFrame:
        """Normalised posts over every raw record, or over the given ones of them."""
        return normalize_posts(self.raw() if raw is None else raw, self.codes(), keep)

    def scored(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Scored posts over every raw record, as stored or scored now."""
        if self.stored is not None:
            return read_daily(self.spark, self.stored).select(*SCORED_COLUMNS, *keep)
        scored = enrich_sentiment(self.records(), self.contenders, self.tables.tone_lexicon, ("place", *keep))
        return with_state(scored, self.codes()).select(*SCORED_COLUMNS, *keep)

    def timelines(self) -> DataFrame:
        return load_timelines(self.tables.account_timeline, self.contenders)
