"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of
input tables. Its result is written to the shared folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import bpe_coding, line_quality, mixing, near_duplicates, queries, secret_scan
from civicpulse.llm.storage import stored
from civicpulse.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much."""
    return line_quality.clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as ``document``, with its ``text`` and a ``doc_id`` that no other row has.

    Of rows with the same id and text one is left. Where an id is missing or has several rows,
    a fingerprint of id and text above all usual ids takes its place.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("shared_id"))
    shared = stored(shared, "shared-ids")
    if shared.isEmpty():
        return rows
    same = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    fingerprint = F.xxhash64("doc_id", "text").bitwiseAND(2**62 - 1) + F.lit(2**62)
    several = rows.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("doc_id", fingerprint)
    return rows.join(shared, same, "left_anti").union(stored(several, "shared-id-rows"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id that is unique, if any."""
    rows = with_unique_ids(docs)
    dropped = near_duplicates.near_duplicates(rows).where("NOT kept").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; no document is dropped."""
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model)
    text = secret_scan.masked(F.col("document.text"), F.col("secrets")).alias("text")
    masked = found.select("document", text).select("document.*", F.col("text").alias("masked_text"))
    columns = {"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}
    return masked.select(*(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as their source's target has them read."""
    words = F.regexp_count("text", F.lit(queries.WORD))
    return mixing.training_order(mixing.mix_sources(docs, words, queries.SOURCE_WEIGHTS))


def position_in_files() -> Column:
    """Place of a row in a table written in order: its file's number, then its row there.

    Spark reads large files first, so the order of rows as read is not that of the table.
    """
    name = F.col("_metadata.file_name")
    part, piece = (F.coalesce(F.try_to_number(F.regexp_extract(name, p, 1), F.lit("9999999999")), F.lit(0)).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    return (part * 2**10 + piece) * 2**33 + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, the text that they decode to, and its position in training.

    ``docs`` is a stored table in training order. Positions rise in that order, with gaps.
    """
    return bpe_coding.encode_in_place(docs.withColumn("position", position_in_files()), queries.tokenizer_file())


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``: position, doc_id, ids, text.

    Sort by ``position`` to train in the order of the mix. NULL texts count as empty and go in
    the first stage, rows repeated in full in the second. An empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
