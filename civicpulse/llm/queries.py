"""The operators of this package applied to whole tables, with production parameters.

Each function takes the session and a folder of Parquet tables and returns one row per
document, page or neighbour, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import bpe_coding, collocations, line_quality, mixing, near_duplicates, nearest, repeats, secret_scan, sequence_packing, spelling_variants, token_counts, token_files, warc
from civicpulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_LIMIT = 2048
END_OF_DOCUMENT = 2


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per fixed kind, a digest of those spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model)
    fixed = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.BASE))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = (F.size(F.array_remove(kinds, k)).cast("long") for k in range(len(secret_scan.BASE)))
    counts = ((F.size("secrets") - others).alias(f"n_{name}") for name, others in zip(secret_scan.BASE, counts))
    digest = F.sha2(secret_scan.span_list(fixed), 256).alias("base_sha256")
    return found.select("document.doc_id", *counts, digest, secret_scan.span_list(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a training run takes, in training order."""
    docs = read_table(spark, folder, "documents")
    slim = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    mixed = mixing.mix_sources(slim, F.col("words"), SOURCE_WEIGHTS)
    first = F.get("moments", F.lit(0)).alias("first_moment")
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", first).orderBy("first_moment", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), every=50)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from binary token files: place, length and checksum of their ids."""
    docs = read_table(spark, folder, "documents")
    manifest = token_files.write_token_files(docs, tokenizer_file(), END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, manifest)
    count = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", "start", count, F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from WARC archives, repeated payloads stored once."""
    manifest = warc.write_archives(read_table(spark, folder, "pages"))
    read = warc.read_archives(manifest, payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document and whether it is kept."""
    return line_quality.quality_report(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file(), TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    decoded = bpe_coding.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur elsewhere too."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document by two-word shingles."""
    rules = near_duplicates.NearDuplicateRules(words=2)
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), rules)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of the context length."""
    docs = read_table(spark, folder, "documents")
    pieces = sequence_packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, TOKEN_LIMIT)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.packed(digests, TOKEN_LIMIT)


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the spelling that it is probably a variant of; one in 97 occurrences loses a letter."""
    words = spelling_variants.word_counts(read_table(spark, folder, "documents"), lose_every=97)
    return spelling_variants.spelling_variants(words)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, folder, "documents"))
