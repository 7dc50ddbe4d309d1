"""The corpus operators applied to the tables of a folder, one function per result.

Every function takes (spark, tables_dir) and reads whole tables named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    decontamination,
    embeddings,
    licenses,
    minhash,
    packing,
    pages,
    phrases,
    quality,
    repeats,
    secrets,
    toxicity,
    whitening,
)
from adpulse.sources.tables import read_table

#: Score from which on a document counts as labelled 1.
LEAST_SCORE = 0.3


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether an id belongs to the part of the labels that is kept for measuring."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == fold


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, score and verified overlaps."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _predicted(scored: DataFrame, held: Column) -> DataFrame:
    predicted = (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held.alias("held_out"), "score", predicted)


def quality_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels: doc_id, held_out, score, predicted."""
    held = held_out(F.col("doc_id"), 5, 0)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _predicted(quality.quality_scores(docs, read_table(spark, tables_dir, "labels"), ~held), held)


def toxicity_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels: doc_id, held_out, score, predicted."""
    held = held_out(F.col("doc_id"), 4, 2)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _predicted(toxicity.toxicity_scores(docs, read_table(spark, tables_dir, "labels"), ~held), held)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic spans, all spans, and live-looking ones."""
    found = secrets.secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.BASE],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["copied"])).cast("long").alias("n_live"),
    )


def default_tokenizer() -> str:
    """The tokenizer file ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95: vec_id, n_links, component_id, kept."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, group_id, exact_id, kept."""
    groups = minhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document: doc_id, path, licence, cosine, licence_from.

    Licences are inherited only if the table has a column ``path``; otherwise both paths are null.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = F.col("path") if "path" in docs.columns else F.lit(None)
    return licenses.licences(docs.select("doc_id", path.cast("string").alias("path"), "text"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document and those left without passages of earlier documents, with a digest of the text left."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    left = F.when(F.col("kept_text") == "", 0).otherwise(F.size(F.split("kept_text", " ")))
    return kept.select("doc_id", "n_words", (F.col("n_words") - left).cast("long").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    return pages.main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first four principal components, scaled to unit variance."""
    return whitening.whitened_components(read_table(spark, tables_dir, "embeddings"))
