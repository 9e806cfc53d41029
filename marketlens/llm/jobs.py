"""Jobs that apply each operator to a whole table.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
the tables, and returns a DataFrame.  Tokenizer files are looked up in
``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    ball_tree,
    bpe,
    exact_index,
    html_text,
    mixing,
    ngram_join,
    slot_table,
    token_files,
    toxicity,
    warc,
    winnowing,
)
from marketlens.session import scratch_path

SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when sources are mixed by weight."""
    return mixing.mixing_plan(_table(spark, root, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def store_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to bit-packed files; position, number and checksum of each as read back."""
    folder = scratch_path(spark, "token-files")
    files = token_files.write_token_files(_table(spark, root, "documents"), folder, _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, then find and read every capture by its URL."""
    pages, folder = _table(spark, root, "pages"), scratch_path(spark, "archive")
    warc.write_archive(pages, folder)
    return warc.read_captures(spark, folder, pages.select("url")).drop("url")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    usable = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.expr("transform(embedding, x -> double(floor(256 * double(x))))")
    vectors = _table(spark, root, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return ball_tree.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, root, "pages"))


def encode_words(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids, in decimal and joined by one space, and of the text decoded from them."""
    encoded = bpe.encode_and_decode(_table(spark, root, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return ngram_join.similar_documents(_table(spark, root, "documents"))


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return slot_table.place(_table(spark, root, "documents"), "doc_id", SHARDS).select("row.doc_id", "slot", "shard")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return scored.select("row.doc_id", "held_out", "score", "predicted")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of exact copies and the document that stays."""
    return exact_index.duplicate_groups(_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in windows of benchmark items, and a digest of these items' ids."""
    found = winnowing.contaminated_spans(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
