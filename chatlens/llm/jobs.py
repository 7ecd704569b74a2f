"""Ready-to-run jobs: each applies one operator to a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import (byte_bpe, lexical, packing, pseudonyms, quality, resampling, sentence_pieces,
                          shingle_join, token_counts, top_k, warc, word_tokens)
from chatlens.llm.frames import landed, tokenizer_file
from chatlens.session import new_work_dir

HELD_OUT = "pmod(crc32(encode(cast(doc_id as string), 'utf-8')), 5) = 0"
GOOD_ENOUGH = 0.3  # documents with a lower quality score are rejected
PSEUDONYM_KEY = b"set a secret key of your own"


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(landed(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded.drop("text"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    documents = landed(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return pack_table(landed(spark, folder, "documents").select("doc_id", "text"))


def pack_table(documents: DataFrame) -> DataFrame:
    tokens = word_tokens.tokenize(documents, tokenizer_file("word_bpe_49k.json"), end_id=2)
    pieces = packing.packed_pieces(tokens.drop("text"))
    return pieces.select("doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"),
                         F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")


def score_quality(documents: DataFrame, landed_documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, learned from labels of the documents that are not held out."""
    sample = quality.sample_labels(labels.where(f"not ({HELD_OUT})"), "quality", "doc_id")
    labelled = landed_documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded
    model = quality.fit(labelled, "text", "quality", "doc_id")
    return quality.score(documents, model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    documents = landed(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, documents, landed(spark, folder, "labels"))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 5-word shingles are at least 75 % the same."""
    return shingle_join.near_duplicates(landed(spark, folder, "documents").select("doc_id", "text"), "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(landed(spark, folder, "pages"), archives)
    page = warc.RECORD_ID.format("")
    return warc.read_archives(spark, archives).select(
        F.replace("record_id", F.lit(page)).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.replace("refers_to", F.lit(page)).cast("long").alias("refers_to"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    documents = landed(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, PSEUDONYM_KEY)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = top_k.whole_vectors(landed(spark, folder, "embeddings").select("vec_id", "embedding"), 64, "embedding")
    found = top_k.search(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "embedding", 20)
    return found.withColumnRenamed("candidate_id", "vec_id").select("query_id", "rank", "vec_id", "score")


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into sentence pieces, decode them, and give digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(landed(spark, folder, "documents").select("doc_id", "text"), model)
    return sentence_pieces.decode(encoded.drop("text"), model).select(
        "doc_id", "n_tokens", F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical.search(landed(spark, folder, "documents"), landed(spark, folder, "benchmark"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.resample(landed(spark, folder, "documents"), landed(spark, folder, "benchmark"))
