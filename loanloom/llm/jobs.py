"""Jobs that apply each corpus operator to a table in a directory of `<table>.parquet` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import (
    exact_dedup,
    language_id,
    neighbours,
    packing,
    sentence_pieces,
    simhash,
    substring_dedup,
    token_records,
    toxicity,
    warc,
)
from loanloom.llm.piece_model import PieceModel
from loanloom.llm.tokenization import ID_TYPE, Vocabulary, resolve_vocabulary_path
from loanloom.session import create_temp_folder

SEQUENCE_TOKENS = 2048


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_duplicates(docs, keep="largest", ignore_case=True).drop(
        "variant"
    )


def token_record_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    vocabulary = Vocabulary.load(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    records_dir = output_dir or create_temp_folder(spark, "tokens")
    token_records.write_records(
        read_table(spark, data_dir, "documents"), records_dir, vocabulary
    )
    return token_records.read_records(spark, records_dir).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and report whether decoding restores its text."""
    model = PieceModel.load(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    dictionaries = language_id.fit_dictionaries(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and hash the remaining text."""
    cleaned = substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    text = F.coalesce("cleaned.text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "cleaned.n_words", "cleaned.n_removed", digest)


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, every: int = 50, count: int = 5
) -> DataFrame:
    """Find the `count` nearest neighbours of each embedding whose id is a multiple of `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, count
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back record metadata."""
    archive_dir = output_dir or create_temp_folder(spark, "crawl")
    files = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(files, with_payloads=False).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "is_intact",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few training sequences as possible, splitting only oversized ones."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(
        build_training_chunks(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components by SimHash Hamming distance of at most 2."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


JOBS = (
    exact_copies,
    token_record_round_trip,
    sentence_piece_ids,
    document_languages,
    toxicity_scores,
    repeated_passages,
    similar_embeddings,
    web_archive_round_trip,
    packed_sequences,
    near_copies,
)


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, with `ids` and their CRC-32."""
    vocabulary = Vocabulary.load(
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    chunks = packing.tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic evaluation fold based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
