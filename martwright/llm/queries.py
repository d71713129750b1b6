"""Queries that run each corpus operator, with its production settings, on a full table in a Parquet folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Large outputs such as token ids are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.attention import AttentionModel
from martwright.llm.byte_pairs import encode_and_decode
from martwright.llm.hamming_search import find_nearest_codes, binary_quantize
from martwright.llm.lines import drop_repeated_lines
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.packing import tokenize_and_split, pack_pieces
from martwright.llm.pseudonyms import pseudonymise
from martwright.llm.quality import THRESHOLD, fit_quality_model, score_quality
from martwright.llm.simhash import to_hex
from martwright.llm.substrings import remove_repeated_substrings
from martwright.llm.token_counts import count_tokens
from martwright.llm.vocabularies import ID_TYPE, vocabulary_path
from martwright.operators.sizes import spread

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 512
NUM_NEIGHBOURS = 10

# Spark redacts config values whose keys contain "secret". The default secret is public and offers no protection.
SECRET_SETTING = "spark.martwright.pseudonyms.secret"
DEMO_SECRET = "for trial runs only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning if its file layout would leave most cores idle."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, folder: str) -> AttentionModel:
    """Train the quality model on the labels in ``folder``, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def pseudonymise_with_session_secret(docs: DataFrame) -> DataFrame:
    """Pseudonymise documents using the secret from the session config."""
    return update_char_counts(
        pseudonymise(docs, docs.sparkSession.conf.get(SECRET_SETTING, DEMO_SECRET))
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document and split its token ids into pieces that fit a 4,096-token sequence."""
    return tokenize_and_split(
        docs, vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece with the CRC-32 of its token ids and its position in a 4,096-token sequence."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance 2.
    """
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for packing documents, splitting longer ones, into the fewest 4,096-token sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_quality(docs, train_quality_model(docs, folder))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document.

    Return each document's word count, number of removed words and the SHA-256 of the remaining text.
    """
    normalised_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(removed, 0L, (words, span) -> words + span.end - span.start) AS n_removed"
        ),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours, by Hamming distance of sign bits, of each vector with an id divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(
        codes, codes.filter("id % 100 = 0"), NUM_NEIGHBOURS
    ).withColumnRenamed("neighbour_id", "vec_id")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), vocabulary_path(BYTE_PAIR_RANKS)
    ).selectExpr(
        "doc_id",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise emails, IP addresses, dates, card numbers, IBANs, phone numbers and SSNs in all documents."""
    return pseudonymise_with_session_secret(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents, removing lines within edit distance 1 of an earlier line."""
    return update_char_counts(
        drop_repeated_lines(read_table(spark, folder, "documents"))
    )
