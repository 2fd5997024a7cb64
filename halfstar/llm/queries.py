"""Table-level queries for the corpus operators, taking a Spark session and an input folder.

The folder contains `documents`, `embeddings`, `pages` and `conversations` as Parquet. Outputs that
would be as large as the corpus, such as token ids, are reported as digests.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from halfstar.llm import byte_bpe, language, packing, phrases, quality, trie_bpe, urls
from halfstar.llm.conversation_trie import build_trie, add_end_digests
from halfstar.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from halfstar.llm.fixity import audit_replicas
from halfstar.llm.frames import use_small_batches
from halfstar.llm.jaccard import jaccard_components
from halfstar.llm.line_chunks import remove_repeated_chunks
from halfstar.llm.segments import SimilarityConfig
from halfstar.llm.warc import read_ranges
from halfstar.session import run_concurrently, create_small_df

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
MERGE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
LANGUAGE_FOLDS = 5
COLLOCATIONS_PER_LANGUAGE = 2000

# Explicit site rules as (action, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Blocklist for pages that match no site rule: adult, gambling and spam sites, ads and trackers.
BLOCKED_PATTERNS = (
    "||adult^",
    "^porn^",
    "^xxx^",
    "^casino^",
    "||poker^",
    "||betting^",
    "^viagra^",
    "||spam^",
    "||cheap-",
    "||ads^",
    "||adserver^",
    "||tracker.",
    "/banners/*.gif^",
    "/wp-login.php^",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in `folder`."""
    use_small_batches(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env var."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_chunks(documents).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_removed_chunks"),
        removed_bytes.alias("n_removed_bytes"),
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = read_table(spark, folder, "documents")
    return jaccard_components(
        documents, similarity=SimilarityConfig(width=3, percent=90)
    )


def encode_and_decode(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash the ids and the decoded text."""
    ranks = byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(documents, ranks).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its matching site `rule`, falling back to a URL `pattern`."""
    sites = create_small_df(
        spark, SITE_RULES, "action string, host string, path string"
    )
    pattern_rows = [("block", pattern) for pattern in BLOCKED_PATTERNS]
    patterns = create_small_df(spark, pattern_rows, "action string, pattern string")
    rules = urls.site_rules(sites).union(urls.pattern_rules(patterns))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_site_rule = col("priority") >= urls.SITE_PRIORITY
    return urls.filter_urls(pages, rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, keeping the first per cluster.

    `recall` is the minimum measured across all audits of the search against brute force.
    """
    embeddings = read_table(spark, folder, "embeddings")
    clusters, audits = find_near_duplicate_vectors(
        embeddings, search=SearchConfig(threshold=0.9)
    )
    return clusters.withColumn(
        "recall", lit(audits.agg(F.min("recall")).first()[0]).cast("double")
    )


def audit_archives(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Compare web archives across replicas, given as names and folders, and locate any corruption.

    The correct version is chosen by majority vote; ties go to the replica listed first.
    """
    ranges = run_concurrently(
        spark, [partial(read_ranges, spark, path) for path in replicas.values()]
    )
    return audit_replicas(dict(zip(replicas, ranges)))


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of word-level token ids that fit a sequence, with checksums."""
    tokenizer_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenise_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack the documents' token chunks into as few sequences as possible."""
    chunks = token_pieces(read_table(spark, folder, "documents"), tokenizer_dir)
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and accept documents close to the references fitted on the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(documents, quality.fit_references(documents)).drop(
        "text", "lang"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit language prototypes on 80% of the documents and predict every document's language."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    prototypes = language.fit_prototypes(documents.filter(fold != 0))
    predictions = language.identify_language(documents.drop("lang"), prototypes)
    return predictions.select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each language's frequent phrases of 2 to 5 words by association score."""
    documents = read_table(spark, folder, "documents")
    frequent = phrases.mine_frequent_phrases(
        documents, phrases.MiningConfig(min_count=100, max_words=5)
    )
    scored = phrases.score_collocations(frequent).drop("cut")
    return phrases.top_k_collocations(scored, COLLOCATIONS_PER_LANGUAGE)


def encode_by_shared_prefixes(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through trie-based BPE, and hash the ids and the decoded text."""
    vocabulary = trie_bpe.read_vocabulary(
        resolve_vocabulary_path(MERGE_VOCABULARY, tokenizer_dir)
    )
    documents = read_table(spark, folder, "documents")
    encoded = documents.select(
        "doc_id", trie_bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(trie_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the prefix trie with a digest of the conversations that end there."""
    return add_end_digests(build_trie(turns, conversations)).drop("node_id")


def find_shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Report shared conversation prefixes and how much text deduplicating them would save."""
    return describe_prefixes(read_table(spark, folder, "conversations"))
