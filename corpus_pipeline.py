"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
but the last preserve their input columns, whatever their names. Every stage processes texts of any
length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from halfstar.llm import jaccard, line_chunks, packing, quality, secret_scan
from halfstar.llm.frames import use_small_batches
from halfstar.llm.queries import SEQUENCE_TOKENS, read_table, token_pieces
from halfstar.llm.segments import SimilarityConfig
from halfstar.sources.scratch import materialize, release

# No stage processes more text at once, so larger batches would only use more Python worker memory.
BATCH_BYTES = 2 << 20


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text length, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or far from every language's reference.

    Null and empty texts count as too short. IDs are ignored, and duplicate rows are treated alike.
    """
    use_small_batches(spark, BATCH_BYTES)
    return quality.drop_low_quality_documents(docs, quality.fit_references(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left blank.

    Null IDs sort last. Null and empty texts are kept, and duplicate rows lose the same lines.
    """
    return _refresh_n_chars(line_chunks.drop_repeated_chunks(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity and keep the first of each cluster.

    The previous stage removes the lines a near-duplicate shares with its original, which hides
    their similarity. Shortened documents are therefore also matched on their original text from
    the `documents` table in `sf_dir`.

    Null IDs sort last, texts with no words are all kept, and duplicate rows are reduced to one.
    """
    original_texts = line_chunks.get_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    similarity = SimilarityConfig(width=5, percent=80)
    return jaccard.drop_near_duplicates(
        docs, similarity=similarity, earlier=original_texts
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a mask. No rows are dropped, and null texts stay null."""
    model = secret_scan.fit_randomness_model(secret_scan.labelled_samples(docs))
    return _refresh_n_chars(secret_scan.redact_secrets(docs, model))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token `ids` and its position in a packed sequence.

    A null or empty text yields only the end token. Null IDs and duplicate rows are packed as usual.
    """
    return packing.pack(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    use_small_batches(spark, BATCH_BYTES)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
