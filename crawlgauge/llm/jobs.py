"""Job entry points, each running an operator over a full Parquet table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.llm import pii, quality_classifier, toxicity
from crawlgauge.llm.bpe import encode_documents
from crawlgauge.llm.chat import format_conversations
from crawlgauge.llm.encoding import resolve_tokenizer_path
from crawlgauge.llm.examples import build_predictions, training_labels
from crawlgauge.llm.line_dedup import dedup_lines
from crawlgauge.llm.near_dedup import assign_duplicate_classes
from crawlgauge.llm.neighbours import nearest_neighbours
from crawlgauge.llm.packing import build_packing_manifest
from crawlgauge.llm.quality_rules import clean_documents

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vector_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return assign_duplicate_classes(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and count the lines removed per document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss mask spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest for the base kinds."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(pii.format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line- and document-level rule metrics and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = clean_documents(docs).drop("text", "clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return metrics.select(*leading_cols, *metrics.drop(*leading_cols).columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(read_table(spark, data_dir, "labels"), "toxic")
    classifier = toxicity.ToxicityClassifier.fit(docs, labels)
    return build_predictions(docs, classifier.score(), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(read_table(spark, data_dir, "labels"), "quality")
    classifier = quality_classifier.QualityClassifier.fit(docs, labels)
    return build_predictions(docs, classifier.score(), quality_classifier.THRESHOLD)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the manifest that maps document chunks to 2,048-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return build_packing_manifest(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), ranks_path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
