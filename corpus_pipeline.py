"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, redaction and tokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import filter_by_language, train_language_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.pieces import round_trip_pieces
from tallyhouse.llm.secret_scan import redact_secrets, train_secret_model
from tallyhouse.llm.starter_secrets import generate_starter_findings
from tallyhouse.llm.tables import PIECE_MODEL, read_table, resolve_tokenizer_file
from tallyhouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _create_documents_df(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Prepare a stage's input: limit the session's Arrow batch size and select only the ``documents`` columns."""
    limit_arrow_batch_size(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled documents and keep all rows identified with probability above 0.5.

    Rows whose text is null or has no letters are dropped; a null ``lang`` alone does not drop a row. Text is never
    truncated, duplicate rows are kept, extra columns are dropped, and empty input returns empty output.
    """
    return filter_by_language(
        _create_documents_df(spark, docs), train_language_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the row with the smallest id per cluster.

    Exact duplicates also form a cluster. Rows whose text is null or has no words are always kept. Text is never
    truncated, extra columns are dropped, and empty input returns empty output.
    """
    return drop_near_duplicates(_create_documents_df(spark, docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item, in any order.

    Rows with null or empty text are kept, and text is never truncated. Duplicate rows are kept or dropped together,
    extra columns are dropped, and empty input returns empty output.
    """
    return drop_contaminated(
        _create_documents_df(spark, docs), read_table(spark, sf_dir, "benchmark")
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and recompute ``n_chars``.

    All rows are kept, including duplicates, and null text stays null. Text is never truncated, and invalid UTF-8 bytes
    are replaced with U+FFFD. Extra columns are dropped, and empty input returns empty output.
    """
    model = train_secret_model(generate_starter_findings(spark))
    redacted = redact_secrets(_create_documents_df(spark, docs), model, path="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning token ids, their byte offsets and whether decoding reproduces the text.

    Null or empty text yields only the end-of-sequence id, and text is never truncated. Duplicate rows are kept, extra
    columns are dropped, and empty input returns empty output.
    """
    tokenized = round_trip_pieces(
        _create_documents_df(spark, docs), resolve_tokenizer_file(PIECE_MODEL)
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    is_lossless = (col("decoded") == coalesce("text", lit(""))).alias("is_lossless")
    return tokenized.select(
        "doc_id", "lang", "source", n_tokens, "ids", "starts", "ends", is_lossless
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory.

    Every stage ignores columns outside the ``documents`` schema and returns empty output for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
