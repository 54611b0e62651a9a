"""Batch jobs that run the corpus operators over full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.decontamination import MIN_COVERAGE, MIN_MATCH, find_leaks
from tallyhouse.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.pieces import round_trip_pieces
from tallyhouse.llm.pii import BASE_KINDS, find_pii, train_pii_model
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.secret_scan import scan_secrets, train_secret_model
from tallyhouse.llm.similar_vectors import THRESHOLD, similar_vector_classes
from tallyhouse.llm.sketches import SimilarityConfig
from tallyhouse.llm.spelling import (
    DOMINANCE_RATIO,
    MIN_LENGTH,
    count_words,
    group_variants,
    extract_words,
)
from tallyhouse.llm.starter_pii import generate_starter_annotations
from tallyhouse.llm.starter_secrets import generate_starter_findings
from tallyhouse.llm.tables import (
    BYTE_RANKS,
    PIECE_MODEL,
    read_table,
    resolve_tokenizer_file,
)
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.top_k import quantize, search

# DuckDB reference query for ``nearest_vectors`` with default arguments. Not designed for large inputs.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

# Reference query for ``infilling_digests`` with default arguments.
INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(whole, 1, low) AS prefix, '<S>' || substr(whole, high + 1) AS suffix,
           '<M>' || substr(whole, low + 1, high - low) AS middle
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, low) AS prefix_chars, if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# Reference query for ``embedding_classes`` with default arguments. Assumes all vectors have the same dimension.
EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT partner, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""


def piece_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, with its token count and byte span."""
    tokenized = round_trip_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (array_max("ends") - array_min("starts")).cast("long").alias("n_bytes_spanned"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, labelled: DataFrame | None = None
) -> DataFrame:
    """Locate credentials in each document, using a forest trained on ``labelled`` findings or the starter set."""
    model = train_secret_model(
        generate_starter_findings(spark) if labelled is None else labelled
    )
    scanned = scan_secrets(
        _read_documents(spark, data_dir, "source"), model, path="source"
    )
    n_secrets = size("secrets").cast("long")
    return scanned.select(
        "doc_id",
        (n_secrets > 0).alias("has_secret"),
        n_secrets.alias("n_secrets"),
        "secrets",
    )


def line_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: str = "largest_overlap",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per line of each document. The line counts sum to the document's ``doc_tokens``."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_file(BYTE_RANKS, tokenizer_dir),
        rule=rule,
    )
    lines = counts.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), posexplode_outer("sections")
    )
    return lines.select(
        "doc_id", (col("pos") + 1).alias("line"), "col.*", "doc_tokens"
    ).drop("name")


def personal_data(
    spark: SparkSession, data_dir: str, *, annotated: DataFrame | None = None
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the spans in ``BASE_KINDS``.

    The tree model is trained on ``annotated`` texts, or on the starter set by default.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    model = train_pii_model(
        generate_starter_annotations(spark) if annotated is None else annotated
    )
    return find_pii(_read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    limit_arrow_batch_size(spark)
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """Find the top ``k`` neighbours by quantized inner product for embeddings whose id is divisible by ``every``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale)
    return search(vectors.where(col("id") % every == 0), vectors, k).withColumnRenamed(
        "id", "vec_id"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality. A fifth of the labels are held out for evaluation."""
    held_out = _in_fold(0, of=5)
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def duplicate_classes(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents, label each cluster with its minimum id, and flag the document to keep."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out for evaluation."""
    held_out = _in_fold(1, of=3)
    model = train_language_model(
        _read_documents(spark, data_dir, "lang").where(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Flag benchmark contamination in each document, with the maximum item coverage and the match locations."""
    scanned = find_leaks(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        min_coverage,
        min_match,
    )
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        "leaks",
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = MIN_LENGTH,
    dominance: int = DOMINANCE_RATIO,
) -> DataFrame:
    """Map each repeated long word in the corpus to its canonical, much more frequent spelling."""
    return group_variants(
        count_words(
            extract_words(_read_documents(spark, data_dir), min_length), min_length
        ),
        dominance,
    )


def infilling_examples(
    spark: SparkSession, data_dir: str, *, unit: str = "code_point", seed: int = 1
) -> DataFrame:
    """Convert documents to fill-in-the-middle examples, split at code point, word or line boundaries."""
    return fill_in_middle(
        _read_documents(spark, data_dir), InfillingConfig(unit, seed=seed)
    ).drop("text")


def infilling_digests(
    spark: SparkSession, data_dir: str, *, unit: str = "code_point", seed: int = 1
) -> DataFrame:
    """Return each fill-in-the-middle example's split points, with digests of its output and restored text."""
    restored = restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return (
        infilling_examples(spark, data_dir, unit=unit, seed=seed)
        .withColumns(digests)
        .drop("output")
    )


def embedding_classes(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster embeddings by cosine similarity and return each one's near-duplicate count, cluster and keep flag."""
    return similar_vector_classes(read_table(spark, data_dir, "embeddings"), threshold)


def _read_documents(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *others)


def _in_fold(fold_index: int, of: int) -> Column:
    """Return whether a document is in the fold. A null id gives null, excluding it from training and holdout sets."""
    return crc32(col("doc_id").cast("string")) % of == fold_index
