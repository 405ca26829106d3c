"""Predefined queries that apply the text operators to the tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and ``labels``
(``doc_id``, ``quality``). Texts and token ids are returned as digests, which keeps the results
small enough to compare between runs; call the operators directly to get the full texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, lit, regexp_extract_all, sha2

from fareloom.llm import quality, recipe
from fareloom.llm.exact_dedup import mark_exact_duplicates
from fareloom.llm.frames import WORD
from fareloom.llm.jaccard_join import jaccard_join
from fareloom.llm.language_id import fit_language_model, identify_languages
from fareloom.llm.mixing import plan_mix
from fareloom.llm.packing import pack_documents
from fareloom.llm.pii.detector import detect_pii, fit_detector
from fareloom.llm.pii.examples import generate_synthetic_examples
from fareloom.llm.substring_dedup import remove_repeated_passages
from fareloom.sources.tables import load_table


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity 0.8 on word 5-grams."""
    return jaccard_join(load_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, choosing the largest id among identical texts as the one to keep."""
    return mark_exact_duplicates(
        load_table(spark, data_dir, "documents"), keep="largest"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a ranker fitted on the labels of the training split."""
    held_out = recipe.held_out_from_quality_model()
    train_labels = load_table(spark, data_dir, "labels").filter(~held_out)
    features_df = quality.extract_quality_features(
        load_table(spark, data_dir, "documents")
    )
    ranker = quality.fit_ranker(
        features_df, quality.preferences_from_labels(train_labels)
    )
    drop_fraction = quality.tune_drop_fraction(features_df, ranker, train_labels)
    scored = quality.score_quality(
        features_df, ranker, drop_fraction, recipe.QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    documents = load_table(spark, data_dir, "documents")
    held_out = recipe.held_out_from_language_model()
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position."""
    documents = load_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, recipe.load_vocabulary(), recipe.SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), recipe.DEDUP_WINDOW_WORDS
    )
    remaining_text = array_join(regexp_extract_all("text", lit(WORD), 0), " ")
    digest = sha2(remaining_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    detector = fit_detector(generate_synthetic_examples(spark))
    return detect_pii(load_table(spark, data_dir, "documents"), detector).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, and their positions."""
    return plan_mix(load_table(spark, data_dir, "documents"), recipe.CURRICULUM)
