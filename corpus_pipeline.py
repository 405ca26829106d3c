"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Each
result is materialized as Parquet, so losing an executor recomputes at most part of one stage. All
stages but the last return the document columns. The first stage drops null and empty texts; see
the underlying operators for how the other stages handle edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm import recipe
from fareloom.llm.exact_dedup import drop_exact_duplicates
from fareloom.llm.jaccard_join import drop_near_duplicates
from fareloom.llm.language_id import fit_language_model, filter_by_language
from fareloom.llm.mixing import mix_sources
from fareloom.llm.packing import pack_documents
from fareloom.session import build_session
from fareloom.sources import files
from fareloom.sources.tables import load_table, write_table
from fareloom.workspace import create_scratch_folder, short_lived_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no language with a probability above 0.5."""
    model = fit_language_model(docs.filter(~recipe.held_out_from_language_model()))
    return filter_by_language(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard threshold of 0.8 and keep each cluster's smallest id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target and return documents in training order."""
    return mix_sources(docs, recipe.CURRICULUM)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document copy in the mix and return its chunks with their sequence positions."""
    return pack_documents(docs, recipe.load_vocabulary(), recipe.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written under its stage's name in the new folder ``output``, which defaults to a
    scratch folder. A stage's intermediate data is deleted as soon as its result is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    output = output or create_scratch_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        with short_lived_scratch(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), files.join_path(output, name), mode="error"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
