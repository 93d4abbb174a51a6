"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage reads the previous stage's output and is materialized before the next one starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from playtally.llm.decontamination import drop_contaminated
from playtally.llm.language_id import fit_language_identifier
from playtally.llm.minhash import SimilarityConfig
from playtally.llm.mixing import draw_mix
from playtally.llm.near_dedup import drop_near_duplicates
from playtally.llm.queries import SOURCE_WEIGHTS, read_table
from playtally.llm.suffix_dedup import remove_repeated_substrings
from playtally.llm.tables import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not mostly in one known language.

    The language identifier is trained on rows with a language label. If there are none, every
    document containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict()["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a similarity threshold of 0.8, keeping the lowest ID per cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents this leaves blank."""
    return (
        remove_repeated_substrings(docs.select(*DOCUMENT_COLUMNS), min_bytes=200)
        .filter((size("removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Those with null or empty text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with at least one word by source weight, numbering repeats in `copy`."""
    return draw_mix(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS)


# Every stage drops input columns outside DOCUMENT_COLUMNS and returns no rows for empty input. See
# each stage's operator for how it handles null or duplicate IDs, ties and very long texts.
STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` and `benchmark` tables in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
