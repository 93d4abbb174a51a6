"""Queries that run the corpus operators with production parameters on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
)

from playtally.llm.decontamination import find_contamination
from playtally.llm.language_id import fit_language_identifier
from playtally.llm.language_model import fit_ngram_model
from playtally.llm.line_dedup import remove_repeated_units
from playtally.llm.minhash import SimilarityConfig
from playtally.llm.mixing import plan_mix
from playtally.llm.near_dedup import near_duplicate_classes
from playtally.llm.neighbours import build_forest_index
from playtally.llm.quality import fit_quality
from playtally.llm.suffix_dedup import remove_repeated_substrings
from playtally.llm.toxicity import fit_toxicity
from playtally.sources.inputs import input_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(input_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return a predicate for the fold excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _classify_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(4).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_identifier(docs.filter(~held_out(4)))
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id",
        held_out(4).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    return _classify_documents(docs, model.score(), threshold=0.3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's fraction of good text with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    return _classify_documents(docs, model.score(), threshold=0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentence spans of 100+ characters, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_units(docs, unit="sentence", min_chars=100)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a similarity threshold of 0.85."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicate substrings of 200+ bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report its best match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
        best_match["start"].alias("start_word"),
        best_match["end"].alias("end_word"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_ngram_model(docs.filter(~held_out(7)))
    return model.score(docs).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    index = build_forest_index(vectors)
    calibration = index.calibrate(queries, k=20)
    results = index.search(
        queries, k=20, candidates=calibration.candidates, route=calibration.route
    )
    return results.withColumn("sample_recall", lit(calibration.recall))


QUERIES = (
    repeated_lines,
    repeated_substrings,
    near_duplicates,
    benchmark_leaks,
    document_languages,
    toxicity_scores,
    quality_scores,
    language_model_scores,
    source_mix,
    nearest_neighbours,
)
