"""Predefined reports, each applying one operator to a full table in a data directory (see ``tables``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import mixing, toxicity
from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.jaccard import Similarity, similarity_classes
from tallyfold.llm.licenses import BASE_RULES, scan_licenses
from tallyfold.llm.line_dedup import remove_repeated_lines
from tallyfold.llm.neighbours import NeighbourIndex
from tallyfold.llm.sharding import assign_shards
from tallyfold.llm.tables import load

SHARDS = 8


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size, with cyclic source weights 1, 2, 3 and at most three copies each.

    Returns one row per document. ``taken`` is the number of words it contributes across all copies.
    """
    docs = load(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document, so that restricted text can be excluded from training.

    Every occurrence of the three base phrases is counted and located, even inside a more specific notice.
    ``labels`` combines their labels with those of all accepted notices, and ``score`` is the highest confidence.
    """
    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base",
        F.filter("detections", lambda detection: detection.rule < len(BASE_RULES)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "greatest(license_confidence, array_max(base.confidence)) AS score",
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count, and report each document's size and checksum."""
    return assign_shards(
        load(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and long passages from the documents, keeping the first occurrence."""
    deduplicated_df = remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    vectors = load(spark, data_dir, "embeddings")
    return NeighbourIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, holding out 20% of the labels for evaluation."""
    train_labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(load(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored_df = toxicity.score_toxicity(
        load(spark, data_dir, "documents"), corpus_toxicity_model(spark, data_dir)
    )
    score = F.col("toxicity")
    predicted = (score >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the number of words covered by benchmark 10-grams and which items they match."""
    contamination_df = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by word-trigram Jaccard similarity of at least 90%."""
    return similarity_classes(
        load(spark, data_dir, "documents"), Similarity(shingle_words=3, percent=90)
    )
