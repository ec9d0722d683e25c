"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared directory,
so losing an executor recomputes at most part of one stage. All stages except the last preserve their input columns,
regardless of name. Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm import decontamination, jaccard, mixing, sharding, toxicity
from tallyfold.llm.queries import SHARDS, corpus_toxicity_model
from tallyfold.llm.tables import load
from tallyfold.workspace import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are
    scored as having no words. All rows are kept unless the training data has both toxic and clean labels.
    """
    return toxicity.drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by a Jaccard similarity of at least 80% on five-word shingles.

    Rows with a null or empty text, or a null id, are not clustered and are kept. Rows with the same id and text are
    deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, jaccard.similarity_classes(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item.

    Documents with null or empty text are kept, and null or empty benchmark items match nothing. Identical texts are
    kept or dropped together, whether or not they have an id.
    """
    report = decontamination.find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, report)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 1, 2, 3.

    Texts with no words are dropped. Null is treated as a regular source or id, rows with the same source and id are
    replicated together, and sampling ties are broken by the smaller id.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs)))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique ``shard`` and ``slot`` pair, replacing any existing such columns, and sort by them.

    This includes duplicate rows, rows with a null id, and null and empty texts.
    """
    return sharding.partition_by_shard_and_slot(sharding.assign_shards(docs, SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``."""
    checkpoint = IterationCheckpoint()
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
