"""Load the corpus tables from a data directory.

* ``documents``: ``doc_id``, ``text``, ``source`` and any additional columns.
* ``labels``: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
* ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from the training data.
* ``pages``: ``page_id``, ``url`` and raw ``html``.
* ``embeddings``: ``vec_id`` and ``embedding`` (a numeric array).
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))
