"""An exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Multiplying the document-by-shingle incidence matrix by its transpose gives all pairwise overlaps. Frequent shingles
make that product dense, so size bounds first determine which blocks can contain a similar pair, and only those
blocks are multiplied.

* ``similarity``: the similarity measure and its bounds.
* ``matrix``: the deduplicated matrix rows, each with a prefix of its rarest columns.
* ``blocks``: assignment of rows to candidate groups and tiles.
* ``product``: multiplication of two blocks within a task.
* ``join``: similar pairs, connected components and deduplication.
"""

from tallyfold.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tallyfold.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_pairs", "similarity_classes"]
