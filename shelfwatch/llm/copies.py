"""Deduplicate training examples so each group of exact or near duplicates counts once.

Duplicates are not independent samples: counted separately, they make every word of their text look
significant. Texts are treated as duplicates if they share a MinHash band. This misses 1 in 4,600
pairs at 80% Jaccard similarity and, since candidates are not verified, also matches 1 in 8 pairs at
30%. Use it only to select training examples; to remove documents, use ``near_duplicates``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, xxhash64

from shelfwatch.llm.minhash import CirculantMinHash
from shelfwatch.sources.folders import materialize

_HASHER = CirculantMinHash(bands=16, rows=4)
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Copies:
    """Materialized ``doc_id``, ``fingerprint`` and band ``keys`` of texts with a non-null id."""

    sketches: DataFrame

    @classmethod
    def among(cls, docs: DataFrame) -> "Copies":
        sketch = _HASHER.sketch(col("text"), _SHINGLE_WORDS).alias("sketch")
        sketches = docs.dropna(subset="doc_id").select("doc_id", sketch)
        fingerprint = xxhash64("sketch.fingerprint").alias("fingerprint")
        return cls(materialize(sketches.select("doc_id", fingerprint, "sketch.keys")))

    def originals(self, ids: DataFrame | None = None) -> DataFrame:
        """Return each ``doc_id`` that shares no band with a smaller id, within ``ids`` if given."""
        sketches = self.sketches
        if ids is not None:
            sketches = sketches.join(ids.select("doc_id").distinct(), "doc_id")
        return materialize(
            sketches.select("doc_id", "fingerprint", explode("keys").alias("key"))
            .groupBy("key")
            .agg(F.min(struct("doc_id", "fingerprint")).alias("first"))
            .groupBy("first.doc_id", "first.fingerprint")
            .count()
            .filter(col("count") == _HASHER.bands)
            .select("doc_id")
            .distinct()
        )
