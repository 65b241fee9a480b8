"""A bounded sample of labelled documents for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, features: Column, limit: int,
                    doc_id: str = "doc_id") -> DataFrame:
    """Columns ``label`` (0 or 1) and ``features`` of at most ``limit`` labelled documents.

    The sample is chosen by a hash of the id, so it is the same on every run and
    does not follow the order of the table.  Rows without a label or an id are
    left out.  The chosen ids are at most ``limit``, hence small enough to broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit))
    return (docs.join(F.broadcast(chosen), docs[doc_id] == chosen["_id"])
            .select(chosen["_label"].alias("label"), features.alias("features")).limit(limit))
