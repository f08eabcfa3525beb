"""Bounded samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def document_sample(ids: DataFrame, docs: DataFrame, size: int, id_column: str = "doc_id") -> DataFrame:
    """The documents of `size` ids at most, chosen by the ids' hashes: the same ones in every run.

    `ids` has the id first; its other columns are kept. Null ids are left out.
    """
    name = ids.columns[0]
    chosen = ids.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), *ids.columns).limit(size)
    return docs.join(F.broadcast(chosen.withColumnRenamed(name, id_column)), id_column)
