"""From raw documents to a training mix: toxic texts, near duplicates, repeated passages and benchmark leaks go, then sources are mixed.

Every stage takes (spark, docs, source_dir) and returns documents; its result is written and read
again, so a stage that fails is repeated alone. All columns are kept as they are but `text` and
`n_chars`; other columns may have any names. Null and empty texts are documents without words: no stage but
the mix ever leaves them out. Repeated rows count as copies. Tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.columns import keeping_columns
from tidewater.llm.contamination import cut_benchmark_passages
from tidewater.llm.jobs import train_toxicity
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_duplicates import keep_one_of_each_group
from tidewater.llm.repeats import remove_repeated_passages
from tidewater.llm.toxicity import score_toxicity
from tidewater.session import new_workspace, read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """`n_chars` as the texts now are, where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    model = train_toxicity(docs, read_table(spark, source_dir, "labels"))
    return keeping_columns(docs, ("doc_id", "text"), lambda rows: score_toxicity(rows, model).where("toxicity < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document of smallest id of each group that shares 80 % of all shingles."""
    return keep_one_of_each_group(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    return _with_length(keeping_columns(docs, ("doc_id", "text"), lambda rows: remove_repeated_passages(rows).where("n_removed = 0 or n_removed < n_words")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _with_length(cut_benchmark_passages(docs, read_table(spark, source_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs, folder = read_table(spark, source_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
