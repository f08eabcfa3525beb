"""Corpus jobs: each reads its tables from a folder of `<name>.parquet` and returns one row per document, page or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.contamination import find_benchmark_passages
from tidewater.llm.mixing import plan_mix
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import pack_pieces, token_pieces
from tidewater.llm.periodic_runs import collapse_periodic_runs
from tidewater.llm.quality import fit_quality, score_quality
from tidewater.llm.repeats import remove_repeated_passages
from tidewater.llm.token_alignment import align_tokens
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidewater.llm.url_filter import judge_urls
from tidewater.llm.vector_search import top_k_inner_product
from tidewater.llm.warc import read_archive, resolve_revisits, write_archive
from tidewater.session import new_workspace, read_table

#: URL rules of the crawl, with what they do to matching pages.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Longest training sequence, in tokens.
TOKEN_LIMIT = 2048


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def digest_of_words(text: Column) -> Column:
    """SHA-256 of the words between ASCII white space, joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def removed_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat earlier 20-word passages, and a digest of the words that stay."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", digest_of_words(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 1, 2 and 3 in turn."""
    plan = plan_mix(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_counts(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the longest sequence."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return count_tokens(docs, tokenizer_file).select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates (85 % of all shingles shared) that each document belongs to."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one, with components in 64ths."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(64 * x))).alias("vector")
    )
    found = top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def archived_pages(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages without repeated payloads in `folder` (default: a new shared one), and list what the archives hold."""
    folder = folder or new_workspace(spark, "warc")
    pages = read_table(spark, source_dir, "pages")
    write_archive(resolve_revisits(pages), folder, date="2026-06-01T00:00:00Z")
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, folder).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labels of all documents that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic each document is."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, source_dir, "labels")))
    score = F.col("toxicity")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, source_dir, "benchmark"))
    hit = F.aggregate(F.sequence(F.lit(1), F.size("hit_spans"), F.lit(2)), F.lit(0).cast("bigint"), lambda n, i: n + F.element_at("hit_spans", i + 1) - F.element_at("hit_spans", i))
    hit = F.when(F.size("hit_spans") > 0, hit).otherwise(0).cast("bigint")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good each document's text is."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    scored, score = score_quality(docs, fit_quality(docs, labels)), F.col("quality")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by its URL.

    Pages show documents, whose number ends their URL's path; a page counts as good when its
    document is labelled good and not toxic.
    """
    pages, labels = (read_table(spark, source_dir, name) for name in ("pages", "labels"))
    number = F.regexp_extract("url", r"://[^/]*/[^/?#]*/(\d{1,18})(?:\D|$)", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("bigint").alias("doc_id")).where("doc_id is not null")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    outcomes = shown.join(labels, "doc_id").select("page_id", good.cast("int").alias("good"))
    return judge_urls(pages, outcomes, URL_RULES)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return pack_pieces(token_pieces(docs, tokenizer_file).drop("ids"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """How many stretches of each document (`doc_id`, `text`) repeat themselves, the longest, and digests of all and of what stays without repeats."""
    found = collapse_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("periodic_runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.transform("periodic_runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("periodic_runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), digest_of_words(F.col("text")).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary go together in each document."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
