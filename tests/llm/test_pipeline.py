"""The pipeline on the smallest tables: every stage's decisions show in the result."""

import pytest

import corpus_pipeline
from tidewater.llm.contamination import find_benchmark_passages


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == docs.columns and result.dtypes == docs.dtypes
    rows = result.collect()
    assert 0 < len({r.doc_id for r in rows}) < docs.count()
    assert all(r.n_chars == len(r.text) for r in rows)
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert find_benchmark_passages(docs, benchmark).where("size(hit_items) > 0").count() > 0
    assert find_benchmark_passages(result, benchmark).where("size(hit_items) > 0").count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_keep_odd_rows_and_columns(spark, tmp_path, name, stage):
    """Made-up documents whose other columns have the names of those that the stages add."""
    spark.createDataFrame([(1, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", "a passage of the benchmark"), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clashing = ["toxicity", "n_words", "n_removed", "hit_spans", "size", "source_size", "target", "copies", "component_id", "n_shingles", "group"]
    texts = {1: None, 2: "", 3: " \n", 4: "some words here", 5: "others there", 6: "word " * 300 + "end"}
    rows = [(i, text, "s", *[f"{c}{i}" for c in clashing]) for i, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in clashing))
    kept = stage(spark, docs, str(tmp_path))
    assert kept.dtypes == docs.dtypes
    found = kept.collect()
    assert {r.doc_id for r in found} == texts.keys()
    assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in clashing)
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
