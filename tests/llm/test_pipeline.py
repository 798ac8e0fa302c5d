"""Test the corpus pipeline on synthetic data with known junk, duplicates, benchmark leaks and edge cases."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

import corpus_pipeline
from matchspark.llm.token_store import TokenStore
from matchspark.sources.workspace import Buckets, LoopState, write_scratch_table
from tests.llm.corpora import (
    replace_random_words,
    junk,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tests.llm.test_mixing import reference_targets
from tests.scans import shuffled_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(120)
JUNK = range(200, 240)
WORDLESS = [300, 301]
COPIES = [400, 401]
LEAKS = [500]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    benchmark_item = prose(-1, 30)
    texts = {
        seed: prose(seed + 2, 60_000 if seed == 8 else 200 + seed) for seed in CLEAN
    }
    texts |= {seed: junk(seed, 90) for seed in JUNK}
    texts |= {
        300: None,
        301: "",
        400: texts[1],
        401: replace_random_words(texts[2], 0, 2),
        500: f"{prose(999, 300)} {benchmark_item}",
    }
    texts[None] = prose(998, 100)
    rows = [
        (*document, None, source, None)
        for document, source in zip(texts.items(), cycle(["a", "b", "c", None]))
    ]
    docs = spark.createDataFrame(
        [*rows, rows[3], (4, prose(997, 100), "en", "a", 1)], DOCUMENT_SCHEMA
    )
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK][::3]]
    tables = {
        "documents": with_conflicting_columns(
            docs, "kept", "row", "count", "copies", "host", "item_id", "`a.b`"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_item), (2, None)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_results(spark, data_dir):
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(write_scratch_table(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_outputs_expected_documents(stage_results):
    id_counts = [
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in stage_results
    ]
    _, filtered, deduplicated, decontaminated, mixed, stored = id_counts
    assert filtered == Counter([*CLEAN, 3, 4, *COPIES, *LEAKS])
    assert deduplicated == Counter([*CLEAN, *LEAKS])
    assert decontaminated == Counter(CLEAN)
    assert stored == mixed and set(mixed.values()) == {1, 2}


def test_mixing_meets_targets_within_half_of_longest_document(stage_results):
    size = F.size(split("text", " ")).alias("size")
    decontaminated, mixed = (
        df.select("source", size).groupBy("source") for df in stage_results[3:5]
    )
    sizes, max_doc_sizes, sampled_sizes = (
        dict(agg_df.collect())
        for agg_df in (decontaminated.sum(), decontaminated.max(), mixed.sum())
    )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in reference_targets(sizes).items()
    )


def test_stages_preserve_schema_and_row_values(stage_results):
    documents, *filtered, _ = stage_results
    for result in filtered:
        assert result.dtypes == documents.dtypes and set(rows_of(result)) <= set(
            rows_of(documents)
        )


@pytest.mark.usefixtures("nothing_is_small")
def test_full_run_without_broadcasts_matches_stage_by_stage_output(
    spark, data_dir, stage_results, tmp_path, count_work_tables
):
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "store"))
    assert count_work_tables() == 1
    assert rows_of(result) == rows_of(stage_results[-1])
    assert (
        TokenStore.open(spark, str(tmp_path / "store")).keys(spark).count()
        == result.count()
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("number", [0, 3], ids=["filter", "mix"])
def test_bucketed_input_avoids_shuffling_text(spark, data_dir, stage_results, number):
    docs = LoopState().advance_in(Buckets("doc_id", 3), stage_results[number])
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert (
        {"doc_id"}
        <= shuffled_columns(result.repartition(3, "doc_id"))
        <= {"doc_id", "copies"}
    )
    assert rows_of(result) == rows_of(stage_results[number + 1])


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(
        spark, spark.createDataFrame([], DOCUMENT_SCHEMA), data_dir
    ).isEmpty(), name
