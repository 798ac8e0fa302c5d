"""Test the corpus queries on a data directory against reference SQL, pure-Python references or labels."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from matchspark.llm import queries, queries_sql
from matchspark.llm.vocabularies import read_vocabulary
from tests.llm.corpora import as_gibberish, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality_rules import measured
from tests.llm.test_secret_scan import find_pattern_spans
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def documents(medium_dir):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .merge(labels, how="left")
        .sort_values("doc_id")
    )


def index_by_document(result, documents):
    rows = result.toPandas().sort_values("doc_id")
    assert rows.doc_id.tolist() == documents.doc_id.tolist()
    return rows.set_index(documents.index)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.CONTAMINATED_DOCUMENTS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.line_dedup, queries_sql.DEDUPLICATED_LINES),
        (queries.warc_archives, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_chat_formatting(spark, medium_dir):
    turns = pd.read_parquet(f"{medium_dir}/conversations.parquet").sort_values("turn")
    chats = queries.chat_formatting(spark, medium_dir).collect()
    assert sorted(chat.conv_id for chat in chats) == sorted(set(turns.conv_id))
    for chat in chats:
        chat_turns = turns[turns.conv_id == chat.conv_id]
        span_texts = [
            chat.text[int(start) : int(end)]
            for start, end in re.findall(r"(\d+):(\d+)", chat.spans)
        ]
        assert span_texts == [
            f"{text}<|im_end|>\n"
            for text in chat_turns.text[chat_turns.role == "assistant"]
        ]
        assert chat.n_turns == len(chat_turns) and chat.n_inserted == (
            chat_turns.role.iloc[-1] == "user"
        )


def test_secret_scan(spark, medium_dir, documents):
    scanned = index_by_document(queries.secret_scan(spark, medium_dir), documents)
    for row, spans in zip(
        scanned.itertuples(),
        (find_pattern_spans(text, whole_matches=True) for text in documents.text),
    ):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(serialized.count, ("assign", "access", "hex"))
        )
    assert scanned.n_assign.any()


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = [
        f"😀 Api_Key = '{'ab' * 12}'",
        "token=AKIA" + "X" * 16,
        "password: short",
        None,
    ]
    pd.DataFrame({"doc_id": range(4), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    scanned = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    expected_spans = [b"assign:2:37,hex:13:37", b"assign:0:26,access:6:26", b"", b""]
    assert [row.base_sha256 for row in scanned] == [
        hashlib.sha256(spans).hexdigest() for spans in expected_spans
    ]
    assert [row[1:4] for row in scanned] == [(1, 0, 1), (1, 1, 0), (0, 0, 0), (0, 0, 0)]


def write_holdout_dataset(data_dir, documents):
    """Write a dataset with labels for even document IDs only, and return a mask of the held-out labelled documents."""
    is_train = documents.doc_id % 2 == 0
    documents.drop(columns=["quality", "toxic"]).to_parquet(
        data_dir / "documents.parquet", index=False
    )
    documents.loc[is_train, ["doc_id", "quality"]].dropna().to_parquet(
        data_dir / "labels.parquet", index=False
    )
    return ~is_train & documents.quality.notna()


@pytest.mark.usefixtures("nothing_is_small")
def test_quality_rules_on_held_out_labels(spark, tmp_path, documents):
    held_out = write_holdout_dataset(tmp_path, documents)
    scored = index_by_document(queries.quality_rules(spark, str(tmp_path)), documents)
    assert list(scored.iloc[:, 1:7].itertuples(index=False)) == list(
        map(measured, documents.text)
    )
    assert (
        scored.kept[held_out & (documents.quality == 1) & ~scored.base_failed].mean()
        > 0.99
    )
    assert (
        scored.kept[held_out & (documents.quality == 0)].mean() < 0.1
        and not scored.kept[scored.base_failed].any()
    )


def test_quality_classifier_on_held_out_labels_and_gibberish(
    spark, tmp_path, documents
):
    is_gibberish = (
        documents.quality.isna()
        & (documents.doc_id % 6 == 1)
        & (documents.n_chars > 200)
    )
    documents = documents.assign(
        text=documents.text.mask(
            is_gibberish, documents.text[is_gibberish].map(as_gibberish)
        )
    )
    held_out = write_holdout_dataset(tmp_path, documents)
    predictions = index_by_document(
        queries.quality_classifier(spark, str(tmp_path)), documents
    )
    assert (predictions.kept == documents.quality)[held_out].mean() > 0.98
    assert is_gibberish.sum() > 50 and not predictions.kept[is_gibberish].any()


def test_token_shards(spark, medium_dir, documents):
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    start = 0
    for row, text in zip(
        index_by_document(
            queries.token_shards(spark, medium_dir), documents
        ).itertuples(),
        documents.text,
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start,
            len(ids),
            zlib.crc32(ids),
        )
        start += len(ids)


def test_source_mixing(spark, medium_dir, documents):
    plan = index_by_document(queries.source_mixing(spark, medium_dir), documents)
    assert plan["size"].tolist() == [len(split_words(text)) for text in documents.text]
    targets = reference_targets(plan.groupby("source")["size"].sum().to_dict())
    for source, group in plan.groupby("source"):
        assert (
            np.allclose(group.target, float(targets[source]))
            and (group.taken <= 2 * group["size"]).all()
        )
        assert group.taken.sum() == pytest.approx(targets[source], rel=0.1)
