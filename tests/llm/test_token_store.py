"""Test the token store's round trip, file layout and perfect hash index."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchspark.errors import InputError
from matchspark.llm import token_encoding, token_store
from matchspark.llm.perfect_hash import PerfectHash
from matchspark.llm.task_files import create_file
from matchspark.llm.token_encoding import TokenEncoder
from matchspark.llm.token_store import TokenReader, TokenStore, write_token_store
from matchspark.llm.vocabularies import read_vocabulary
from tests.llm.corpora import DOCUMENT_SCHEMA, prose, with_conflicting_columns

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "'s",
        "ΟΔΟΣ",
        "́",
        "e",
        "<|endoftext|>",
        "İ",
        "12",
    ]
)


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(definition):
    return TokenEncoder(definition, end_id=1, by_word=True)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_encoding, "_MAX_KNOWN_WORDS", 20)
        ids = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.run(i).tolist() for i in range(len(texts))] == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    definition = read_vocabulary("byte_bpe_50k.json")
    with pytest.raises(InputError, match="word by word"):
        TokenEncoder(definition, 1, by_word=True)
    ids = TokenEncoder(definition, 70_000).encode(pa.array([" a  b\n", None]))
    assert ids.values.tolist() == [
        *Tokenizer.from_str(definition).encode(" a  b\n").ids,
        70_000,
        70_000,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 200_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.stack(
        [np.arange(count) // 2 * 2**40 - 2**50, np.arange(count) % 2], axis=1
    )
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(InputError, match="distinct"):
        PerfectHash.build(np.array([[1, 0], [1, 0]]))


@pytest.mark.usefixtures("many_partitions")
def test_round_trip_with_multiple_shards_and_index_parts(
    spark, configure, tmp_path, encoder, plain_ids
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [((37 * seed) % 211 - 50, prose(seed, seed)) for seed in [*range(200), 9, 9]]
    rows += [
        (300, None),
        (301, ""),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (302, prose(0, 30_000)),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "lost")], DOCUMENT_SCHEMA),
        "shard",
        "ids",
        "copy",
    )
    path = tmp_path / "a store 100%"
    write_token_store(docs, str(path), encoder, shard_bytes=50_000, part_keys=40)
    store = TokenStore.open(spark, str(path))
    expected = {}
    token_stream = []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        expected[doc_id, sum(key[0] == doc_id for key in expected)] = len(
            token_stream
        ), plain_ids(text)
        token_stream += plain_ids(text)
    shards = sorted(path.glob("shards/*"))
    assert (
        len(shards) > 4
        and np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == token_stream
    )
    fetched = store.fetch(store.keys(spark)).collect()
    assert {
        (row.doc_id, row.copy): (row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in fetched
    } == expected
    lookup_df = spark.createDataFrame(
        [(300,), (300,), (None,), *((missing_id,) for missing_id in range(400, 900))],
        "doc_id long",
    )
    assert [row.doc_id for row in store.fetch(lookup_df).collect()] == [300, 300]
    reader = TokenReader(store)
    assert all(reader.get(*key).tolist() == ids for key, (_, ids) in expected.items())
    assert (
        all(reader.get(missing_id) is None for missing_id in range(400, 500))
        and reader.get(300, 1) is None
    )


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_balanced_when_long_texts_have_consecutive_large_ids(
    spark, tmp_path, encoder
):
    rows = [(2**62 + i, "the " * (500 if i < 40 else 5)) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    shards = sorted(
        write_token_store(docs, str(tmp_path / "store"), encoder, 20_000)
        .shard_table(spark)
        .collect()
    )
    token_counts = [
        path.stat().st_size // 2 for path in sorted(tmp_path.glob("store/shards/*"))
    ]
    assert shards == [
        (shard, sum(token_counts[:shard]), size)
        for shard, size in enumerate(token_counts)
    ]
    assert (
        sum(token_counts) == 40 * 501 + 360 * 6
        and len(token_counts) == 5
        and max(token_counts) <= 5000 + 501
    )
    repartitioned_store = write_token_store(
        docs.repartition(3), str(tmp_path / "again"), encoder, 20_000
    )
    assert sorted(repartitioned_store.shard_table(spark).collect()) == shards


def test_caps_shard_count_without_data_loss(spark, tmp_path, encoder, monkeypatch):
    monkeypatch.setattr(token_store, "MAX_SHARDS", 3)
    docs = spark.createDataFrame([(i, "the " * 5) for i in range(300)], DOCUMENT_SCHEMA)
    store = write_token_store(docs, str(tmp_path / "store"), encoder, shard_bytes=10)
    locations = (
        store.fetch(store.keys(spark)).select("doc_id", "start", "n_tokens").collect()
    )
    assert store.shards == 3 and sorted(locations) == [
        (i, 6 * i, 6) for i in range(300)
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, encoder):
    path = str(tmp_path / "store")
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    with pytest.raises(InputError, match="No finished token store"):
        TokenStore.open(spark, path)
    store = write_token_store(empty_df, path, encoder)
    assert (
        store.fetch(spark.range(3).toDF("doc_id")).isEmpty()
        and TokenReader(store).get(1) is None
    )
    with pytest.raises(InputError, match="not empty"):
        write_token_store(empty_df, path, encoder)


def test_failed_task_leaves_no_partial_file_and_retry_succeeds(tmp_path):
    target = Path(tmp_path, "shards", "0.bin")
    with pytest.raises(ConnectionError), create_file(target.as_uri()) as stream:
        stream.write(b"ha")
        raise ConnectionError
    assert not list(target.parent.iterdir())
    for _ in range(2):
        with create_file(target.as_uri()) as stream:
            stream.write(b"whole")
    assert target.read_bytes() == b"whole"
