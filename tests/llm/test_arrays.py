"""Tests for the vectorized array helpers, cell format and FM-index against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import cells
from loanloom.llm.arrays import Words, chunk_slices, iter_sorted_groups
from loanloom.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpora import ascii_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
text_lists = st.lists(
    st.none() | st.text("aAb \n\x00é", max_size=40) | st.text(max_size=20), max_size=8
)


@deterministic_settings
@given(text_lists)
def test_words_match_python_split_and_hash_one_to_one(texts):
    words = Words.split(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in ascii_words(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(ascii_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.split(pa.array(variants)).hashes().tolist())) == 100


@deterministic_settings
@given(text_lists, st.integers(1, 2000))
def test_chunk_slices_cover_each_row_exactly_once(texts, chunk_size):
    array = pa.array(texts, pa.string())
    assert [
        text
        for chunk in chunk_slices(array, chunk_size)
        for text in array[chunk].to_pylist()
    ] == texts


def test_sorted_groups_merge_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [3], [3, 4])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, ["key"])
    ] == [[1, 1, 1], [2], [3, 3], [4]]


@deterministic_settings
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1), st.integers(1, 50))
def test_columns_round_trip_through_sharded_cells(keys, n_shards):
    sorted_keys = np.array(sorted(keys), np.uint64)
    columns = {
        "keys": sorted_keys,
        "other": sorted_keys[::-1],
        "count": cells.downcast_counts(sorted_keys % 300),
        "weight": sorted_keys / 7,
    }
    unpacked = cells.unpack_all(cells.partition_by_shard(columns, n_shards)["cell"])
    assert all(
        np.array_equal(unpacked[name], values) for name, values in columns.items()
    )
    assert np.array_equal(unpacked["count"], sorted_keys % 300)


@deterministic_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4), max_size=6),
    st.sampled_from([5, 70_000]),
)
def test_fm_index_finds_all_occurrences(text, phrases, alphabet_size):
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text), 30).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    padded_phrases = np.array(
        [[0] * (4 - len(phrase)) + phrase for phrase in phrases], np.int64
    ).reshape(-1, 4)
    matches = FmIndex(np.array(text, np.int64), alphabet_size, sample_rate=7).search(
        padded_phrases
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
