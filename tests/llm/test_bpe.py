"""Tests that BPE token ids and decoded texts match those of the tokenizers library."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom.llm import queries
from keyloom.llm.bpe import BytePairEncoding
from keyloom.llm.bpe_merges import MergeRules
from keyloom.llm.bpe_vocabulary import Vocabulary
from keyloom.llm.texts import TextBatch
from tests.llm.support import documents, read_rows, sha256
from tests.support import row_multiset, make_df, rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    "the",
    "Ing",
    "a",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    " ",
    " ",
    "é",
    "é",
    "́",
    "İ",
    "Σ",
    "ß",
    "漢字",
    "😀",
    "12",
    "!!",
    "\0",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return TOKENIZER_DIR / request.param


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path.read_text())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=60), st.integers(1, 5))
def test_chunked_merge_matches_full_sequence_merge(symbols, leaf_size):
    merges = MergeRules(
        [
            (0, 0, 2),
            (1, 0, 3),
            (0, 1, 4),
            (2, 2, 5),
            (3, 3, 6),
            (2, 3, 7),
            (1, 1, 8),
            (5, 4, 9),
        ]
    )
    (packed,) = merges.encode(np.array(symbols), np.array([len(symbols)]), leaf_size)
    assert np.frombuffer(packed, np.int32).tolist() == merges.merge(symbols)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_batch_encode_and_decode_match_reference_tokenizer(vocabulary, library, texts):
    packed = vocabulary.encode(TextBatch.of(pa.array(texts, pa.string())))
    ids = pa.ListArray.from_arrays(
        packed.bounds // 4, np.frombuffer(packed.data, np.int32)
    )
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    decoded = library.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert vocabulary.decode(ids).cast(pa.string()).to_pylist() == decoded


def test_chunked_encoding_of_long_texts_matches_reference_tokenizer(
    spark, path, library
):
    rng = random.Random(0)
    long_word = "".join(rng.choices(["the", "ing", "er", "é", "tion", "a"], k=20_000))
    records = [
        (1, None),
        (2, ""),
        (3, " " * 900),
        (4, long_word),
        (4, long_word),
        (4, "b" + "a" * 5001),
        (5, "12." * 400),
    ]
    records += [
        (None, "".join(rng.choices(FRAGMENTS, k=5000))),
        (6, f"short {long_word[:900]}!{long_word[:700]} end"),
    ]
    encoded_df = BytePairEncoding(spark, path, part_bytes=101).encode(
        documents(spark, records), round_trip=True
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in records
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    ) == Counter(
        (doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_byte_level_decoding_round_trips_and_skips_unknown_ids(spark):
    codec = BytePairEncoding(spark, TOKENIZER_DIR / "byte_bpe_50k.json")
    records = [(1, "".join(FRAGMENTS)), (2, "")]
    assert rows(codec.decode(codec.encode(documents(spark, records)))) == row_multiset(
        *records
    )
    invalid_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, [64, None, -1, 10**6, 65]), (3, [127])],
    )
    assert rows(codec.decode(invalid_df)) == row_multiset((1, ""), (2, "ab"), (3, "�"))
    assert not rows(codec.encode(documents(spark, [])))


def test_rejects_unsupported_options(path):
    spec = json.loads(path.read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(spec))


def test_rejects_pre_tokenizer_that_does_not_split_on_whitespace():
    spec = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_text())
    spec["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="white space"):
        Vocabulary(json.dumps(spec))


def test_sample_corpus_round_trips_match_reference_tokenizer(spark, data_root):
    reference_tokenizer = Tokenizer.from_file(
        str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
    )
    expected = Counter()
    for doc_id, text in read_rows(data_root / "sf0.01", "documents", "doc_id", "text"):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert rows(queries.token_round_trips(spark, str(data_root / "sf0.01"))) == expected
