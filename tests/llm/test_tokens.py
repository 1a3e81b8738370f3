"""Token ids against the public tokenizer libraries, and token files by exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from veilstream.llm.byte_bpe import SPLIT_PATTERN, Transducer, decode_stream, decode_texts, encode_texts, read_ranks
from veilstream.llm.packed_tokens import TokenFile, WordEncoder, pack_ids, read_token_files, unpack_ids, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "b", "é", " ", "the", "ing", "0", "12", "\n", "漢", "\U0001f600", "‍", "S", "'s", "....", "\t", "%%", "<|endoftext|>"]


def texts(n):
    rng = random.Random(9)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    return [None, "", *made, "".join(made) * 5]


def test_transducer_equals_tiktoken():
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    ours, split = Transducer(ranks), regex.compile(SPLIT_PATTERN)
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in texts(3000)[1:]:
        ids = ours.encode(text, split)
        assert ids == theirs.encode_ordinary(text)
        assert "".join(decode_stream(([i] for i in ids), ours.bytes_of)) == text


def test_rare_and_long_words_add_no_states():
    ranks = read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    ours, split = Transducer(ranks), regex.compile(SPLIT_PATTERN)
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, states = random.Random(4), len(ours.depth)
    words = ["".join(rng.choices("abehinorstu", k=n)) for n in [*range(1, 200), 9000]] + ["a" * 10_000]
    for word in words:  # made up for the test
        assert ours.encode(word, split) == theirs.encode_ordinary(word)
    assert len(ours.depth) == states


def test_encoded_columns_decode_to_their_texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(texts(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    got = decode_texts(encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t, _ in rows}
    assert encode_texts(docs.limit(0), path).count() == 0


def test_packed_ids_unpack_from_anywhere():
    rng = np.random.default_rng(0)
    for width in (1, 7, 16, 17, 32):
        ids = rng.integers(0, 2**width, 1000, dtype=np.uint32)
        data = pack_ids(ids, width)
        assert len(data) == -(-1000 * width // 8)
        assert all((unpack_ids(data, width, a, n) == ids[a:a + n]).all() for a, n in ((0, 1000), (3, 5), (999, 1), (10, 0)))


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rows = [(7 * i % 211, t) for i, t in enumerate(texts(200))]
    tokenizer = f"{FOLDER}/word_bpe_49k.json"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, f"{tmp_path}/files")
    reference = Tokenizer.from_file(tokenizer)
    reference.encode_special_tokens = True
    expected, at, all_ids = [], 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
        all_ids += ids
    assert sorted(map(tuple, read_token_files(spark, f"{tmp_path}/files").collect())) == expected
    files = [TokenFile(p.read_bytes()) for p in sorted(tmp_path.glob("files/part-*")) if p.stat().st_size]
    first = next(files[0].documents())[1]
    assert files[0].ids(0, len(first)).tolist() == first.tolist() == all_ids[:len(first)]
    assert sum(f.n_ids() for f in files) == len(all_ids)


class Counting:
    """A tokenizer that counts the texts it gets."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_reach_the_tokenizer_in_lines_and_only_once():
    encoder = WordEncoder(f"{FOLDER}/word_bpe_49k.json")
    reference, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
    rng = random.Random(5)
    made = ["".join(rng.choices("aeinorstéß$7'", k=rng.randint(1, 12))) for _ in range(5000)]  # made up for the test
    for _ in range(2):
        got = list(encoder.encode(pa.array([" ".join(made), None, made[0]])))
        assert [i.tolist() for i in got] == [reference.encode(t, add_special_tokens=False).ids for t in (" ".join(made), "", made[0])]
    assert encoder.tokenizer.texts < 50


def test_words_like_the_separator_keep_their_ids():
    encoder = WordEncoder(f"{FOLDER}/word_bpe_49k.json")
    words = ["plain", "\0", "a\0b", "\0\0", "\u00a0", "İ", "e\u0301", "\u0301", "<|endoftext|>", *map(str, range(300))]  # made up for the test
    ids, counts = encoder.encode_words(words)
    expected = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert counts.tolist() == [len(i) for i in expected]
    assert ids.tolist() == sum(expected, [])
