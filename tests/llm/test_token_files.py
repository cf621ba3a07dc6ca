"""Token files: exact round trips, random access and file order (texts made up for the test)."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gemlytics.llm import token_files
from gemlytics.llm.token_files import SHARD, build_grammar, read_shard, read_token_files, write_token_files


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 50, 40)
    cases = [np.concatenate([phrase if rng.random() < 0.7 else rng.integers(0, 50, 9) for _ in range(400)]), np.zeros(1000, dtype=int),
             np.zeros(0, dtype=int), np.array([3]), np.array([3, 3, 3])]
    for ids in cases:
        grammar = build_grammar(ids, 50)
        assert np.array_equal(grammar.decode(), ids)
        for _ in range(50):
            start, stop = sorted(rng.integers(0, len(ids) + 1, 2))
            assert np.array_equal(grammar.decode(start, stop), ids[start:stop])
    assert len(build_grammar(cases[0], 50).symbols) < len(cases[0]) / 5


def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    rng = random.Random(2)
    words = ["Hello", "wörld's", "n't", "x1y22", "　a", "a\x1cb", "Éte", "<|endoftext|>", "...", "I'LL", "́", "\xa0", "😀é"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "", "\t ", "\r\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(i * 3 % 151 - 5, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, "long " * 30000), (1003, "b"), (1003, "a"), (None, "z")]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), scratch, file, end_id=2, by_word=True)
    tokenizer, want, start = Tokenizer.from_file(file), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(tuple(r) for r in read_token_files(spark, scratch).select("start", "doc_id", "n_tokens", "ids_crc32").collect())
    assert [(d, s, n, c) for s, d, n, c in got] == want
    row = spark.read.schema(SHARD).parquet(scratch).first().asDict()
    assert read_shard(row).decode(0, 1).tolist() == read_shard(row).decode()[:1].tolist()


def test_words_are_remembered_without_the_signs_after_them():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, signs = ["Alpha", "beta", "gammaray", "x<|endoftext|>y"], [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
    ends = [*signs, "%%%", "=\u0338", ".'s", "'s,", "-'", "#\u0301a"]
    texts = [f"{w}{e} {w}{e}{w}" for w in words for e in ends]
    encoder, tokenizer = token_files._Encoder(file, by_word=True), Tokenizer.from_file(file)
    got = np.concatenate([ids for _, _, ids in encoder.encode(pa.array(texts))])
    assert got.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]
    encoder._forget()
    list(encoder.encode(pa.array([f"{w}{e}" for w in words[:3] for e in ("%%%", "###", "***", "&&&", "-")])))
    assert len(encoder.places) == 3 + 5


def test_no_documents(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch, file, end_id=2)
    assert read_token_files(spark, scratch).count() == 0
