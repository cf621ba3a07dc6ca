"""Byte-level token ids against the reference encoder (texts made up for the test)."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from gemlytics.llm.byte_pairs import PATTERN, BytePairs, encoded, parts_of, token_digests


def rank_table(name: str) -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}


def reference(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(5)
    signs = ["'", "s", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "ß", "é", "漢字", "😀", "٣", "½", "12", "...", "==", "<|endoftext|>", "the", "ing", "A"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 80))) for _ in range(400)]
    letters = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(20, 400))) for _ in range(100)]
    return [*texts, *letters, "a" * 5000, "ab" * 3000, " " * 3000 + "x", "=" * 999, "the quick brown fox " * 2000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_words_get_the_ids_that_merging_gives(name):
    ranks = rank_table(name)
    pairs, known, rng = BytePairs(ranks), reference(ranks), random.Random(3)
    words = [rng.randbytes(rng.randint(1, 60)) for _ in range(500)]
    words += [b"".join(rng.choices(list(ranks), k=rng.randint(2, 6))) for _ in range(5000)]
    for word in words:
        assert pairs.encode(word) == known._encode_single_piece(word)


def test_every_character_is_split_like_the_reference(spark):
    # Letters and digits of the newest Unicode versions may be unknown to one of the libraries.
    text = [" a" + chr(i) + "1 " for i in range(0x3000) if not 0xD800 <= i < 0xE000]
    known = reference(rank_table("byte_bpe_50k.tiktoken"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = dict(encoded(spark.createDataFrame(list(enumerate(text)), "doc_id long, text string"), file).select("doc_id", "ids").collect())
    assert [t for i, t in enumerate(text) if np.frombuffer(got[i], "<u4").tolist() != known.encode_ordinary(t)] == []


def test_digests_of_odd_rows(spark):
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, None), (-2, "", "x"), (None, "b c", "x"), (0, texts[0], "x")]
    known = reference(rank_table("byte_bpe_50k.tiktoken"))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        ids = np.array(known.encode_ordinary(text or ""), dtype="<u4")
        want.append((doc_id, len(ids), sha(ids.tobytes()), sha((text or "").encode())))
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in token_digests(docs).collect()), key=key) == sorted(want, key=key)
    assert token_digests(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    for text in odd_texts():
        parts = list(parts_of(text, 7))
        assert "".join(parts) == text
        known = regex.compile(PATTERN)
        assert [w for p in parts for w in known.findall(p)] == known.findall(text)
