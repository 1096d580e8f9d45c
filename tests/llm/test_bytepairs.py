from __future__ import annotations

import os
import random

import pytest
import tiktoken

from logrill.llm import bytepairs
from tests.llm.conftest import texts_by_id


@pytest.fixture(scope="module")
def ranks_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def _library(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=bytepairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def _single_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left."""
    parts = [word] if word in ranks else [word[i:i + 1] for i in range(len(word))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        _, i = min(pairs)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_ids_match_the_library_and_decode_to_the_text(repeated_docs, no_docs, ranks_path):
    with open(ranks_path) as file:
        library = _library(bytepairs.parse_ranks(file.read()))
    texts = texts_by_id(repeated_docs)
    rows = bytepairs.decode(bytepairs.encode(repeated_docs, ranks_path), ranks_path).collect()
    assert len(rows) == repeated_docs.count()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert sorted(bytepairs.round_trip(repeated_docs, ranks_path).collect(), key=str) == sorted(rows, key=str)
    assert bytepairs.encode(no_docs, ranks_path).count() == 0


def test_every_character_is_split_like_the_library(ranks_path):
    with open(ranks_path) as file:
        own = bytepairs.BytePairEncoder(file.read())
    library = _library(own.merges.ranks)
    texts = [f"a{c} {c}{c}b'{c}" for c in map(chr, [*range(0x3100), *range(0xFE00, 0xFFFF, 7), *range(0x10000, 0x1FFFF, 97)])]
    assert [ids.tolist() for ids in own.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_merges_in_any_rank_order_equal_single_merges():
    """Also where a merge makes a pair of lower rank than its own."""
    pick = random.Random(5)
    for _ in range(300):
        made = list({"".join(pick.choice("abc") for _ in range(pick.randrange(2, 5))).encode() for _ in range(12)})
        ranks = {bytes([b]): b for b in range(256)} | {token: 256 + i for i, token in enumerate(made)}
        words = ["".join(pick.choice("abc") for _ in range(n)).encode() for n in range(30)]
        assert [list(ids) for ids in bytepairs.Merges(ranks).encode(words)] == [
            _single_merges(word, ranks) if word else [] for word in words]


def test_missing_ids_and_cut_characters(spark, ranks_path):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0])], "doc_id bigint, ids array<int>")
    decoded = {r["doc_id"]: r["decoded"] for r in bytepairs.decode(rows, ranks_path).collect()}
    assert decoded[1] is None and decoded[2] == b"" and len(decoded[3]) == 1
    with pytest.raises(ValueError):
        bytepairs.parse_ranks("YQ== 0")
