"""Test BPE encoding and decoding against the `tokenizers` library and naive pairwise merging."""

import random
import struct
from pathlib import Path

import pytest
import tokenizers

from cartlake.llm.bpe import MergeTable, Tokenizer, decode_documents, encode_documents
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    records,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    latin_chars = [*map(chr, [*range(0x250), *range(0x2010, 0x2028)]), "€"]
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "aa",
        "12",
    ]
    unicode_chars = [
        chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF
    ]
    return [
        *(text for _, text in make_edge_case_documents() if text is not None),
        *(f"a{character}b {character}{character}1" for character in latin_chars),
        *(
            "".join(rng.choices(latin_chars + fragments * 20, k=30))
            for _ in range(1000)
        ),
        *("".join(rng.choices(unicode_chars, k=20)) for _ in range(300)),
        *(
            pattern * count
            for pattern in ("a", "ab", "!", "é", "ha")
            for count in (*range(40), 20_000)
        ),
        "<|ENDOFTEXT|> é",
    ]


@pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
def test_encode_and_decode_match_tokenizers_library(name):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    tokenizer = Tokenizer(Path(tokenizer_path(name)).read_text("utf-8"))
    for text in make_edge_case_texts():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text) == pack_token_ids(ids), text[:80]
        assert tokenizer.decode(pack_token_ids(ids)) == reference.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_naive_bpe(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(vocabulary, k=2)
        if "".join(pair) not in vocabulary and len("".join(pair)) < 7:
            merges.append(pair)
            vocabulary.append("".join(pair))
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    table = MergeTable({"type": "BPE", "vocab": token_to_id, "merges": merges})
    for _ in range(200):
        tokens = rng.choices("ab", k=rng.randint(1, 25))
        word = "".join(tokens)
        while merge_positions := [
            i for i in range(len(tokens)) if tokens[i : i + 2] in merges
        ]:
            best_pos = min(
                merge_positions, key=lambda i: merges.index(tokens[i : i + 2])
            )
            tokens[best_pos : best_pos + 2] = ["".join(tokens[best_pos : best_pos + 2])]
        assert table.encode(word) == pack_token_ids(
            [token_to_id[token] for token in tokens]
        )


def test_rejects_non_bpe_vocabulary():
    with pytest.raises(ValueError, match="byte-level BPE"):
        MergeTable({"type": "WordPiece"})


def test_edge_case_rows_match_tokenizers_library(spark):
    rows = [*make_edge_case_documents(), (None, "No id"), (1, "twice"), (1, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    encodings = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded = records(encode_documents(docs_df, tokenizer_path(WORD_ENDS), decode=True))
    assert_conflicting_columns_preserved(encoded)
    actual = (
        (row["doc_id"], row["token_ids"], row["n_tokens"], row["decoded"])
        for row in encoded
    )
    expected = (
        (doc_id, pack_token_ids(ids), len(ids), reference.decode(ids, False))
        for doc_id, ids in encodings
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_path(BYTES)
    decoded_df = decode_documents(
        encode_documents(documents(spark, make_edge_case_documents()), path), path
    )
    assert collect_sorted(decoded_df.drop("n_tokens")) == [
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    ]
