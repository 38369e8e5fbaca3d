"""Byte-pair encoding and decoding of documents, using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So of all the
tokens that end at a given position in a word, only one is compatible with the token preceding it.
An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, the compatible one is
stored, and the IDs are recovered by backtracking from the end. Runtime is linear in word length.

The vocabulary is a byte-level BPE file from the `tokenizers` library, and the IDs match that
library's output with `add_special_tokens=False`.
"""

import json
import math
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cartlake.llm.batches import map_rows

# Size limit for each worker's word cache and token-pair cache (about 50 MB each).
MAX_CACHE_ENTRIES = 1 << 18

# Vocabulary files store printable bytes as is and map the rest to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))
# Beyond Latin letters and common punctuation, Python and the `tokenizers` library may follow
# different Unicode versions, so such text falls back to that library's slower pre-tokenizer.
_NON_LATIN = re.compile(r"[^\x00-\u024f\u2010-\u2027\u20ac]")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_BYTE).encode("latin-1")


class MergeTable:
    """A vocabulary's BPE merge rules, used to encode individual words."""

    def __init__(self, model: dict) -> None:
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self._word_end = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }

        symbols_by_id = {
            token_id: self._token_symbols(token) for token, token_id in vocab.items()
        }
        # Map each reachable token to the merge that produces it: (rank, left ID, right ID).
        self._origin = {
            token_id: (-1, 0, 0)
            for token_id in symbols_by_id
            if len(symbols_by_id[token_id]) == 1
        }
        used_ids = set()
        for rank, (left, right) in enumerate(merges):
            pair_ids, token_id = (vocab[left], vocab[right]), vocab[left + right]
            used_ids.update(pair_ids)
            if all(
                part_id in self._origin for part_id in pair_ids
            ) and self._stay_apart(*pair_ids, rank):
                if token_id in used_ids:
                    raise ValueError(
                        f"{left + right!r} is merged before the merge that makes it"
                    )
                self._origin[token_id] = (rank, *pair_ids)

        self._suffixes = ahocorasick.Automaton()
        for token_id in self._origin:
            self._suffixes.add_word(
                symbols_by_id[token_id], (token_id, len(symbols_by_id[token_id]))
            )
        self._suffixes.make_automaton()
        self._compatible = lru_cache(MAX_CACHE_ENTRIES)(self._stay_apart)

    @staticmethod
    def _symbols(content: bytes, ends_word: bool) -> str:
        """Map each byte to a character, using a distinct symbol for an end-of-word byte."""
        symbols = content.decode("latin-1")
        return symbols[:-1] + chr(256 + content[-1]) if ends_word else symbols

    def _token_symbols(self, token: str) -> str:
        stem = token.removesuffix(self._word_end) or token
        return self._symbols(_token_to_bytes(stem), stem != token)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked before `rank_limit` crosses the boundary between two tokens.

        Undo the merges that produced the tokens, latest first. At each step, the pair at the
        boundary must not have a merge that takes priority over the one just undone. When ranks
        are tied, the leftmost merge takes priority.
        """
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origin[left]
            right_rank, right_start, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def encode(self, word: str) -> bytes:
        """Encode one word as packed token IDs."""
        symbols = self._symbols(word.encode(), bool(self._word_end))
        last_tokens: list[tuple[int, int]] = []
        for end, match in self._suffixes.iter(symbols):
            if end == len(last_tokens):
                token_id, length = match
                if length > end or self._compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens.append(match)
        if len(last_tokens) < len(symbols):
            raise ValueError(f"the vocabulary lacks a byte of {word!r}")
        token_ids, end = [], len(symbols) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            token_ids.append(token_id)
            end -= length
        return struct.pack(f"<{len(token_ids)}I", *reversed(token_ids))


def _get_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace in Latin text with a single space."""
    for space in "\t\n\v\f\r\x85\xa0":
        text = text.replace(space, " ")
    return re.sub("  +", " ", text) if "  " in text else text


def _build_latin_splitter(config: dict) -> Callable[[str], list[str]] | None:
    """Build a Python normalizer and pre-tokenizer, or return None if any step is unsupported."""
    steps: list[Callable] = []
    for step in _get_steps(config["normalizer"], "normalizers"):
        match step:
            case {"type": "NFC"}:
                steps.append(partial(unicodedata.normalize, "NFC"))
            case {"type": "Lowercase"}:
                steps.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                steps.append(_collapse_whitespace)
            case _:
                return None
    match _get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": word_pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            steps.append(regex.compile(word_pattern).findall)
        case _:
            return None

    def split(text):
        for step in steps:
            text = step(text)
        return text

    return None if regex.compile(word_pattern).groups else split


class Tokenizer:
    """Convert text to and from token IDs packed as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        pre_tokenizers = [
            step["type"]
            for step in _get_steps(config["pre_tokenizer"], "pretokenizers")
        ]
        unsupported = ("single_word", "lstrip", "rstrip", "normalized")
        if "ByteLevel" not in pre_tokenizers or decoder not in (None, "ByteLevel"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(token[option] for token in added_tokens for option in unsupported):
            raise ValueError("added tokens must match exactly as they are written")

        self._encode_word = lru_cache(MAX_CACHE_ENTRIES)(
            MergeTable(config["model"]).encode
        )
        self._split_latin = _build_latin_splitter(config)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._splitter = tokenizers.Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._added = {
            token["content"]: struct.pack("<I", token["id"]) for token in added_tokens
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )

        # Without a decoder, `tokenizers` joins the raw vocabulary strings with spaces.
        to_bytes, self._gap = (_token_to_bytes, b"") if decoder else (str.encode, b" ")
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._spellings = pa.array(
            [
                bytes_by_id[i] + self._gap if i in bytes_by_id else b""
                for i in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )

    def _words(self, text: str) -> list[str]:
        if self._split_latin and not _NON_LATIN.search(text):
            return self._split_latin(text)
        if self._splitter.normalizer is not None:
            text = self._splitter.normalizer.normalize_str(text)
        words = self._splitter.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(word).decode() for word, _ in words]

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs. Added tokens in the text map directly to their IDs."""
        return b"".join(
            self._added.get(part) or b"".join(map(self._encode_word, self._words(part)))
            for part in (self._added_pattern.split(text) if self._added else [text])
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed token IDs to text, skipping out-of-vocabulary IDs."""
        token_ids = np.frombuffer(packed_ids, "<u4")
        *_, data_buffer = self._spellings.take(
            token_ids[token_ids < len(self._spellings)]
        ).buffers()
        return data_buffer.to_pybytes().removesuffix(self._gap).decode(errors="replace")


@lru_cache(maxsize=1)
def _load_tokenizer(content: str) -> Tokenizer:
    return Tokenizer(content)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(file: Broadcast) -> Tokenizer:
    """Return the worker's tokenizer, reusing its tables and caches across tasks and jobs."""
    return _load_tokenizer(file.value)


def _broadcast_tokenizer_file(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the vocabulary file (a few MB), so it only needs to exist on the driver."""
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids` and `n_tokens`.

    `token_ids` holds packed little-endian unsigned 32-bit integers, as training loaders expect.
    With `decode`, the round-trip text is added as `decoded` in the same pass. Each text is encoded
    independently and in full, so document IDs, ties and duplicates have no effect. Null text yields
    no tokens, and invalid UTF-8 is replaced with U+FFFD. Output columns overwrite existing columns
    of the same name, and empty input returns an empty result.
    """
    tokenizer_broadcast = _broadcast_tokenizer_file(docs, tokenizer_path)

    def encode(text: bytes) -> tuple:
        tokenizer = _get_worker_tokenizer(tokenizer_broadcast)
        ids = tokenizer.encode(text.decode(errors="replace"))
        return (
            (ids, len(ids) // 4, tokenizer.decode(ids))
            if decode
            else (ids, len(ids) // 4)
        )

    output_schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if decode else ""
    )
    return map_rows(docs, encode, ["text"], output_schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `token_ids` with the decoded `text`. Null `token_ids` decode to an empty string."""
    tokenizer_broadcast = _broadcast_tokenizer_file(encoded_df, tokenizer_path)
    return map_rows(
        encoded_df,
        lambda ids: (_get_worker_tokenizer(tokenizer_broadcast).decode(ids or b""),),
        ["token_ids"],
        "text string",
    )
