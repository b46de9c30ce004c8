"""Byte-pair encoding (BPE) using a priority queue of merge ranks over a doubly linked symbol list.

Vocabulary files use the JSON format of the ``tokenizers`` library. That library is used only for
the normaliser and pre-tokeniser defined in the file, so that Unicode classes match it exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterlake.llm.arrays import (
    WHITESPACE_TABLE,
    RaggedArray,
    build_byte_class_table,
    hash_pairs,
    concat_ranges,
)
from rosterlake.sources.paths import StoragePath

MERGED_AWAY = -1

# Words repeat so often that the lookups saved by large chunks outweigh the extra cache misses.
WORD_CHUNK_BYTES = 1024 * 1024
_CACHE_SLOTS, _KEY_BYTES = 1 << 20, 24

# Pre-tokenisers whose tokens never cross a ``Vocabulary.distinct_words`` boundary: the default
# byte-level pattern, and the pattern used by vocabularies with an end-of-word suffix.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDS = {
    "type": "Split",
    "pattern": _WORD_PATTERN,
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRE_TOKENISERS = (
    _BYTE_LEVEL | {"use_regex": True},
    {"type": "Sequence", "pretokenizers": [_WORDS, _BYTE_LEVEL | {"use_regex": False}]},
)
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _build_ending_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the possible last two bytes of text ending in any of ``characters``."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


# A word ends before whitespace that follows non-whitespace, and before a period or comma that
# follows a lowercase Latin letter. The scans stop at U+3000 (whitespace) and U+024F (letters).
_WORD_ENDS = (
    (
        ~_build_ending_table(filter(str.isspace, map(chr, range(0x3001)))),
        WHITESPACE_TABLE,
    ),
    (
        _build_ending_table(filter(str.islower, map(chr, range(0x250)))),
        build_byte_class_table(b".,"),
    ),
)


def merge_pairs(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> int:
    """Merge adjacent symbols in place, lowest rank first, and return the number of merges.

    Ties go to the leftmost pair. A merge writes the merged token id to the left position and
    ``MERGED_AWAY`` to the right. Stale queue entries are skipped when popped, so n symbols take
    O(n log n) steps.
    """
    get_rank, end = ranks.get, len(symbols)
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    queue = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(queue)
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 1))
    merge_count = 0
    while queue:
        rank, left = heappop(queue)
        right = next_links[left]
        if right == end or get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = merged_id = merged_ids[rank]
        symbols[right] = MERGED_AWAY
        merge_count += 1
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank((symbols[prev_idx], merged_id))) is not None
        ):
            heappush(queue, (rank, prev_idx))
        if (
            next_idx < end
            and (rank := get_rank((merged_id, symbols[next_idx]))) is not None
        ):
            heappush(queue, (rank, left))
    return merge_count


def _cache_keys(words: RaggedArray) -> np.ndarray:
    """Pack each word's padded bytes and length into a fixed-width key, or zeros if it is too long."""
    lengths = np.where(words.lengths < _KEY_BYTES, words.lengths, 0)
    keys = np.zeros((len(words), _KEY_BYTES), np.uint8)
    keys[np.arange(_KEY_BYTES) < lengths[:, None]] = words.values[
        concat_ranges(words.starts, lengths)
    ]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class WordCache:
    """Fixed-size, direct-mapped cache for a function that maps words to lists of integers.

    Each word hashes to one slot and evicts its previous entry. Long words and results with more
    than ``width`` values are never cached. All values must fit the dtype ``kind``.
    """

    def __init__(
        self,
        compute_fn: Callable[[bytes], list[int]],
        width: int,
        kind: type = np.int32,
    ) -> None:
        self._function, self._width = compute_fn, width
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._sizes = np.zeros(_CACHE_SLOTS, np.uint8)
        self._numbers = np.zeros((_CACHE_SLOTS, width), kind)

    def results(self, words: pa.Array) -> RaggedArray:
        """Return the result for each word, computing it on a cache miss."""
        keys = _cache_keys(RaggedArray.of_binary(words))
        slots = reduce(hash_pairs, keys.T) % len(self._keys)
        is_short = keys[:, -1] > 0
        misses = np.flatnonzero(~is_short | (self._keys[slots] != keys).any(axis=1))
        miss_results = map(
            self._function, words.take(misses).to_numpy(zero_copy_only=False)
        )
        computed = RaggedArray.of_lists(
            pa.array(list(miss_results), pa.list_(pa.int32()))
        )

        cached = self._numbers[slots].ravel()
        values = np.concatenate([cached, computed.values])
        starts = self._width * np.arange(len(words))
        sizes = self._sizes[slots].astype(np.int64)
        starts[misses], sizes[misses] = len(cached) + computed.starts, computed.lengths

        cacheable = misses[is_short[misses] & (sizes[misses] <= self._width)]
        write_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._keys[write_slots], self._sizes[write_slots] = (
            keys[inserts],
            sizes[inserts],
        )
        self._numbers[write_slots] = values.take(
            starts[inserts, None] + np.arange(self._width), mode="clip"
        )
        return RaggedArray.of_lengths(values[concat_ranges(starts, sizes)], sizes)


class Vocabulary:
    """BPE vocabulary holding token ``ids``, merge ``ranks`` and merged token ids (``products``)."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(t[name] for t in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Unsupported vocabulary: a {model['type']} model with {unsupported}"
            )

        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.ranks = {
            (self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self.products = [self.ids[a + b] for a, b in merges]
        self._text_steps = {
            step: config[step] for step in ("normalizer", "pre_tokenizer")
        }

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary from a file on the submitting machine or a URI that Spark can read."""
        if urlparse(path).scheme:
            return cls(json.loads(StoragePath(spark, path).read_text()))
        return cls(json.loads(Path(path).read_bytes()))

    def distinct_words(self, texts: RaggedArray) -> tuple[pa.Array, RaggedArray]:
        """Split texts at boundaries that no token can cross and dictionary-encode the words.

        Returns the distinct words and each text as indices into them. If no safe boundaries are
        known for the pre-tokeniser, each text is treated as a single word.
        """
        data = texts.values
        raw_bytes = texts.values.tobytes()
        is_boundary = np.zeros(len(data), bool)
        for ending_table, delimiter_table in _WORD_ENDS if self._is_wordwise else ():
            positions = (
                np.flatnonzero(
                    np.frombuffer(raw_bytes.translate(delimiter_table), bool)[2:]
                )
                + 2
            )
            is_boundary[positions] = ending_table[
                data[positions - 2], data[positions - 1]
            ]
        is_boundary[texts.ends_of_rows()[0]] = True
        boundaries = texts.places(is_boundary)
        words = (
            RaggedArray(data, np.append(boundaries.values, len(data)))
            .to_binary()
            .dictionary_encode()
        )
        return words.dictionary, boundaries.with_values(words.indices.to_numpy())

    def symbol_runs(self, word: bytes) -> Iterator[list[int]]:
        """Yield the unmerged symbol ids of each pre-token. A special token yields its single id."""
        normalise, pre_tokenise = self._splitters
        for part in filter(
            None, self._special_pattern.split(word.decode(errors="replace"))
        ):
            if part in self.special_ids:
                yield [self.special_ids[part]]
                continue
            for token, _ in pre_tokenise(normalise(part)):
                symbols = map(self.ids.get, [*token[:-1], token[-1] + self.word_end])
                yield [symbol for symbol in symbols if symbol is not None]

    @cached_property
    def _is_wordwise(self) -> bool:
        normaliser = self._text_steps["normalizer"]
        normalisers = normaliser.get("normalizers", [normaliser]) if normaliser else []
        return (
            self._text_steps["pre_tokenizer"] in _WORDWISE_PRE_TOKENISERS
            and all(step in _WORDWISE_NORMALISERS for step in normalisers)
            and not re.search(r"[\s.,]", "".join(self.special_ids))
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern[str]:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _splitters(self) -> tuple[Callable, Callable]:
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokeniser = Tokenizer.from_str(json.dumps(self._text_steps | empty_model))
        normaliser = tokeniser.normalizer
        pre_tokeniser = tokeniser.pre_tokenizer
        return (
            str if normaliser is None else normaliser.normalize_str,
            (
                (lambda text: [(text, None)])
                if pre_tokeniser is None
                else pre_tokeniser.pre_tokenize_str
            ),
        )
