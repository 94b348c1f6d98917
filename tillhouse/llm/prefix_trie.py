"""Batch byte-pair encoding (BPE) of words using a prefix trie.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix, so it is
enough to know the last token of every prefix. This is the unique token that is a suffix of the
prefix and is compatible with the preceding token (Berglund and van der Merwe, 2023). A depth-first
traversal computes it once per trie node, regardless of how many words share that node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

_PAIR_CACHE_SIZE = 1 << 18

# Tokens are represented with one character per byte. A word-final byte is a different symbol from
# the same byte elsewhere, and is marked by adding this offset to its code point.
_WORD_END_SHIFT = 0x1000
_TERMINAL_KEY = ""


class TrieEncoder:
    """Byte-level BPE encoder. Merges must be in rank order, and each must create a new token."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._pair_ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        symbols_by_id = {
            token_id: self._spell(token) for token, token_id in vocabulary.items()
        }
        reachable = {
            token_id for token_id, symbols in symbols_by_id.items() if len(symbols) == 1
        }
        for rank, (left, right) in enumerate(merges):
            left_id, right_id, merged_id = (
                vocabulary[left],
                vocabulary[right],
                vocabulary[left + right],
            )
            if merged_id in self._origins or not all(
                part_id in self._origins or len(symbols_by_id[part_id]) == 1
                for part_id in (left_id, right_id)
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} is out of training order"
                )
            # A token is unreachable if encoding its own text does not produce it.
            if {left_id, right_id} <= reachable and self._stay_apart(left_id, right_id):
                reachable.add(merged_id)
            self._pair_ranks[left_id, right_id] = rank
            self._origins[merged_id] = rank, left_id, right_id
        self._tokens = {symbols_by_id[token_id]: token_id for token_id in reachable}
        self._prefixes = {
            token[:end] for token in self._tokens for end in range(1, len(token) + 1)
        }

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word, in time linear in the word length."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in self._spell(word + self._word_end):
                node = node.setdefault(symbol, {})
            node[_TERMINAL_KEY] = word

        encodings = {}
        # The (id, start position) of the last token of each prefix on the path to the current node.
        last_tokens: list[tuple[int, int]] = []
        stack = [(0, "", *entry) for entry in trie.items()]
        while stack:
            depth, suffix, symbol, node = stack.pop()
            del last_tokens[depth:]
            if symbol == _TERMINAL_KEY:
                encodings[node] = _backtrack_token_ids(last_tokens)
                continue
            # Track the longest suffix of the current path that is a prefix of some token.
            suffix += symbol
            while suffix and suffix not in self._prefixes:
                suffix = suffix[1:]
            last_tokens.append(self._last_token(suffix, last_tokens))
            stack += [(depth + 1, suffix, *entry) for entry in node.items()]
        return encodings

    def _last_token(
        self, suffix: str, last_tokens: list[tuple[int, int]]
    ) -> tuple[int, int]:
        start = len(last_tokens) + 1 - len(suffix)
        while suffix:
            token_id = self._tokens.get(suffix)
            if token_id is not None and (
                not start or self._may_follow(last_tokens[start - 1][0], token_id)
            ):
                return token_id, start
            suffix, start = suffix[1:], start + 1
        raise ValueError("The vocabulary lacks a token for one of the bytes")

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return True if no merge across the token boundary applies before both tokens are formed.

        Undoes the merges at the boundary in reverse order. Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._pair_ranks.get((left_id, right_id), math.inf) >= rank_limit:
            left_rank, _, left_suffix_id = self._origins.get(
                left_id, (-1, left_id, left_id)
            )
            right_rank, right_prefix_id, _ = self._origins.get(
                right_id, (-1, right_id, right_id)
            )
            if left_rank > right_rank:
                rank_limit, left_id = left_rank, left_suffix_id
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right_id = right_prefix_id
            else:
                return True
        return False

    def _spell(self, text: str) -> str:
        word = text.removesuffix(self._word_end)
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
            if word and word != text
            else word
        )


def _backtrack_token_ids(last_tokens: list[tuple[int, int]]) -> list[int]:
    ids, end = [], len(last_tokens)
    while end:
        token_id, end = last_tokens[end - 1]
        ids.append(token_id)
    return ids[::-1]
