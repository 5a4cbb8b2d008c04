"""Batched byte-pair encoding using a trie of the input words.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix. One *last token* per prefix
therefore describes the whole encoding, and it can be computed from the last tokens of the shorter prefixes. A
depth-first traversal of the trie keeps these states for the current path, so each shared prefix is computed only once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence

# Code point offset that shifts a word's last character out of the byte-level alphabet. The result represents that
# character with the end-of-word suffix, and guarantees that no word is a prefix of another.
_END_OF_WORD_OFFSET = 0x1000

_NO_MERGE_RANK = sys.maxsize


class MergeTable:
    """BPE merge rules, indexed for finding the last token of each prefix.

    Each merge must produce a new token from previously defined tokens, as BPE training does.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        alphabet: str,
        suffix: str,
    ):
        self._symbols = {character: vocabulary[character] for character in alphabet}
        self._symbols |= {
            _mark_end_of_word(character): vocabulary[character + suffix]
            for character in alphabet
        }
        vocab_size = max(vocabulary.values()) + 1
        self._length = [0] * vocab_size
        self._rank = [-1] * vocab_size
        self._right_part: list[int | None] = [None] * vocab_size
        self._merged_with: dict[int, dict[int, int]] = {}
        for token in self._symbols.values():
            self._length[token] = 1
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if self._length[token] or not (self._length[left] and self._length[right]):
                raise ValueError(
                    f"Merge {rank} does not make a new token out of earlier ones"
                )
            self._length[token] = self._length[left] + self._length[right]
            self._rank[token], self._right_part[token] = rank, right
            self._merged_with.setdefault(right, {})[left] = token

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each distinct word to its token ids. Words must be non-empty."""
        word_by_path = {word[:-1] + _mark_end_of_word(word[-1]): word for word in words}
        encodings = {}
        last_tokens: list[int] = []
        stack = [
            (0, symbol, node) for symbol, node in _build_trie(word_by_path).items()
        ]
        while stack:
            depth, symbol, node = stack.pop()
            del last_tokens[depth:]
            if isinstance(node, dict):
                self._advance(last_tokens, symbol)
                stack.extend([(depth + 1, edge, child) for edge, child in node.items()])
            else:
                self._advance(last_tokens, node[depth:])
                encodings[word_by_path[node]] = self._read_back(last_tokens)
        return encodings

    def _advance(self, last_tokens: list[int], symbols: str) -> None:
        """Extend the current prefix by each symbol in turn, appending each new prefix's last token to ``last_tokens``.

        Each new symbol is repeatedly merged with its left neighbor. The candidates are the preceding prefix's last
        token and its chain of right parts, each available only until the merge that consumes it. The earliest
        candidate whose merge with the new token ranks before that consuming merge is chosen.
        """
        merges_by_right = self._merged_with
        rank = self._rank
        right_part = self._right_part
        length = self._length
        for symbol in symbols:
            token = self._symbols[symbol]
            prefix_len = len(last_tokens)
            while prefix_len and (merges_by_left := merges_by_right.get(token)):
                best_left = None
                left = last_tokens[prefix_len - 1]
                consumed_rank = _NO_MERGE_RANK
                while left is not None:
                    if (
                        left in merges_by_left
                        and rank[merges_by_left[left]] < consumed_rank
                    ):
                        best_left = left
                    left, consumed_rank = right_part[left], rank[left]
                if best_left is None:
                    break
                token = merges_by_left[best_left]
                prefix_len = prefix_len - length[best_left]
            last_tokens.append(token)

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._length[tokens[-1]]
        return tokens[::-1]


def _mark_end_of_word(character: str) -> str:
    return chr(ord(character) + _END_OF_WORD_OFFSET)


def _build_trie(paths: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. A subtree with a single path is stored as that path's string."""
    root: dict = {}
    for path in paths:
        node = root
        for depth, symbol in enumerate(path, 1):
            child = node.setdefault(symbol, path)
            if child is path:
                break
            if isinstance(child, str):
                child = node[symbol] = {child[depth]: child}
            node = child
    return root
