"""Tokenizer adapters with two operations: splitting texts into pre-tokens and counting the tokens in each pre-token.

Tokens never cross pre-token boundaries, so a text's token count is the sum of its pre-tokens' counts.
"""

import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from copydesk.llm.words import to_space_prefixed_bytes, strings_from_buffer

LINE_FEED = 0x0A
CONTINUATION_BYTES = slice(0x80, 0xC0)
SPACE_MARK = "\u2581"


class Vocabulary(Protocol):
    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Return a list of pre-tokens for each text."""

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token when encoded as part of a text."""


class SentencePieceVocabulary:
    """SentencePiece adapter that splits texts at character boundaries whose byte pair occurs in no piece."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        probe = " A\ufb01\u00a0\t\n  e\u0301 "
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        if (
            not preserves_text
            or "<0x0A>" not in pieces
            or any("\n" in piece for piece in pieces)
        ):
            raise ValueError(
                "The model must leave texts unnormalised, fall back to bytes and merge no line feed"
            )
        self._may_merge = np.zeros((256, 256), bool)
        self._may_merge.flat[
            _byte_pairs("\n".join(pieces).replace(SPACE_MARK, " ").encode())
        ] = True
        self._may_merge[LINE_FEED, :] = self._may_merge[:, LINE_FEED] = False
        self._may_merge[:, CONTINUATION_BYTES] = True

    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        # SentencePiece treats its whitespace marker as a space and prepends a space to every non-empty text.
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        raw, text_bounds = to_space_prefixed_bytes(
            pc.replace_substring_regex(texts.filter(is_non_empty), SPACE_MARK, " ")
        )
        is_boundary = ~self._may_merge.take(_byte_pairs(b"\n" + raw + b"\n"))
        is_boundary[text_bounds] = True
        pre_token_bounds = np.flatnonzero(is_boundary)
        list_bounds = np.searchsorted(pre_token_bounds, text_bounds)[
            np.cumsum([0, *is_non_empty])
        ]
        return pa.LargeListArray.from_arrays(
            list_bounds, strings_from_buffer(raw, pre_token_bounds)
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        # Line feeds never merge, so prepending one isolates the pre-token from the model's leading space.
        n_prefix_tokens = len(self._model.encode("\n"))
        return [
            len(ids) - n_prefix_tokens
            for ids in self._model.encode(
                [f"\n{text}" for text in pre_tokens], num_threads=1
            )
        ]


class JsonVocabulary:
    """Adapter for a `tokenizers` JSON file, using its own pre-tokenizer. Each added token counts as one token."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._tokenizer.pre_tokenizer or any(
            t.lstrip or t.rstrip or t.single_word for t in added_tokens
        ):
            raise ValueError(
                "The tokenizer needs a pre-tokenizer, and added tokens that ignore their surroundings"
            )
        self._added = {token.content for token in added_tokens}
        self._added_raw = _compile_alternation(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._added_normalized = _compile_alternation(
            [token.content for token in added_tokens if token.normalized]
        )

    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._cut, texts.to_pylist()), pa.large_list(pa.large_string())
        )

    def _cut(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokens = self._added_raw.findall(text)
        for raw in self._added_raw.split(text):
            normalized = normalizer.normalize_str(raw) if normalizer else raw
            pre_tokens += self._added_normalized.findall(normalized)
            for part in self._added_normalized.split(normalized):
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)
                ]
        return pre_tokens

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        model = self._tokenizer.model
        return [
            1 if text in self._added else len(model.tokenize(text))
            for text in pre_tokens
        ]


def _byte_pairs(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - 1, ">u2", data, strides=(1,))


def _compile_alternation(strings: list[str]) -> re.Pattern:
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


def vocabulary_loader(path: str) -> Callable[[], Vocabulary]:
    """Validate a `.model` or `.json` file and return a loader that embeds it, so executors do not need the file."""
    classes_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    file = Path(path)
    if file.suffix not in classes_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    loader = partial(classes_by_suffix[file.suffix], file.read_bytes())
    loader()
    return loader
