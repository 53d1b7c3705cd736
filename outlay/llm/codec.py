"""Per-task tokenizer wrapper that processes Arrow arrays with as few tokenizer calls as possible."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from outlay.llm.batches import slices, split_words

IDS = pa.list_(pa.int32())

_TEXTS_PER_CALL = 1024
_WORDS_PER_TEXT = 64
_CACHE_BYTES = 32 << 20
# The longest contraction suffix that pre-tokenizers split off as a unit.
_CONTRACTION = "'ll"
# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,!?;:"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]*$"


class Codec:
    """Encodes and decodes exactly as the tokenizer does, validating each fast path before use."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], IDS)

        vocabulary = self._tokenizer.get_vocab()
        self._tokens = np.full(max(vocabulary.values()) + 2, "", object)
        self._tokens[list(vocabulary.values())] = list(vocabulary)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.array(
            [bool(suffix) and t.endswith(suffix) for t in self._tokens]
        )

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_fixed_token = max(
            len(token.encode()) for token in [_CONTRACTION, *added_tokens]
        )
        self._ignores_spacing = self._splits_into({" a \t\n\v\f\rb ": "ab"}) and all(
            token.split() == [token] for token in added_tokens
        )
        probes = {
            letter + mark: letter.lower() + mark
            for letter, mark in product(_LETTERS, _MARKS)
        }
        self._folds_plain_words = self._splits_into(probes) and all(
            token.strip(_LETTERS + _MARKS) for token in added_tokens
        )

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text by calling the tokenizer directly."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. If whitespace is only a delimiter, encode each distinct word once."""
        encode_fn = (
            self._encode_by_word if self._ignores_spacing else self._encode_array
        )
        return pa.concat_arrays(
            [encode_fn(texts[chunk].cast(pa.string())) for chunk in slices(texts)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids. If the tokenizer has no decoder, join the tokens with spaces."""
        if self._tokenizer.decoder is not None:
            texts = (
                self._tokenizer.decode(row.as_py(), skip_special_tokens=False)
                for row in ids
            )
            return pa.array(texts, pa.string())
        token_lists = (
            self._tokens.take(row.values.to_numpy(), mode="clip").tolist()
            for row in ids
        )
        return pa.array(
            (" ".join(filter(None, tokens)) for tokens in token_lists), pa.string()
        )

    def _splits_into(self, probes: dict[str, str]) -> bool:
        """Check that each key encodes to the same ids as its value encoded one character at a time."""
        characters = list(set("".join(probes.values())))
        ids_by_char = dict(zip(characters, self.encode_each(characters)))
        expected_ids = [
            [token for char in chars for token in ids_by_char[char]]
            for chars in probes.values()
        ]
        return self.encode_each(list(probes)) == expected_ids

    def _encode_array(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_PER_CALL)
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded = [
            pa.array(self.encode_each(batch.to_pylist()), IDS) for batch in batches
        ]
        return pa.chunked_array(encoded, IDS).combine_chunks()

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        if not self._folds_plain_words:
            return words.spell(self._remembered(words.distinct))
        letters = pc.utf8_lower(pc.utf8_rtrim(words.distinct, _MARKS))
        normalized = pc.binary_join_element_wise(
            letters, pc.utf8_ltrim(words.distinct, _LETTERS), " "
        )
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD)
        parts = split_words(pc.if_else(is_plain, normalized, words.distinct))
        return words.spell(parts.spell(self._remembered(parts.distinct)))

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words from the per-task cache, encoding only cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        # Build the hash table on the batch's words, which are the smaller side of the lookup.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)[misses]
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._words
        ) + np.arange(len(misses))
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        encoded = self._encode_bare_words(alpha_words), self._encode_array(other_words)
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def _encode_bare_words(self, words: pa.Array) -> pa.Array:
        """Encode words in space-joined batches if end-of-word tokens mark every word boundary."""
        if len(words) and self._ends_word.any():
            bounds = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")
            ids = self._encode_array(texts).flatten()
            word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            if len(word_ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        return self._encode_array(words)
