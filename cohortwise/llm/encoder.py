"""Encode texts with the ``tokenizers`` library, tokenizing each distinct word only once."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortwise.llm.texts import Texts, Words, offsets, slice_by_weight, concat_ranges

# Size limit, in bytes, of the word-to-token-ID cache that a worker keeps between blocks.
_CACHE_BYTES = 64 * 2**20
# Chunk size, in bytes, used when splitting long texts into words.
STRETCH_BYTES = 2**22
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class WordwiseEncoder:
    """Encode full texts word by word, splitting only at boundaries the tokenizer is known to use."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._can_cut = (
            config["normalizer"] is None
            and [
                pre_tokenizer.get(key)
                for key in ("type", "use_regex", "add_prefix_space")
            ]
            == ["ByteLevel", True, False]
            and not any(
                set(token["content"]) & set(" .,")
                or token["rstrip"]
                or token["single_word"]
                for token in config["added_tokens"]
            )
        )
        self._memo: list[pa.RecordBatch] = []

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them. No special tokens are added."""
        token_ids = []
        token_counts = np.zeros(len(texts), np.int64)
        for words in self._stretches(texts):
            vocab_tokens = self._ids_of(words.vocabulary)
            vocab_offsets = vocab_tokens.offsets.to_numpy()
            starts = vocab_offsets[words.ids]
            lengths = np.diff(vocab_offsets)[words.ids]
            token_ids.append(
                vocab_tokens.values.to_numpy()[concat_ranges(starts, lengths)]
            )
            token_counts += np.diff(offsets(lengths)[words.bounds])
        return np.concatenate(token_ids), offsets(token_counts)

    def _stretches(self, texts: Texts) -> Iterator[Words]:
        """Yield the words in consecutive byte chunks. Every chunk has an entry, possibly empty, for each text."""
        start, chunk_size = 0, STRETCH_BYTES
        while start + 2 * chunk_size < len(texts.data):
            words = self._words(
                Texts(
                    texts.data[start : start + chunk_size],
                    (texts.bounds - start).clip(0, chunk_size),
                )
            )
            # The last word may cross the chunk boundary, so carry it over to the next chunk.
            yield Words(
                words.texts,
                words.starts[:-1],
                words.ends[:-1],
                words.bounds.clip(max=len(words) - 1),
            )
            start = start + words.starts[-1]
            chunk_size = STRETCH_BYTES if len(words) > 1 else 2 * chunk_size
        yield self._words(Texts(texts.data[start:], (texts.bounds - start).clip(0)))

    def _words(self, texts: Texts) -> Words:
        """Split texts into words at boundaries the ByteLevel pre-tokenizer is guaranteed to use.

        It always splits between a letter and a period or comma, and between non-whitespace and a space.
        """
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._can_cut:
            is_letter = (data | 0x20) - ord("a") < 26
            is_non_space_end = (data > ord(" ")) & (data < 0x7F)
            # No character from U+00C0 to U+07FF is whitespace.
            is_non_space_end[1:] |= (
                (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
            )
            is_boundary[1:-1] = is_non_space_end[:-1] & (data[1:] == ord(" "))
            is_boundary[1:-1] |= is_letter[:-1] & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            texts,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.bounds),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # The oldest cache entries hold the most frequent words, so evict the newest ones.
        if sum(batch.nbytes for batch in self._memo) > _CACHE_BYTES:
            del self._memo[len(self._memo) // 2 :]
        cache = pa.Table.from_batches(
            self._memo, pa.schema({"word": words.type, "ids": _TOKEN_IDS_TYPE})
        )
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch(
            {"word": words.take(misses), "ids": self._ask(words.take(misses))}
        )
        self._memo += [new_entries] * bool(len(misses))
        token_ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_entries["ids"]]
        )
        return token_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _ask(self, words: pa.Array) -> pa.ListArray:
        token_ids = [np.empty(0, np.uint32)]
        token_counts = [np.empty(0, np.int64)]
        for batch_slice in slice_by_weight(pc.binary_length(words).to_numpy(), 2**12):
            strings = [
                word.decode(errors="replace")
                for word in words[batch_slice].to_numpy(zero_copy_only=False)
            ]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            token_counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
        return pa.ListArray.from_arrays(
            offsets(np.concatenate(token_counts)), np.concatenate(token_ids)
        )
