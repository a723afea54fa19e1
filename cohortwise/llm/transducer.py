"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of
that pair's text (Berglund and van der Merwe, 2023). A state therefore only needs to track the candidate
tokens that are partially matched. Each transition emits the change in the running token count, which is
negative if the byte lets several tokens merge. Lowercasing and pre-tokenization are built into the same states.

The state space is finite but far larger than the part a corpus visits, so transitions are compiled
lazily on first use.
"""

import json
from bisect import bisect_right
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from cohortwise.errors import InputError

START_STATE = 0

# Contractions that are split off as separate words, and the pre-tokenization and normalization the states implement.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A transition table entry is the next state's row offset + the emitted count + this bias, so it is never 0.
_BIAS = 128


class _Token(NamedTuple):
    spelling: bytes
    ends_word: bool
    left: int | None = None
    right: int | None = None


class _WordState(NamedTuple):
    """BPE state within the current word."""

    # Change in the token count if the word ends here.
    closing: int = 0
    # ID of the last token, if this position turns out to be a token boundary.
    last: int | None = None
    # Sets of partially matched tokens, each paired with the count at its start minus the current count.
    open_tokens: tuple[tuple[int, int], ...] = ()


class _State(NamedTuple):
    partial: bytes = b""
    undecided: str = ""
    kind: str = "space"
    word: _WordState = _WordState()


class MergeRules:
    """BPE tokens, numbered in merge order, and the rules for which tokens may be adjacent.

    A set of tokens with the same first byte is stored as a bitmask. Each token's bit is followed by those of
    the tokens that extend it, latest merge first, so each merge excludes one contiguous range of bits.
    """

    def __init__(self, model: dict):
        self._tokens = _read_tokens(model)
        self._grown_from = defaultdict(list)
        self._merges = defaultdict(list)
        for token_id, token in enumerate(self._tokens):
            if token.left is not None:
                self._grown_from[token.left].append(token_id)
                self._merges[token.left, self._tokens[token.right].spelling[0]].append(
                    token_id
                )
        self._by_bit = defaultdict(list)
        self._bit = {}
        self._bit_after = {}
        self._with_byte = defaultdict(int)
        self._with_end = defaultdict(int)
        for byte_token_id in range(2 * 256):
            self._place(byte_token_id)
        self.forget()

    def forget(self) -> None:
        """Clear the lazily computed caches. This invalidates existing word states."""
        self._sets, self._set_numbers = [], {}
        self._barred = cache(self._bar)
        self._followers = cache(self._follow)
        self._narrowed = cache(self._narrow)

    def verify(self) -> None:
        """Check that each token's bytes encode to that same token, as they do in a trained vocabulary."""
        for token_id, token in enumerate(self._tokens[2 * 256 :], 2 * 256):
            if (
                self._barred(
                    token.left, token_id, self._tokens[token.right].spelling[0]
                )
                >> self._bit[token.right]
                & 1
            ):
                raise InputError(
                    f"The tokenizer's merges can never give {token.spelling!r}."
                )

    def step(self, word_state: _WordState, byte: int) -> tuple[_WordState, int]:
        candidates = []
        for set_id, offset in (
            *word_state.open_tokens,
            (self._followers(word_state.last, byte), 0),
        ):
            longer_set_id, complete_id, can_end_word = self._narrowed(set_id, byte)
            if longer_set_id is not None:
                candidates.append((longer_set_id, offset))
            if complete_id is not None:
                last_id, delta = complete_id, offset + 1
            if can_end_word:
                end_delta = offset + 1
        return (
            _WordState(
                end_delta - delta,
                last_id,
                tuple([(set_id, offset - delta) for set_id, offset in candidates]),
            ),
            delta,
        )

    def _place(self, token_id: int) -> None:
        token = self._tokens[token_id]
        first_byte = token.spelling[0]
        self._bit[token_id] = len(self._by_bit[first_byte])
        self._by_bit[first_byte].append(token_id)
        for depth, byte in enumerate(token.spelling):
            self._with_byte[first_byte, depth, byte] |= 1 << self._bit[token_id]
        self._with_end[first_byte, len(token.spelling), token.ends_word] |= (
            1 << self._bit[token_id]
        )
        for extension_id in reversed(self._grown_from.get(token_id, [])):
            self._place(extension_id)
        self._bit_after[token_id] = len(self._by_bit[first_byte])

    def _bar(self, left_id: int | None, rank_limit: int, first_byte: int) -> int:
        """Return a bitmask of tokens whose prefix would merge with ``left_id``, or its suffix, before ``rank_limit``."""
        if left_id is None:
            return 0
        mask = self._barred(self._tokens[left_id].right, left_id, first_byte)
        for merge_id in self._merges.get((left_id, first_byte), []):
            if merge_id < rank_limit:
                prefix_id = self._tokens[merge_id].right
                extensions = self._grown_from.get(prefix_id, [])
                n_earlier = bisect_right(extensions, merge_id - 1)
                end = (
                    self._bit_after[extensions[n_earlier]]
                    if n_earlier < len(extensions)
                    else self._bit[prefix_id] + 1
                )
                mask |= (1 << end) - (1 << self._bit[prefix_id])
        return mask

    def _follow(self, last_id: int | None, first_byte: int) -> int:
        full_mask = (1 << len(self._by_bit[first_byte])) - 1
        return self._set_number(
            first_byte,
            0,
            full_mask & ~self._barred(last_id, len(self._tokens), first_byte),
        )

    def _narrow(self, set_id: int, byte: int) -> tuple[int | None, int | None, bool]:
        """Filter a token set to the tokens whose next byte is ``byte``.

        Returns the set of longer tokens, the completed non-final token, and whether a word-final token completes.
        """
        first_byte, depth, mask = self._sets[set_id]
        mask &= self._with_byte.get((first_byte, depth, byte), 0)
        non_final_mask = mask & self._with_end.get((first_byte, depth + 1, False), 0)
        final_mask = mask & self._with_end.get((first_byte, depth + 1, True), 0)
        longer_mask = mask ^ non_final_mask ^ final_mask
        return (
            (
                self._set_number(first_byte, depth + 1, longer_mask)
                if longer_mask
                else None
            ),
            (
                self._by_bit[first_byte][non_final_mask.bit_length() - 1]
                if non_final_mask
                else None
            ),
            final_mask != 0,
        )

    def _set_number(self, first_byte: int, depth: int, mask: int) -> int:
        set_id = self._set_numbers.setdefault(
            (first_byte, depth, mask), len(self._sets)
        )
        if set_id == len(self._sets):
            self._sets.append((first_byte, depth, mask))
        return set_id


def _read_tokens(model: dict) -> list[_Token]:
    # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_to_char = {byte: chr(byte) for byte in printable} | {
        byte: chr(256 + i) for i, byte in enumerate(non_printable)
    }
    tokens = [
        _Token(bytes([byte]), ends_word)
        for byte in range(256)
        for ends_word in (False, True)
    ]
    token_ids = {
        byte_to_char[token.spelling[0]]
        + model["end_of_word_suffix"] * token.ends_word: token_id
        for token_id, token in enumerate(tokens)
    }
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise InputError(
                f"The tokenizer's merge of {left!r} and {right!r} is out of order or redundant."
            )
        left_token = tokens[token_ids[left]]
        right_token = tokens[token_ids[right]]
        token_ids[left + right] = len(tokens)
        tokens.append(
            _Token(
                left_token.spelling + right_token.spelling,
                right_token.ends_word,
                token_ids[left],
                token_ids[right],
            )
        )
    if not token_ids.keys() <= model["vocab"].keys():
        raise InputError(
            "The tokenizer's vocabulary lacks some bytes or merged tokens."
        )
    return tokens


def _is_supported(config: dict) -> bool:
    model = config["model"]
    unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


class Transducer:
    """Lazily compiled transducer over NFC-normalized UTF-8 bytes.

    A state is the offset of its row in the transition table. A space always transitions to ``START_STATE``.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not _is_supported(config):
            raise InputError(
                "Only lower-casing byte-level BPE tokenizers with word ends can be compiled."
            )
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.rules = MergeRules(config["model"])
        self._splitter = pre_tokenizers.Split(
            Regex(_SPLIT_PATTERN), "removed", invert=True
        )
        self._lower = cache(normalizers.Lowercase().normalize_str)
        self._kind = cache(self._classify)
        self.forget()

    def __len__(self) -> int:
        """Return the number of states compiled so far."""
        return len(self._states)

    def forget(self) -> None:
        """Evict all compiled states except ``START_STATE``."""
        self.rules.forget()
        self._states, self._rows = [_State()], {_State(): START_STATE}
        self._table = np.zeros(256 * 1024, np.int32)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``chunks`` from its entry state and return the exit states and token counts."""
        counts = np.full(len(states), -_BIAS * len(chunks), np.int32)
        for symbols in chunks:
            indices = states + symbols
            entries = self._table.take(indices)
            if not entries.all():
                for index in np.unique(indices[entries == 0]).tolist():
                    self._compile(index)
                entries = self._table.take(indices)
            states = entries & ~255
            counts += entries & 255
        return states, counts

    def run_one(self, state: int, symbols: bytes) -> tuple[int, int]:
        count = 0
        for symbol in symbols:
            entry = self._table.item(state + symbol) or self._compile(state + symbol)
            state = entry & ~255
            count = count + (entry & 255) - _BIAS
        return state, count

    def _compile(self, index: int) -> int:
        next_state, emitted = self._step(self._states[index >> 8], index & 255)
        row = self._rows.setdefault(next_state, 256 * len(self._states))
        if row == 256 * len(self._states):
            self._states.append(next_state)
            if row == len(self._table):
                self._table.resize(row + 256 * (len(self._states) // 4), refcheck=False)
        self._table[index] = entry = row + emitted + _BIAS
        return entry

    def _step(self, state: _State, byte: int) -> tuple[_State, int]:
        encoded = state.partial + bytes([byte])
        leading_ones = 8 - (encoded[0] ^ 0xFF).bit_length()
        if len(encoded) < min(leading_ones, 4):
            return state._replace(partial=encoded), 0
        text = state.undecided + self._lower(encoded.decode(errors="ignore"))
        kind = state.kind
        word_state = state.word
        emitted = 0
        while text:
            piece, next_kind = text[0], self._kind(text[0])
            if next_kind != kind or kind == "digit":
                kind, word_state, emitted = (
                    "space",
                    _WordState(),
                    emitted + word_state.closing,
                )
                if piece == "'":
                    if any(
                        contraction.startswith(text) and contraction != text
                        for contraction in _CONTRACTIONS
                    ):
                        break
                    if text.startswith(_CONTRACTIONS):
                        piece = next(filter(text.startswith, _CONTRACTIONS))
                        next_kind = "contraction"
            kind, text = next_kind, text[len(piece) :]
            for symbol in piece.encode() if kind != "space" else b"":
                word_state, delta = self.rules.step(word_state, symbol)
                emitted += delta
        return _State(b"", text, kind, word_state), emitted

    def _classify(self, character: str) -> str:
        """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
        for kind, prefix, expected_pieces in (
            ("space", "", 0),
            ("letter", "a", 1),
            ("mark", "!", 1),
        ):
            if (
                len(self._splitter.pre_tokenize_str(prefix + character))
                == expected_pieces
            ):
                return kind
        return "digit"
