"""Count tokens without materializing them, by running a compiled transducer over chunks of text.

Texts are split into chunks at arbitrary byte offsets, and all chunks in a batch are processed in lockstep.
Each chunk yields a map from its entry state to its exit state and token count. A parallel prefix scan
composes the maps, so one very long text is counted as fast as many short ones.
"""

import re
import unicodedata
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import normalizers

from cohortwise.limits import Limit
from cohortwise.llm.tasks import (
    Columns,
    WorkerCachedBroadcast,
    apply_text_kernel,
    read_tokenizer,
    with_struct_fields,
)
from cohortwise.llm.texts import Texts, byte_class, offsets
from cohortwise.llm.transducer import START_STATE, Transducer

# Limit on the compiled states a worker caches between batches, at about 2 KB each.
TRANSDUCER_STATES = Limit("spark.cohortwise.llm.transducerStates", 100_000)

CHUNK_BYTES = 64
# Placeholder for special tokens: a digit between spaces also ends the preceding word and counts as one token.
_SINGLE_TOKEN_TEXT = " 0 "
_END_OF_TEXT = -1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, with token counts matching the ``tokenizers`` library.

    The file must define a lowercasing byte-level BPE tokenizer with an end-of-word suffix; anything else raises
    ``InputError``. No special tokens are added, and any already in a text count as one token each. Null or empty
    texts have zero bytes and zero tokens. Invalid UTF-8 bytes count as replacement characters.

    Document IDs are ignored, and duplicate rows are each counted. Long texts are processed in chunks without
    truncation, and empty input produces empty output. Other columns are preserved, unless an output column of
    the same name overwrites them.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(spark, tokenizer_file)
    Transducer(tokenizer_json).rules.verify()
    kernel = partial(
        _count,
        WorkerCachedBroadcast(spark, Transducer, tokenizer_json),
        TRANSDUCER_STATES.get(spark),
    )
    return with_struct_fields(
        docs, apply_text_kernel(kernel, "n_bytes long, n_tokens long")
    )


def _count(
    shared: WorkerCachedBroadcast[Transducer], most_states: int, texts: Texts
) -> Columns:
    transducer = shared.get()
    token_counts = np.zeros(len(texts), np.int64)
    # Tokens never span whitespace, so it is safe to split on any that does not appear in a special token.
    separators = set(b" \t\n") - set("".join(transducer.special_strings).encode())
    for stretch in texts.stretches(byte_class(bytes(set(range(256)) - separators))):
        if len(transducer) > most_states:
            transducer.forget()
        token_counts[stretch.rows] += count_tokens_per_text(transducer, stretch.texts)
    return {"n_bytes": texts.lengths, "n_tokens": token_counts}


def count_tokens_per_text(transducer: Transducer, texts: Texts) -> np.ndarray:
    chunks, bounds = _split_into_chunks(texts, transducer.special_strings)
    return _compose_state_maps(*_build_state_maps(transducer, chunks, bounds))[
        bounds[:-1]
    ]


def _split_into_chunks(
    texts: Texts, special_tokens: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one column per chunk, and the index of each text's first chunk.

    Every text is padded with at least one trailing space.
    """
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    normalizer, padded = normalizers.NFC(), []
    for raw in texts.to_arrow().to_pylist():
        text = special_pattern.sub(_SINGLE_TOKEN_TEXT, raw.decode(errors="replace"))
        encoded = (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizer.normalize_str(text)
        ).encode()
        padded.append(encoded + b" " * (CHUNK_BYTES - len(encoded) % CHUNK_BYTES))
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES).T.copy()
    return chunks, offsets([len(text) // CHUNK_BYTES for text in padded])


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate each chunk for every entry state reachable from the previous chunk.

    Each row is a (chunk, entry state) pair. Returns each row's token count and successor row. Row i is
    chunk i in its predicted entry state; extra rows are needed only inside very long unbroken words.
    """
    predicted_states = _predict_entry_states(transducer, chunks)
    exit_states, counts = transducer.run(predicted_states, chunks)
    successors = np.arange(1, len(predicted_states) + 1)
    successors[bounds[1:] - 1] = _END_OF_TEXT
    is_last = successors == _END_OF_TEXT
    extra_rows: dict[tuple[int, int], int] = {}
    extra_counts, links = [], {}
    for row in np.flatnonzero(exit_states[:-1] != predicted_states[1:]).tolist():
        chunk, state = row + 1, int(exit_states[row])
        while (
            not is_last[chunk - 1]
            and state != predicted_states[chunk]
            and (chunk, state) not in extra_rows
        ):
            links[row] = extra_rows[chunk, state] = len(predicted_states) + len(
                extra_rows
            )
            state, count = transducer.run_one(state, chunks[:, chunk].tobytes())
            extra_counts.append(count)
            row, chunk = links[row], chunk + 1
        links[row] = (
            _END_OF_TEXT
            if is_last[chunk - 1]
            else extra_rows.get((chunk, state), chunk)
        )
    successors = np.pad(successors, (0, len(extra_rows)))
    successors[list(links)] = list(links.values())
    return np.append(counts, extra_counts).astype(np.int64), successors


def _predict_entry_states(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict each entry state from the previous chunk's last word. Exact if that chunk contains a space."""
    up_to_last_space = np.logical_or.accumulate(chunks[::-1] == ord(" "))[::-1]
    suffixes = np.where(up_to_last_space, np.uint8(ord(" ")), chunks)[
        ~up_to_last_space.all(axis=1)
    ]
    exit_states, _ = transducer.run(
        np.full(chunks.shape[1], START_STATE, np.int32), suffixes
    )
    return np.roll(exit_states, 1)


def _compose_state_maps(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum token counts from each row to the end of its text by pointer jumping, doubling the span each step."""
    active_rows = np.flatnonzero(successors != _END_OF_TEXT)
    while active_rows.size:
        next_rows = successors[active_rows]
        counts[active_rows] += counts[next_rows]
        successors[active_rows] = successors[next_rows]
        active_rows = active_rows[successors[active_rows] != _END_OF_TEXT]
    return counts
