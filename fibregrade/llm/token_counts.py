"""Exact token counts from a finite-state form of the tokenizer, without materializing tokens.

BPE has bounded lookahead, so it is a deterministic transducer (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Here a state is the pending text whose tokenization is
not yet final, and a transition outputs the number of tokens that its character finalizes. The full
transition table is too large to build, so each worker lazily compiles the transitions it needs.

Texts are split into chunks that are processed in parallel. Each chunk gets a map from its possible
entry states to an exit state and a token count, and a prefix scan composes those maps (Mytkowicz et
al., "Data-Parallel Finite-State Machines", 2014). One long text therefore parallelizes as well as
many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fibregrade.llm import arrays
from fibregrade.llm.frames import broadcast_model, sanitize_text, with_kernel_columns
from fibregrade.llm.piece_model import SPACE_MARK, PieceModel, load_model

CHUNK_LENGTH = 128
# A worker's transition cache is reset above this size. That costs time but never changes a count.
MAX_TRANSITIONS = 900_000

_START_STATE = 0
# Symbols below this represent characters that never merge; the value is their token count. Symbol 0
# adds no tokens and terminates a text. Higher symbols are the letters of the model's alphabet.
_FIRST_LETTER = 5
# This many symbols before a chunk are almost always enough to predict its entry state.
_WARMUP_LENGTH = 16


class CountingTransducer:
    """A token-counting transducer whose states and transitions are compiled lazily."""

    def __init__(
        self, model: PieceModel, max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._model = model
        self._max_transitions = max_transitions
        self._inputs = {
            letter: symbol
            for symbol, letter in enumerate(model.alphabet, _FIRST_LETTER)
        }
        self._forget()

    def input_of(self, character: str) -> int:
        character = character.replace(" ", SPACE_MARK)
        standalone_token_count = (
            1 if character in self._model.ranks else len(character.encode())
        )
        return self._inputs.get(character, standalone_token_count)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from `states`, and return exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << 32 | symbols
            transitions = self._transitions.get(keys)
            if (missing := np.flatnonzero(transitions < 0)).size:
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.array(
                    [self._compile(*divmod(k, 1 << 32)) for k in new_keys.tolist()]
                )
                self._transitions.add(new_keys, compiled)
                transitions[missing] = compiled[inverse]
            states = transitions >> 32
            token_counts += transitions & 0xFFFFFFFF
        return states, token_counts

    def limit_memory(self) -> None:
        """Reset the transition cache if it is too large, invalidating existing state ids."""
        if len(self._transitions) > self._max_transitions:
            self._forget()

    def _forget(self) -> None:
        self._open_texts = [""]
        self._states = {"": _START_STATE}
        self._transitions = arrays.IntMap(default=-1)

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, packed as next state (high 32 bits) and count (low 32 bits)."""
        text = self._open_texts[state]
        if symbol < _FIRST_LETTER:
            return (
                _START_STATE << 32
                | self._model.piece_ends(text).bit_count() - 1 + symbol
            )
        text += self._model.alphabet[symbol - _FIRST_LETTER]
        final_boundaries = self._model.settled_ends(text)
        pending_text = text[final_boundaries.bit_length() - 1 :]
        if pending_text not in self._states:
            self._states[pending_text] = len(self._open_texts)
            self._open_texts.append(pending_text)
        return self._states[pending_text] << 32 | final_boundaries.bit_count() - 1


def _split_into_chunks(
    transducer: CountingTransducer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per chunk and each text's row offset. Every text is zero-padded."""
    code_points, offsets = arrays.code_points(texts)
    symbols = arrays.map_characters(code_points, transducer.input_of, np.int32)
    # The space before a text is the model's leading space, which is omitted for empty texts.
    symbols[offsets[:-1][np.diff(offsets) == 1]] = 0
    chunk_offsets = arrays.lengths_to_offsets(np.diff(offsets) // CHUNK_LENGTH + 1)
    padded = np.zeros(chunk_offsets[-1] * CHUNK_LENGTH, np.int32)
    padded[
        arrays.concat_ranges(chunk_offsets[:-1] * CHUNK_LENGTH, np.diff(offsets))
    ] = symbols[:-1]
    return padded.reshape(-1, CHUNK_LENGTH), chunk_offsets


def _state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> list[np.ndarray]:
    """Map each chunk and entry slot to the next chunk's entry slot and the emitted token count.

    Slot 0 holds the state predicted by the warm-up. An exit state with no slot in the next chunk
    is given a new one until the maps are closed, so they contain the true path even if the
    predictions are wrong.
    """
    num_chunks = len(chunks)
    predicted_states, _ = transducer.run(
        np.full(num_chunks, _START_STATE), chunks[:, -_WARMUP_LENGTH:]
    )
    entry_states = [np.append(_START_STATE, predicted_states)]
    next_slots = []
    counts = []
    while (active_idx := np.flatnonzero(entry_states[-1][:num_chunks] >= 0)).size:
        exit_states, emitted = transducer.run(
            entry_states[-1][active_idx], chunks[active_idx]
        )
        slot_matches = np.array(
            [slot[active_idx + 1] == exit_states for slot in entry_states]
        )
        is_new = ~slot_matches.any(axis=0)
        next_slots.append(np.zeros(num_chunks, np.int64))
        next_slots[-1][active_idx] = np.where(
            is_new, len(entry_states), slot_matches.argmax(axis=0)
        )
        counts.append(np.zeros(num_chunks, np.int64))
        counts[-1][active_idx] = emitted
        entry_states.append(np.full(num_chunks + 1, -1))
        entry_states[-1][active_idx[is_new] + 1] = exit_states[is_new]
    return [np.column_stack(next_slots), np.column_stack(counts)]


def _prefix_scan(next_slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return cumulative token counts at chunk boundaries, composing maps with a doubling stride."""
    stride = 1
    while stride < len(next_slots):
        intermediate_slots = next_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], intermediate_slots, axis=1
        )
        stride *= 2
    return np.append(0, counts[:, 0])


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str]
) -> np.ndarray:
    transducer.limit_memory()
    chunks, chunk_offsets = _split_into_chunks(transducer, texts)
    return np.diff(_prefix_scan(*_state_maps(transducer, chunks))[chunk_offsets])


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of each full text, or 0 if null or empty.

    This is a row-wise transformation with no shuffle: duplicates are kept and empty input gives
    empty output. Other columns pass through, and an existing `n_tokens` is overwritten.
    """
    transducer = broadcast_model(
        docs.sparkSession, CountingTransducer(load_model(model_path))
    )

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [count_tokens_per_text(transducer.value, texts.to_pylist())]

    return with_kernel_columns(
        docs, count_batch_tokens, "n_tokens long", sanitize_text(text_column)
    )
