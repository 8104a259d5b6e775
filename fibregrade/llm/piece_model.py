"""Vocabulary loading and piece boundary detection for SentencePiece BPE models.

BPE starts from single characters and repeatedly merges the adjacent pair that forms the lowest-rank
piece, taking the leftmost on ties. If no merge crosses a position, the text on either side can be
encoded independently. Both the encoder and the token counter rely on this property.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2 as model_format

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character that represents a space inside pieces.
SPACE_MARK = "▁"
NO_RANK = 1 << 30

_TEXT_CACHE_SIZE = 200_000


class PieceModel:
    """A BPE vocabulary indexed by piece id. `ranks` excludes byte and special pieces."""

    def __init__(
        self,
        pieces: Sequence[str],
        ranks: dict[str, int],
        byte_ids: Sequence[int],
        special_surfaces: dict[int, str],
    ) -> None:
        self.pieces = pieces
        self.ranks = ranks
        self.byte_ids = byte_ids
        self.special_surfaces = special_surfaces
        self.alphabet = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        self._growable = {
            piece[:end] for piece in ranks for end in range(1, len(piece))
        }
        self._ends: dict[str, int] = {}

    def piece_ends(self, text: str) -> int:
        """Return a bitmask of the piece boundary offsets in a short text, including offset 0."""
        if (boundaries := self._ends.get(text)) is None:
            if len(self._ends) >= _TEXT_CACHE_SIZE:
                self._ends.clear()
            offsets = accumulate(map(len, self._split(text)), initial=0)
            boundaries = self._ends[text] = sum(1 << offset for offset in offsets)
        return boundaries

    def settled_ends(self, text: str) -> int:
        """Return the subset of `piece_ends` that stays stable when more text is appended.

        A piece that extends past the text must start at a suffix that is a proper prefix of some
        piece, and the text before it is encoded independently. Boundaries common to all such cases
        are stable.
        """
        boundaries = self.piece_ends(text)
        for start in range(len(text)):
            if text[start:] in self._growable:
                boundaries &= self.piece_ends(text[:start])
        return boundaries

    def _split(self, text: str) -> list[str]:
        parts, get_rank = list(text), self.ranks.get
        ranks = [get_rank(left + right, NO_RANK) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < NO_RANK:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], NO_RANK)
        return parts


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    The file is read only on the driver. Raises `ValueError` for model settings that would produce
    different ids from the sentencepiece library.
    """
    return _parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> PieceModel:
    model = model_format.ModelProto.FromString(content)
    piece_types = model.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    scores = {
        entry.piece: entry.score
        for entry in model.pieces
        if entry.type == piece_types.NORMAL
    }
    surfaces = {piece_types.CONTROL: "", piece_types.UNKNOWN: trainer.unk_surface}
    special = {
        i: surfaces[e.type] for i, e in enumerate(model.pieces) if e.type in surfaces
    }
    requirements = {
        "BPE": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "no character mapping": not normalizer.precompiled_charsmap
        and not model.denormalizer_spec.precompiled_charsmap,
        "spaces kept": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "a leading space": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "no user-defined or unused pieces": len(scores) + len(special) + 256
        == len(model.pieces),
        "a piece for each character of a piece": set("".join(scores)) <= scores.keys(),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"the model must have: {', '.join(unmet)}")

    pieces = [entry.piece for entry in model.pieces]
    rank_by_score = {
        score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    return PieceModel(
        pieces, ranks, [pieces.index(f"<0x{b:02X}>") for b in range(256)], special
    )
