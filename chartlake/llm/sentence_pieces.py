"""Count tokens with a SentencePiece BPE model.

These models have no explicit merge list. The base symbols are characters, and two adjacent symbols merge
if they form a vocabulary token, highest score first. The `sentencepiece` package loads the model and
normalizes the texts.
"""

import re
from collections.abc import Callable
from functools import cached_property

from sentencepiece import SentencePieceProcessor

from chartlake.llm.batches import decode_utf8
from chartlake.llm.merging import UNMERGEABLE, Merges, TokenCountCache, count_bpe_merges

# Represents a space in normalized text.
_SPACE_MARKER = "\u2581"

_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)


class SentencePieceCounter:
    """Token counter for UTF-8 texts. The model is loaded lazily so that instances are cheap to serialize."""

    def __init__(self, model: Callable[[], bytes]):
        self._model = model

    def check_supported(self) -> None:
        """Raise unless the model has byte fallback and `count` agrees with SentencePiece on each vocabulary token."""
        processor = SentencePieceProcessor(model_proto=self._model())
        if not any(map(processor.is_byte, range(len(processor)))):
            raise ValueError(
                "only SentencePiece models with byte fallback can be counted"
            )
        token_texts = [
            token.replace(_SPACE_MARKER, " ") for token in _scores(processor)
        ]
        if any(
            self.count(text.encode()) != len(processor.encode(text))
            for text in token_texts
        ):
            raise ValueError(
                "only SentencePiece BPE models without symbols of their own can be counted"
            )

    @cached_property
    def count(self) -> Callable[[bytes], int]:
        processor = SentencePieceProcessor(model_proto=self._model())
        scores = _scores(processor)
        vocab = {token: token_id for token_id, token in enumerate(scores)}
        merges = _merges(scores, vocab)

        def count_piece_tokens(piece: str) -> int:
            """Count the tokens in a piece. An out-of-vocabulary character counts as one token per byte."""
            n_symbols = sum(
                1 if char in vocab else len(char.encode()) for char in piece
            )
            return n_symbols - count_bpe_merges(
                [vocab.get(char, UNMERGEABLE) for char in piece], merges
            )

        # Words can be counted independently unless a token spans a word boundary.
        pretokenize = (
            _WORD_PATTERN
            if all(map(_WORD_PATTERN.fullmatch, scores))
            else _WHOLE_TEXT_PATTERN
        ).findall
        cached_count = TokenCountCache(count_piece_tokens).__getitem__
        return lambda text: sum(
            map(cached_count, pretokenize(processor.normalize(decode_utf8(text))))
        )


def _scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each regular token, excluding byte, control, unknown and unused tokens."""
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    regular_ids = (
        token_id
        for token_id in range(len(processor))
        if not any(check(token_id) for check in special_checks)
    )
    return {
        processor.id_to_piece(token_id): processor.get_score(token_id)
        for token_id in regular_ids
    }


def _merges(scores: dict[str, float], vocab: dict[str, int]) -> Merges:
    """Derive a merge rule from every split of a token into two vocabulary tokens, ranked by the token's score."""
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    splits = ((token[:i], token[i:]) for token in scores for i in range(1, len(token)))
    pairs = (
        (left, right) for left, right in splits if left in vocab and right in vocab
    )
    return Merges.ranked(
        ((ranks[scores[left + right]], (left, right)) for left, right in pairs), vocab
    )
