"""The vocabulary of a SentencePiece BPE model, and how its texts fall into independent spans."""

from __future__ import annotations

import re
from dataclasses import dataclass

SPACE = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """What encoding needs of a model: ``pieces`` maps each ordinary piece to ``(id, score)``.

    ``bytes_from`` is the id of the piece for byte 0; the other 255 follow it.
    """

    pieces: dict
    bytes_from: int
    size: int

    @property
    def longest_space(self) -> int:
        return max((len(p) for p in self.pieces if not p.strip(SPACE)), default=1)


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read the vocabulary of a BPE model with byte fallback.

    Texts are normalised by putting one space in front and writing spaces as
    U+2581, so models with any other normalisation are refused, as are those
    with pieces that span the start of a word.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    processor = SentencePieceProcessor(model_file=model_file)
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(processor.serialized_model_proto())
    rules = spec.normalizer_spec
    if (spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or spec.trainer_spec.treat_whitespace_as_suffix):
        raise ValueError(f"{model_file}: only BPE models with byte fallback and plain normalisation are supported")
    kinds = spec.SentencePiece
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
        raise ValueError(f"{model_file}: user-defined and unused pieces are not supported")
    pieces = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError(f"{model_file}: pieces that span the start of a word are not supported")
    first_byte = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE)
    return PieceVocabulary(pieces, first_byte, len(spec.pieces))


def span_pattern(vocabulary: PieceVocabulary) -> re.Pattern:
    """Spans of normalised text that no piece crosses: words with the spaces before them.

    Long runs of spaces are cut into runs as long as the longest piece of
    spaces, which is how the model itself cuts them.
    """
    return re.compile(f"{SPACE}{{{vocabulary.longest_space}}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")


def normalised(text: str | None) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""
