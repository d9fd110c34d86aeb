"""Token counts and piece ids against the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from quotesense.llm.common import tokenizer_file
from quotesense.llm.piece_codec import PieceTransducer, decode_pieces, encode_pieces
from quotesense.llm.pieces import load_vocabulary, normalised, span_pattern
from quotesense.llm.token_counts import MergeTable, count_tokens

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL))


def made_up_texts():
    choose = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz    \n\t.,=-_#0123456789éàñ中文字あ😀ABC▁"
    texts = ["".join(choose.choice(letters[:k]) for _ in range(choose.randint(0, 150)))
             for k in (2, 3, 5, 28, 30, len(letters)) for _ in range(60)]
    spaces = [" " * k + w for k in range(40) for w in ("", "a", "😀", "the ")]
    return texts + spaces + ["a" * 99, "=" * 99, "<s> </s> <unk>", "\x00", ""]


def test_merging_and_shortest_paths_equal_the_library(library):
    vocabulary = load_vocabulary(tokenizer_file(MODEL))
    pattern, table, transducer = span_pattern(vocabulary), MergeTable(vocabulary), PieceTransducer(vocabulary)
    for text in made_up_texts():
        ids = library.encode(text)
        assert table.count(pattern.findall(normalised(text))).sum() == len(ids), repr(text)
        assert transducer.encode(text).tolist() == ids, repr(text)
        assert transducer.decode(transducer.encode(text)) == text.replace("▁", " ")


def test_counts_and_ids_of_stored_and_odd_rows(stored, odd_docs, no_docs, library):
    for docs in (stored, odd_docs):
        texts = [(r.doc_id, r.text or "") for r in docs.collect()]
        ids = [library.encode(t) for _, t in texts]
        counts = count_tokens(docs, tokenizer_file(MODEL)).collect()
        assert [tuple(r) for r in counts] == [
            (i, len(t.encode()), len(x), len(x) > 4096) for (i, t), x in zip(texts, ids)]
        encoded = encode_pieces(docs, tokenizer_file(MODEL))
        assert [r.ids for r in encoded.collect()] == ids
        assert [r.text for r in decode_pieces(encoded, tokenizer_file(MODEL)).collect()] == [
            t.replace("▁", " ") for _, t in texts]
    assert count_tokens(no_docs, tokenizer_file(MODEL)).count() == 0
    assert encode_pieces(no_docs, tokenizer_file(MODEL)).count() == 0
