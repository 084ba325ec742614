import os
import zlib

import numpy as np
import pytest
import tokenizers

from lexitrend.llm.encoding import TextEncoder, safe_pieces
from lexitrend.llm.packing import hilbert_keys, pack
from lexitrend.llm.token_counts import token_counts
from tests.llm.builders import documents, odd_texts


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text: str) -> list[int]:
    return tokenizers.Tokenizer.from_file(file(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, name):
    texts = odd_texts()
    rows = {r.doc_id: r for r in token_counts(documents(spark, texts), file(name)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].n_bytes == len((text or "").encode())
        assert rows[i].n_tokens == len(library_ids(name, text or ""))


def test_counts_with_a_sentence_piece_model(spark):
    rows = token_counts(documents(spark, [None, "two words"]), file("piece_bpe_32k.model")).collect()
    assert sorted(r.n_tokens for r in rows)[0] == 0 and max(r.n_tokens for r in rows) > 1


def test_characters_split_as_the_library_does():
    texts = [f"a{chr(c)}b 1{chr(c)} {chr(c)}" for c in range(0, 0x3100, 7)]
    library = tokenizers.Tokenizer.from_file(file("byte_bpe_50k.json"))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in TextEncoder(file("byte_bpe_50k.json"))(texts)] == expected


def test_long_texts_split_without_loss():
    text = odd_texts()[11]
    pieces = safe_pieces(text, 1000)
    assert "".join(pieces) == text and len(pieces) > 50
    assert all(piece[0].isspace() for piece in pieces[1:])


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packing_round_trip(spark):
    texts = odd_texts()
    rows = pack(documents(spark, texts), file("byte_bpe_50k.json"), length=256).collect()
    sequences, docs = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.start, r.ids))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(docs[i]) for x in part]
        assert ids == library_ids("byte_bpe_50k.json", text or "") + [1]
    ends = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        ends.append(at)
    assert sorted(sequences) == list(range(len(sequences))) and sum(end < 256 for end in ends) <= 1


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert token_counts(none, file("byte_bpe_50k.json")).count() == 0
    assert pack(none, file("byte_bpe_50k.json")).count() == 0
