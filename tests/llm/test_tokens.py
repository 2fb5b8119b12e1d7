import io
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import TEXTS, frame
from tokenizers import Tokenizer

from cinelake.llm import packing, token_files
from cinelake.llm.storage import Workspace
from cinelake.llm.tokens import Encoder


@pytest.fixture(scope="module")
def encoder():
    return Encoder(packing.tokenizer_file())


def whole(encoder, text):
    return encoder._tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "Be.", "é", "1", "'s", "<|endoftext|>", " ", "日", "x,y"]), max_size=12).map("".join))
def test_ids_are_those_of_the_whole_text(text):
    own = test_ids_are_those_of_the_whole_text.__dict__.setdefault("encoder", Encoder(packing.tokenizer_file()))
    assert np.frombuffer(own.encode(text), "<u4").tolist() == whole(own, text)


def test_the_name_of_an_added_token_becomes_its_id(encoder):
    plain = Tokenizer.from_file(packing.tokenizer_file())
    for text in ("<|endoftext|>", "a <|endoftext|> b", "one two<|endoftext|>\n  three"):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert plain.token_to_id("<|endoftext|>") in ids and ids == plain.encode(text, add_special_tokens=False).ids


def test_long_words_are_encoded_but_not_kept():
    own, text = Encoder(packing.tokenizer_file()), " ".join(["short", "x1" * 40, "y" * 60 + "!", "x1" * 40])
    for _ in range(2):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole(own, text)
    assert "short" in own._known and " " + "x1" * 40 not in own._known


def _best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 17), max_size=60))
def test_plan_uses_as_many_sequences_as_best_fit_decreasing(lengths):
    filled = {}
    for p in packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, 17):
        for i in range(p.count):
            filled.setdefault(p.sequence + i // p.per_sequence, []).append((p.offset + i % p.per_sequence * p.length, p.length))
    for places in filled.values():
        assert [at for at, _ in sorted(places)] == np.cumsum([0, *[n for _, n in sorted(places)]])[:-1].tolist()
        assert sum(n for _, n in places) <= 17
    assert len(filled) == _best_fit(lengths, 17)


def test_packed_pieces_make_up_every_document(spark, encoder):
    rows = packing.pack_documents(frame(spark), packing.tokenizer_file()).collect()
    for doc_id, text in TEXTS.items():
        ids = np.array([*whole(encoder, text), 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert all(r.length == 1024 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
    assert packing.pack_documents(frame(spark).limit(0), packing.tokenizer_file()).count() == 0


def test_token_files_give_back_every_document(spark, encoder):
    work = Workspace(spark, "tokens")
    listed = token_files.write_token_files(frame(spark), work, packing.tokenizer_file(), files=3, frame_bytes=1000)
    start = 0
    for row in token_files.read_token_files(listed, work).orderBy("doc_id").collect():
        ids = np.array([*whole(encoder, TEXTS[row.doc_id]), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_is_read_alone_and_damage_is_found():
    out = io.BytesIO()
    token_files.write_token_file(out, [(i, bytes([i, 0, 0, 0]) * i) for i in range(9)], frame_bytes=16)
    assert token_files.TokenFile(out).find(7) == b"\x07\0\0\0" * 7
    with pytest.raises(KeyError):
        token_files.TokenFile(out).find(99)
    raw = bytearray(out.getvalue())
    raw[12] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFile(io.BytesIO(raw)).find(0)
        token_files.TokenFile(io.BytesIO(raw)).find(3)
