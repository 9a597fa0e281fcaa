import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import TEXTS, documents
from tickwise.llm.packing import ByteEncoder, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up for the tests: texts that spell out an added token, and one with a very long run of white space.
ODD = ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> <|endoftext|", "x" + " \n" * 600_000 + "y"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_every_piece_goes_to_the_tightest_open_window(lengths):
    lengths = sorted(lengths, reverse=True)
    numbers, offsets = best_fit(lengths, 16)
    room: dict[int, int] = {}
    for length, number, offset in zip(lengths, numbers, offsets):
        fitting = [r for r in room.values() if r >= length]
        assert room.get(number, 16) == (min(fitting) if fitting else 16) and offset == 16 - room.get(number, 16)
        room[number] = room.get(number, 16) - length


def test_ids_equal_those_of_the_vocabulary_library():
    from tokenizers import Tokenizer

    plain, fast = Tokenizer.from_file(PATH), ByteEncoder(PATH)
    for text in ["", " ", "a  b\n\n c\t", "It's 12345 o'clock, d'accord?", "éàü ñ 漢字 🙂🙂", "\x00\x7f\u00a0 \u2003x", "A" * 300] + ODD + [t or "" for _, t in TEXTS]:
        assert fast.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_windows_hold_every_token_once(spark):
    encoder = ByteEncoder(PATH)
    expected = Counter((i, np.array([*encoder.encode(t or ""), 1], "<u4").tobytes()) for i, t in TEXTS)
    docs = documents(spark, length=1, ids="x").repartition(2)
    rows = pack_documents(docs, PATH, window=64, group_size=50, with_ids=True).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"], r["doc_tokens"]].append((r["start"], bytes(r["ids"])))
    for pieces in windows.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 64
    for (i, tokens), pieces in texts.items():
        whole = b"".join(dict(sorted(pieces)).values())
        copies = len(pieces) // len(dict(pieces))
        assert len(whole) == 4 * tokens and expected[i, whole] == copies
    assert sum(r["length"] for r in rows) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    assert pack_documents(documents(spark, []), PATH).collect() == []


def test_an_added_token_in_a_text_is_one_id(spark):
    row = pack_documents(documents(spark, [(1, ODD[0])]), PATH, with_ids=True).first()
    assert np.frombuffer(row["ids"], "<u4").tolist() == [64, 50256, 65, 1] and row["doc_tokens"] == 4
