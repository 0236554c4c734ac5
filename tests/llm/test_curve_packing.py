"""Packing along the curve: the curve itself, the ids, and the sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from martforge.llm import curve_packing

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def exact():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = curve_packing.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ids_are_those_of_the_vocabulary(exact):
    encode = curve_packing._tokenizer(FOLDER)
    pick = random.Random(4)
    texts = [f"a{chr(c)}b {chr(c)} {chr(c) * 3}1'S" for c in range(0x250)]
    texts += ["".join(pick.choices("abcdefghinorstuéßÜ' .,19", k=400)) for _ in range(100)]
    texts += ["<|endoftext|> x", "你好 🙂", " \n\n x ", "", "I'LL you're DON'T 1234 №5 é", "a b　c"]
    for text, ids in zip([*texts, *texts], encode(texts) + encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids, text


def test_every_id_is_in_one_piece_and_nothing_is_padded(spark, exact):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["sea", "Wind", "ligne", "über", "x1"], k=pick.randrange(90))) for _ in range(80)]
    texts += [None, "", "one", "same words " * 300, *["a copy"] * 30]
    rows = [(None if i == 5 else i, text, -1) for i, text in enumerate(texts)]
    got = curve_packing.pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string, before int"), FOLDER, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[5 if r["doc_id"] is None else r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end.bit_count() == 1
    assert sum(sum(n for _, n in parts) < 64 for parts in sequences.values()) <= 6


def test_similar_documents_share_sequences(spark):
    pick = random.Random(2)
    topics = [[f"{a}{b}" for b in ("sea", "tree", "stone", "river", "cloud", "road")] for a in ("blue", "old", "tall", "far")]
    rows = [(i, " ".join(pick.choices(topics[i % 4], k=40))) for i in range(400)]
    got = curve_packing.pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string"), FOLDER, 1024).collect()
    found = defaultdict(set)
    for r in got:
        found[r["sequence_id"]].add(r["doc_id"] % 4)
    assert np.mean([len(topics) for topics in found.values()]) < 2.5


def test_no_documents(spark):
    assert curve_packing.pack_along_curve(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0
