import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: marks, scripts, controls and a special token.
TEXTS = [None, "", "Hello, world!  It's 42\n\n\t ok", "naïve Ünïcode ￿ 漢字 и текст 👩‍👩‍👧 ٣٤", "a<|endoftext|>b", "word " * 3000, "  x​\x00 ²½", "z" * 5000]


def test_ids_equal_the_tokenizers_library():
    whole, encode = Tokenizer.from_file(FILE), packing.token_encoder(FILE)
    for text in TEXTS[1:]:
        assert list(encode(text)) == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limits, cut", [((64, 256, 64), True), ((64, 3, 40), True), ((64, 3, 40), False)])
def test_round_trip(docs_of, limits, cut):
    texts = TEXTS + [f"text number {i} " * (i % 9) for i in range(60)]
    rows = packing.pack_examples(docs_of(texts), FILE, prompt_col="source", max_tokens=limits[0], max_segments=limits[1], max_loss_tokens=limits[2], cut=cut).collect()
    whole, examples, sequences = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in rows:
        examples[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(examples[i], key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces])
        assert list(ids) == [*whole.encode("a").ids, *whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == list(np.cumsum([0, *(r["length"] for r in pieces)]))[:-1]
        assert len(pieces) == 1 or cut or len(ids) - 1 > limits[2]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == list(np.cumsum([0, *(r["length"] for r in pieces)]))[:-1]
        used = sum(r["length"] for r in pieces), len(pieces), sum(r["loss_tokens"] for r in pieces)
        assert all(u <= limit for u, limit in zip(used, limits))
    if limits == (64, 256, 64):
        # one sequence of each partition may be partly filled
        assert len(sequences) <= sum(r["length"] for r in rows) / 64 + 3


def test_empty_table(docs_of):
    assert packing.pack_examples(docs_of(["a"]).limit(0), FILE).count() == 0
