import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelkit.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: scripts, controls, a special token, blanks that a tokenizer may change, and copies.
TEXTS = [None, "", " ", "Hello, world!  It's 42\n\n\t ok", "naïve Ünïcode ￿ 漢字 и текст 👩‍👩‍👧 ٣٤", "a<|endoftext|>b <s> </s> <unk> <0x41>", "word " * 900,
         "  x​\x00 ²½", "z" * 3000, "▁ low line", "é ﬁ ①  ", "tail  ", *["the same text again"] * 5, "the other text"]


def brute_force(texts):
    a_model, b_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    counts, links, out = Counter(), [], []
    for text in texts:
        whole, place = (" " + (text or "")).encode(), 0
        a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
             for i in b_model.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            links.append([])
            out.append((0, 0, 0, ""))
            continue
        ends = [{}, {}]
        for side, tokens in enumerate((a, b)):
            place = 0
            for i, token in tokens:
                place += len(token)
                ends[side][place] = i
        shared, groups, start = sorted(ends[0].keys() & ends[1].keys()), [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for p, i in side.items() if start < p <= end) for side in ends))
            start = end
        links.append([(ends[0][p], ends[1][p]) for p in shared])
        counts.update(links[-1])
        out.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(n_a, n_b, n_groups, len(ls), sum(counts[p] == best[p[1]] for p in ls), sum(counts[p] for p in ls), digest)
            for (n_a, n_b, n_groups, digest), ls in zip(out, links)]


def test_equals_brute_force(spark, docs_of, tmp_path):
    docs_of(TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    expected = brute_force(TEXTS)
    assert len(found) == len(TEXTS) and sum(e[0] > 0 for e in expected) > 12
    for i, row in enumerate(expected):
        assert found[i] == row, TEXTS[i]


def test_groups_and_copies(docs_of):
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = alignment.align_texts(docs_of(["on time", "on time", None]), *files).collect()
    assert [(r["copies"], r["n_groups"], r["groups"].count(";"), sum(r["times"])) for r in rows] == [(2, 2, 1, 2)]


def test_empty_table(spark, docs_of, tmp_path):
    docs_of(["a"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0
