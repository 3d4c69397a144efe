"""Token alignment against a plain version over sets of cuts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the vocabulary files that TOKENIZER_DIR names")
# Made-up texts, among them some that a tokenizer doesn't spell back.
TEXTS = [None, "", "a", " ", "\n", "a▁b", "<|endoftext|> x </s>", "日本語 テキスト😀 é", "  two  spaces ", "x" * 5000, "\x00",
         "a\tb\r\n\r\n  c", "don't we'LL 123abc ½", "the the the cat", "the the the cat", "word " * 20_000]


def plain(text):
    """Groups of ids, and the last ids of each."""
    if not text:
        return [], []
    bytes_ = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytes_.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    a, b = bytes_.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in bytes_.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    a_ends, b_ends = (np.cumsum([len(x) for x in e]).tolist() for e in (a_bytes, b_bytes))
    common = set(a_ends) & set(b_ends)

    def cut(ids, ends):
        groups = [[]]
        for i, end in zip(ids, ends, strict=True):
            groups[-1].append(i)
            if end in common:
                groups.append([])
        return groups[:-1]

    groups = list(zip(cut(a, a_ends), cut(b, b_ends), strict=True))
    return groups, [(x[-1], y[-1]) for x, y in groups]


def test_alignment(spark):
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links bigint").repartition(3)
    aligned = alignment.align_tokens(rows).persist()
    got = {r.doc_id: r for r in alignment.weigh_links(aligned, alignment.link_counts(aligned)).collect()}
    want = {i: plain(t) for i, t in enumerate(TEXTS)}
    counts = Counter(pair for _, links in want.values() for pair in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert len(got) == len(TEXTS)
    digests = {r.doc_id: r.groups for r in alignment.align_tokens(rows, digest=True).collect()}
    assert digests == {i: r.groups and hashlib.sha256(r.groups.encode()).hexdigest() for i, r in got.items()}
    for i, (groups, links) in want.items():
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        r = got[i]
        assert hashlib.sha256(r.groups.encode()).digest() == hashlib.sha256(text.encode()).digest()
        assert (r.n_a, r.n_b) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_alignment_of_no_rows(spark):
    aligned = alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string"))
    assert alignment.weigh_links(aligned, alignment.link_counts(aligned)).count() == 0


def test_shared_cuts():
    random = np.random.default_rng(5)
    for size in range(1, 80):
        first, second = (np.append(np.sort(random.choice(3 * size, random.integers(0, size + 1), replace=False)), 3 * size)
                         for _ in range(2))
        a, b = alignment.shared_cuts(first, second)
        assert first[a].tolist() == second[b].tolist() == sorted(set(first.tolist()) & set(second.tolist()))


def test_very_long_run_of_spaces():
    paths = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment._align_slice([" " * 1_500_000 + "a"], *paths)
    assert found["n_a"][0] > 0 and len(found["links"][0]) > 0
