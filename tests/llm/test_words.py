"""Counts, mixes, packing and quality rules against plain Python."""

import os
import random
import re

import numpy as np
import pytest

from fabula.llm import mixing, outliers, packing, tokens
from fabula.llm.words import count_words


def test_token_counts_equal_the_encoder(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(3)
    parts = [" ", "  ", "a", "the", " the", "\n", "\t", "▁", "é", "　", "ß", "<s>", "<0x0A>", "\x00", "😀", "ﬁ", "token"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(500)] + [None, "word " * 20_000]
    got = {r.doc_id: r for r in tokens.count_tokens(documents(texts), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(encoder.encode(text or "")), repr(text)
        assert got[i].n_bytes == len((text or "").encode()) and got[i].over_limit == (got[i].n_tokens > 4096)


def reshared_targets(sizes, weights, total, most):
    """Shares by weight; what exceeds a source's limit is dealt out again until nothing does."""
    fixed = {}
    while True:
        left = total - sum(fixed.values())
        open_weights = {s: w for s, w in weights.items() if s not in fixed}
        shares = {s: left * w / sum(open_weights.values()) for s, w in open_weights.items()}
        over = {s: most * sizes[s] for s in shares if shares[s] > most * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= over


def test_mix_meets_targets(documents):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(200), "en", draw.choice(["a", "B", "c", "", "é", None] + ["hot"] * 5)) for i in range(600)]
    docs = documents(rows).drop("size")
    docs = docs.select("doc_id", "source", count_words(docs["text"]).alias("size"), mixing.random_key().alias("random_key"))
    got = mixing.mix_sources(docs).collect()
    sizes = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = reshared_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 0.5 + 1e-6
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect()} == {(r.doc_id, r.taken) for r in got}


def test_mixed_documents_hold_the_words_taken(documents):
    docs = documents([(i, f"  d{i} " + "w\n" * (i % 40), "en", "ab"[i % 2]) for i in range(100)])
    mixed = mixing.mixed_documents(docs).collect()
    total = sum(len(r.text.split()) for r in docs.collect())
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * total) <= 2
    originals = {r.doc_id: r.text for r in docs.collect()}
    assert all(originals[r.doc_id].startswith(r.text.rstrip("\n")) and r.n_chars == len(r.text) for r in mixed)


def test_packing_fills_without_overlap():
    draw = np.random.default_rng(2)
    sizes = np.concatenate([draw.integers(1, 8193, 300), draw.integers(1, 300, 3000)])
    bins, offsets, lengths = packing.pack(sizes)
    for b in np.unique(bins):
        own = bins == b
        order = np.argsort(offsets[own])
        ends = np.cumsum(sizes[own][order])
        assert (offsets[own][order] == ends - sizes[own][order]).all()
        length = lengths[own][0]
        assert ends[-1] <= length and not any(ends[-1] <= n < length for n in packing.LENGTHS)
    used = {b: n for b, n in zip(bins.tolist(), lengths.tolist(), strict=True)}
    assert sizes.sum() / sum(used.values()) > 0.98


def repeats_in(words, window=8):
    """Words inside windows that occur twice, by comparing all windows."""
    windows = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(window)})


def test_text_statistics(documents):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a ", "b ", "c# ", "\n", "d\t", "\n\n", "|é "], k=draw.randrange(120))) for _ in range(60)]
    for r in outliers.text_statistics(documents(texts)).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats_in(words))


def test_outliers_among_like_documents(documents):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randrange(2, 9)))
    plain = [" ".join(word() for _ in range(draw.randrange(60, 200))) for _ in range(300)]
    shouted = [" ".join(word().upper() + "!!" for _ in range(100)) for _ in range(40)]
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(documents(plain + shouted)).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 340))
