"""Duplicates, repeats, fingerprints, personal data, licences and toxicity against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest

from fabula.llm import fingerprints, licenses, near_duplicates, personal_data, repeats, toxicity

draw = random.Random(9)
VOCABULARY = [f"w{i}" for i in range(400)]


def near_copies():
    """Texts in families: a base, copies with a few words changed, and texts that share a passage."""
    passage = draw.choices(VOCABULARY, k=30)
    texts = []
    for _ in range(25):
        base = draw.choices(VOCABULARY, k=draw.randrange(1, 120))
        for _ in range(draw.randrange(1, 8)):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(VOCABULARY)
            texts.append(" ".join(copy))
        texts.append(" ".join(draw.choices(VOCABULARY, k=20) + passage + draw.choices(VOCABULARY, k=20)))
    return texts


def test_near_duplicates_equal_all_pairs(documents):
    texts = near_copies()
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(texts), 3, 85).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert len(set(group)) < len(texts)


def test_near_duplicates_join_a_large_family_to_its_base(documents):
    """Each copy is similar enough to the base, whose id is in the middle, but not to the other copies."""
    base = [f"b{i}" for i in range(402)]
    texts = []
    for i in range(301):
        copy = list(base)
        for k in range(8) if i != 150 else ():
            copy[5 + 50 * k + (i * (k + 3) + i // 40) % 40] = f"x{i}.{k}"
        texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicates(documents(texts), 3, 85).collect()
    assert {r.component_id for r in rows} == {0}


def test_near_duplicates_link_short_texts_with_one_word_added(documents):
    """Four of five shingles in common are exactly 80%, whichever of the five is missing."""
    texts = [" ".join(f"s{i}.{k}" for k in range(n)) for i in range(40) for n in (8, 9)]
    rows = near_duplicates.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(80)}


def test_repeated_windows_equal_a_plain_scan(documents):
    texts = near_copies()
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        out = {k + n for k, w in enumerate(windows) if w in seen for n in range(13)}
        seen.update(windows)
        wanted[i] = (len(out), " ".join(w for k, w in enumerate(words) if k not in out))
    got = {r.doc_id: (r.n_removed, r.digest) for r in repeats.remove_repeats(documents(texts)).collect()}
    assert got == {i: (n, hashlib.sha256(t.encode()).hexdigest()) for i, (n, t) in wanted.items()}
    assert sum(n for n, _ in wanted.values()) > 500


def test_fingerprints_estimate_similarity(documents):
    texts = [" ".join(draw.choices(VOCABULARY, k=300)) for _ in range(60)]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(texts)).collect()}
    errors = []
    for i, text in enumerate(texts):
        following, half = texts[(i + 1) % 60], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split(), edited.split()))
        errors.append(rows[i].near_edited - len(a & b) / len(a | b))
        assert rows[i].near_next < 0.15
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def plain_spans(text):
    """The strict rules, one regular expression each."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    email = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
          if all(int(p) <= 255 for p in m[0].split("."))]
    card = [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    phone = [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
             if 9 <= len(digits(m[0])) <= 15]
    return sorted(email + ip + card + phone)


def test_strict_spans_equal_plain_expressions():
    parts = ["a", "x.y", "@", "@b.c", ".", "-", "+", "+1 (2", ") 555", "12", "4111 1111 1111 1111", "1.2.3", ".4", " ", "é", "256"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(9)))
        assert personal_data.ruled_spans(text) == plain_spans(text), repr(text)


def test_long_runs_of_digits_and_many_spans():
    zeros = "0" * 5000
    assert personal_data.ruled_spans(f"{zeros}.1.1.1") == [(0, 1, 5006)]
    assert personal_data.ruled_spans(f"{zeros}256.1.1.1 {'9' * 5000}") == []
    text = "a@b.c 1.2.3.4 " * 50_000  # made up
    ruled = personal_data.ruled_spans(text)
    assert len(ruled) == 100_000 and personal_data.voted_spans(text, ruled) == []


def test_redaction_masks_made_up_credentials_and_numbers(documents):
    # all of these are invented
    secret = "".join(draw.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{secret}" here', "mail jo@example.org, call +1 (212) 555-0100.", "nothing to hide in 2024"]
    got = {r.doc_id: r.text for r in personal_data.redact(documents(texts)).collect()}
    assert got == {0: 'set token = "<secret>" here', 1: "mail <email>, call <phone>.", 2: texts[2]}


def test_licence_phrases_and_notices(documents):
    texts = ["All rights\nreserved. CC-BY, cc  by", "Licensed under the Apache License, Version 2.0.", "the mit of licence",
             "x Released under the MIT License. y", "General Public Licensees", None]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert [got[i].labels for i in range(1, 6)] == ["apache-2.0", "", "mit", "", ""]
    assert [got[i].n_words for i in range(6)] == [7, 8, 4, 7, 3, 0]


def test_classifier_finds_planted_words(documents, spark):
    plain = lambda: draw.choices([f"p{i}" for i in range(3000)], k=draw.randrange(5, 200))
    texts, marks = [], []
    for i in range(400):
        toxic = i % 5 == 0  # marked by made-up words
        texts.append(" ".join(plain() + (draw.choices(["badword", "worseword"], k=1) if toxic else []) + plain()))
        marks.append((i, int(toxic)))
    labels = spark.createDataFrame(marks[:300], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(texts), labels, "doc_id").select("doc.doc_id", "score").collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, t in marks[300:]]
    assert np.mean(right) >= 0.95


def test_thresholds_move_little_with_one_more_label(spark):
    """Languages with few labels stay near the common threshold, and no count of labels switches the rule."""
    draw, rows = random.Random(2), []
    for i in range(900):
        toxic = i % 4 == 0
        rows.append((i, ("en", "de", "fr", None)[min(3, i % 29)], min(0.99, max(0.0, draw.gauss(0.7 if toxic else 0.2, 0.2))), int(toxic)))
    found = []
    for n in (899, 900):
        table = spark.createDataFrame(rows[:n], "doc_id long, lang string, score double, toxic int")
        found.append(toxicity.language_thresholds(table.drop("toxic"), table.select("doc_id", "toxic")))
    (before, common), (after, _) = found
    assert all(abs(before[k] - after[k]) <= 0.05 for k in ("en", "de", "fr"))
    assert 0.3 < common < 0.6 and all(abs(t - common) < 0.15 for t in before.values())


def test_classifier_gradients():
    model = toxicity.ConvolutionalClassifier(np.arange(12))
    for name in ("embedding", "bias", "weights", "prior"):
        setattr(model, name, getattr(model, name).astype(float))
    model.filters = [f.astype(float) for f in model.filters]
    texts, labels = [np.array([3, 5, 9, 5]), np.array([7])], np.array([1.0, 0.0])
    gradients, rows = model.gradients(texts, labels)
    loss = lambda: -np.mean([np.log(abs(1 - y - model.score(t, model.responses()))) for t, y in zip(texts, labels, strict=True)])
    for values, gradient, at in ((model.filters[1], gradients[2], (1, 4, 2)), (model.weights, gradients[5], (8,)),
                                 (model.embedding, gradients[0], (5, 3))):
        own = at if values is not model.embedding else (int(np.flatnonzero(rows == at[0])[0]), at[1])
        before = values[at]
        values[at] = before + 1e-5
        up = loss()
        values[at] = before - 1e-5
        assert gradient[own] == pytest.approx((up - loss()) / 2e-5, abs=1e-4)
        values[at] = before
