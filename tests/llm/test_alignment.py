"""Token alignment against a scan of whole texts, token by token."""

import json
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from fabula.llm import alignment

pytest.importorskip("tokenizers")
pytest.importorskip("sentencepiece")


def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(text, encoders):
    """(id, begin, end) of both tokenizers' tokens over the whole text, or None if bytes get lost."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    if not encoders:
        a = Tokenizer.from_file(models()[0])
        a.encode_special_tokens = True
        entries = json.load(open(models()[0]))["model"]["vocab"]
        alphabet = alignment.byte_alphabet()
        encoders += [a, {i: bytes(alphabet.get(c, 0) for c in t) for t, i in entries.items()},
                     sentencepiece.SentencePieceProcessor(model_file=models()[1])]
        # the alphabet agrees with the library's own decoder
        assert decoders.ByteLevel().decode(["Ġé".replace("é", "Ã©")]) == " é" and entries["Ġthe"] and alphabet["Ġ"] == 32
    a, spelled, b = encoders
    found = []
    for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, spelled.__getitem__),
                       (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode())):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at := at + len(spell(i))))
        if b"".join(map(spell, ids)) != (" " + text).encode():
            return None
        found.append(tokens)
    return found


def plain_alignment(rows):
    encoders, links, found = [], {}, {}
    for key, text in enumerate(rows):
        both = plain_tokens(text, encoders) if text else None
        if not both:
            found[key] = (0, 0, 0, 0, "")
            links[key] = []
            continue
        a, b = both
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        groups, begin = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin < e <= end) for side in both))
            begin = end
        links[key], j = [], 0
        for x, s, e in a:
            while b[j][2] <= s:
                j += 1
            k = j
            while k < len(b) and b[k][1] < e:
                links[key].append((x, b[k][0]))
                k += 1
        found[key] = (len(a), len(b), len(groups), len(links[key]), sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(p for own in links.values() for p in set(own))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return Counter((*found[k][:4], sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own), found[k][4])
                   for k, own in links.items())


def test_alignment_equals_a_plain_scan(documents, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 2000)
    draw = random.Random(8)
    # made-up texts of white space, special strings, odd characters and word parts
    parts = [" ", "  ", "\n", "\n ", "\t", " the", "ing", "ation", "Über", "é", "▁", "　", "<s>", "<|endoftext|>", "'s", "12345",
             "😀", "\x00", " a", " of", "ß", "ﬁ", "...", "\xa0 ", "q" * 9]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(450)] + [None, "x" * 3000, "the cat " * 4000]
    got = alignment.align_tokens(documents(texts), *models()).drop("doc_id").collect()
    wanted = plain_alignment(texts)
    assert Counter(map(tuple, got)) == wanted
    assert sum(n for row, n in wanted.items() if row[0]) > 250


def test_alignment_of_odd_rows(documents, edge_rows):
    got = alignment.align_tokens(documents(edge_rows), *models()).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in edge_rows)
    assert Counter(tuple(r)[1:] for r in got) == plain_alignment([r[1] for r in edge_rows])


def test_pointers_reach_the_last_token_of_a_long_chain():
    # tokens A and B end two bytes apart all along, and together only at the end
    a, b = np.arange(3, 4001, 2), np.append(np.arange(2, 3999, 2), 3999)
    assert (alignment.last_of_group(a, b) == len(a) + len(b) - 1).all()
