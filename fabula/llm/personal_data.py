"""Personal data in texts: exact rules first, weak supervision for the rest.

Addresses, card and phone numbers that follow a strict form are found by rule.
Looser candidates (access tokens, numbers run together, national phone forms,
bank accounts) get votes from three labelers: their form, lists of known
prefixes, and the words before them.  Expectation-maximisation over all
candidates estimates how reliable each labeler is, without any labelled data,
and a logistic classifier trained on the outcome decides on each span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabula.llm.tables import stored
from fabula.llm.words import read_documents, whole_text

RULED = ("email", "ip", "card", "phone")
VOTED = ("secret", "account", "national_phone", "social_id", "iban")
KINDS = RULED + VOTED

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATES = {
    "secret": re.compile(r"[A-Za-z0-9+/_=-]{20,}"),
    "account": re.compile(r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9])"),
    "national_phone": re.compile(r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    "social_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
}
# Known beginnings: of access tokens, of card issuers' numbers, of area codes, of ids in use, of country codes.
PREFIXES = {
    "secret": re.compile(r"(?:ghp_|gho_|github_pat_|AKIA|ASIA|AIza|sk-|sk_|pk_|xox[abp]-|eyJ)"),
    "account": re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "national_phone": re.compile(r"\(?[2-9][0-9]{2}"),
    "social_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)"),
    "iban": re.compile(r"(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|SE)"),
}
# Words that announce each kind.
CUES = {
    "secret": re.compile(r"(?:token|secret|passw|api.?key|auth|bearer|credential|private.?key)", re.I),
    "account": re.compile(r"(?:card|visa|master|credit|account|karte|konto|carte|tarjeta|[0-9]{4})", re.I),
    "national_phone": re.compile(r"(?:tel|phone|call|fax|mobile|cell|contact)", re.I),
    "social_id": re.compile(r"(?:ssn|social|security|tax)", re.I),
    "iban": re.compile(r"(?:iban|account|konto|compte|cuenta|bank)", re.I),
}
CUE_REACH = 30  # characters before a span in which a cue counts


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def ruled_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of what the strict forms match, leftmost first for each kind."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        # the address begins where its run of permitted characters does, but not inside the last one
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, 0, found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in [part.lstrip("0") for part in m[0].split(".")]):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return sorted(spans)


def well_formed(kind: str, span: str) -> bool:
    """The vote of a candidate's form."""
    if kind == "secret":
        return bool(re.fullmatch("[0-9a-f]{32,}", span) or re.search("[a-z]", span) and re.search("[A-Z]", span)
                    and re.search("[0-9]", span) and len(set(span)) >= 12)
    if kind == "account":
        return luhn(only_digits(span))
    if kind == "iban":
        compact = span.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    return kind == "social_id" or span[0] == "("


def voted_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """Candidates outside ``taken`` as (start, index in KINDS, end, evidence).

    The evidence is a short string, so that equal evidence can be counted:
    kind, the three votes, and how the span is set off and composed.
    """
    spans = []
    # what is taken by a span, as disjoint stretches in order: overlapping ruled spans are one
    starts, ends = [], []
    for start, _, end in sorted(taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, pattern in CANDIDATES.items():
        new = []
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "secret" and (not re.search("[0-9]", m[0]) or not re.search("[A-Za-z]", m[0])):
                continue
            at = bisect_left(starts, end)  # the last stretch that begins before the candidate's end
            if at and ends[at - 1] > start:
                continue
            new.append((start, end))
            before = text[max(0, start - CUE_REACH):start]
            votes = (well_formed(kind, m[0]), bool(PREFIXES[kind].match(m[0])), bool(CUES[kind].search(before)))
            looks = (before.rstrip()[-1:] in "=:\"'" and before.strip() != "", len(m[0]) >= 32, len(set(m[0])) >= 10)
            spans.append((start, KINDS.index(kind), end, "".join([f"{kind} ", *["01"[v] for v in (*votes, *looks)]])))
        # matches of one pattern never overlap, so they join the stretches together
        both = sorted([*zip(starts, ends, strict=True), *new])
        starts, ends = [s for s, _ in both], [e for _, e in both]
    return spans


def all_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Ruled spans and voted candidates of each text, by start and kind."""
    for texts in batches:
        found = []
        for text in texts:
            ruled = ruled_spans(text)
            spans = [(*s, None) for s in ruled] + voted_spans(text, ruled)
            found.append([dict(zip(("start", "kind", "end", "evidence"), s, strict=True))
                          for s in sorted(spans, key=lambda s: s[:3])])
        yield pd.Series(found, dtype=object)


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with these votes are personal data, by expectation-maximisation.

    Each labeler has a rate of votes for true and for false candidates and
    each kind has a share of true ones.  Pseudo-counts hold that labelers are
    right more often than not, which also settles what little data leaves open.
    """
    truth = (votes.sum(1) >= 2).astype(float)
    for _ in range(rounds):
        rates = []
        for weight, usual in ((truth * counts, 0.8), ((1 - truth) * counts, 0.2)):
            rates.append((weight @ votes + 20 * usual) / (weight.sum() + 20))
        share = np.array([((truth * counts)[kinds == k].sum() + 5) / (counts[kinds == k].sum() + 10) for k in kinds])
        odds = np.log(share / (1 - share)) + votes @ np.log(rates[0] / rates[1]) \
            + (1 - votes) @ np.log((1 - rates[0]) / (1 - rates[1]))
        truth = 1 / (1 + np.exp(-odds))
    return truth


def accepted_evidence(evidence: list[str], counts: list[int]) -> list[str]:
    """The evidence on which the trained span classifier finds personal data."""
    if not evidence:
        return []
    kinds = np.array([e.split(" ")[0] for e in evidence])
    bits = np.array([[int(b) for b in e.split(" ")[1]] for e in evidence], float)
    weights = np.asarray(counts, float)
    truth = reliabilities(bits[:, :3], kinds, weights)
    x = np.hstack([bits, np.equal.outer(kinds, np.array(VOTED)), np.ones((len(bits), 1))])
    w, weights = np.zeros(x.shape[1]), weights / weights.sum() * len(bits)
    for _ in range(30):  # Newton steps of ridge logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curvature, x.T @ (weights * (p - truth)) + 0.1 * w)
    return [e for e, z in zip(evidence, x @ w, strict=True) if z > 0]


def find_personal_data(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` as the struct ``doc``, and ``found``, the personal data in each text.

    Spans are (start, kind, end, evidence) in code points, end exclusive, by
    start; ruled ones have no evidence.  Null texts count as empty.
    """
    spans = F.pandas_udf(all_spans, "array<struct<start:int,kind:int,end:int,evidence:string>>")
    rows = stored(docs.select(F.struct(*keep).alias("doc"), spans(whole_text()).alias("spans")))
    # a few hundred combinations at most, however many candidates there are
    evidence = (rows.select(F.explode("spans.evidence").alias("evidence")).where("evidence is not null")
                .groupBy("evidence").count().orderBy("evidence").collect())
    accepted = accepted_evidence([r["evidence"] for r in evidence], [r["count"] for r in evidence])
    return rows.withColumn("found", F.filter(
        "spans", lambda s: s["evidence"].isNull() | s["evidence"].isin(accepted))).drop("spans")


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Documents with every span of personal data replaced by its kind in angle brackets.

    Columns stay as they are, ``n_chars`` brought up to date; null texts stay null.
    """
    rows = find_personal_data(docs, *docs.columns)
    whole = F.col("doc.text")
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    piece = lambda start, stop: F.substring(whole, start + 1, stop - start)
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        F.concat(a["out"], piece(a["at"], s["start"]), F.get(names, s["kind"])).alias("out"), s["end"].alias("at")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    text = F.aggregate("found", start, step, lambda a: F.concat(a["out"], piece(a["at"], F.length(whole))))
    changed = rows.select("doc", F.when(F.size("found") > 0, text).otherwise(whole).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the documents table: counts of the strict kinds, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir), "doc_id")
    ruled = F.filter("found", lambda s: s["evidence"].isNull())
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc.doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(RULED)],
                        F.sha2(span_list(ruled).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))
