"""Personal data in text: patterns, word lists and context vote on spans; EM weighs the votes.

Strict patterns find what is certain.  Looser ones add candidates: disguised addresses, numbers
without a country code, and numbers that a strict pattern lost because others stand next to them.
Several weak labelers look at each candidate.  How reliable each one is comes from an
expectation-maximisation over the counts of their vote combinations in the whole corpus; a final
classifier, trained on the labels so inferred, decides by the votes, the span and its surroundings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import map_slices, read_table, replace_column

KINDS = ("email", "ip", "card", "phone")

# Certain patterns.  Runs of digits are taken whole, so that long ones cost no second look.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser candidates: disguised addresses, numbers grouped like those of cards and phones.
_AT, _DOT = r" ?[(\[{] ?at ?[)\]}] ?", r"(?: ?[(\[{] ?(?:dot|\.) ?[)\]}] ?)"
_LOOSE = {
    "email": re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT}[\w-]{{1,63}}(?:(?:\.|{_DOT}| dot )[\w-]{{2,63}}){{1,4}}| at [\w-]{{1,63}}(?: dot [\w-]{{2,63}}){{1,4}})", re.I),
    "ip": re.compile(rf"(?<![\w.:])(?:[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}|(?:[0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}|(?:[0-9a-f]{{1,4}}:){{2,6}}(?::[0-9a-f]{{1,4}}){{1,5}})(?![\w:])", re.I),
    "card": re.compile(r"(?<![\w.+-])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|0[0-9]{2,4}|[0-9]{3})[ ./-][0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])"),
}
_MAY_HOLD = re.compile(r"[0-9@\[({]| dot ")

# Words that announce a kind of personal data shortly before it.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|schreib\w*|correo|courriel|reply)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client|adresse|direcci[oó]n)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telefon\w*|tel[eé]fono|t[eé]l[eé]phone|call|mobile|mobil|handy|fax|ring|anruf\w*)\b", re.I),
}
# Words right before a number that is something else.
_OTHER = re.compile(r"(?:order|invoice|ticket|part|item|isbn|serial|version|model|article|case|id|no|nr|rechnung|factura|facture|commande|pedido)[ .:#]*$|[$€£#=]\s*$", re.I)
# Endings of mail domains (all countries have two letters), assigned addresses, first digits of card
# issuers, and calling codes or area codes.
_KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|mil|int|info|biz|name|pro|dev|app|[a-z]{2})$", re.I),
    "ip": re.compile(r"(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\D|[23][0-9a-f]{3}:|f[cde][0-9a-f]{2}:", re.I),
    "card": re.compile(r"3[47]|4|5[1-5]|2[2-7]|6(?:011|5)"),
    "phone": re.compile(r"\+(?:1|7|2[0-7]|29|3|4|5|6|8[0-24-8]|9[0-9])|\(?0[1-9]|\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-][0-9]{4}$"),
}
# What the classifier sees besides the votes: number of digits, first character, separator, and what stands before.
_OPENINGS, _SEPARATORS = ("+", "(", "0"), (" ", "-", ".")
TRAITS = (5, 4, 4, 4)
LABELERS = ("pattern", "shape", "known", "context")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    while (at := text.find("@", free)) >= 0:
        local = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the strict patterns accept, by kind and start, in code points."""
    if not _MAY_HOLD.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def candidates(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """All spans to decide on: certain ones, and looser ones that touch none of them.

    Each comes with the labelers' votes (1 for, -1 against, 0 for none) and its traits.
    """
    found = list(certain)
    if _MAY_HOLD.search(text):
        taken: list[list[int]] = []
        for a, b in sorted((a, b) for _, a, b in certain):
            if taken and a < taken[-1][1]:
                taken[-1][1] = max(b, taken[-1][1])
            else:
                taken.append([a, b])
        for kind in KINDS:
            for m in _LOOSE[kind].finditer(text):
                at = bisect_left(taken, m.end(), key=lambda span: span[0])
                if not at or taken[at - 1][1] <= m.start():
                    found.append((kind, *m.span()))
    return [(kind, a, b, _case(kind, text[a:b], text[max(0, a - 40):a])) for kind, a, b in found]


def _passes(kind: str, span: str) -> int:
    """Whether a span passes its kind's own check: -1 if check digits or ranges rule it out, 0 if it has none."""
    if kind == "card":
        return 1 if luhn(_digits(span)) else -1
    if kind == "ip":
        return 0 if ":" in span else 1 if all(int(n[:9]) <= 255 for n in re.findall("[0-9]+", span)) else -1
    return 1 if ("@" in span if kind == "email" else span[0] == "+") else 0


def _case(kind: str, span: str, before: str) -> tuple[int, ...]:
    size = len(_digits(span))
    shape = {"email": len(span) <= 254 and ".." not in span, "ip": not span.startswith("0"), "card": size in (15, 16),
             "phone": 9 <= size <= 13}[kind]
    known = (_KNOWN[kind].search if kind == "email" else _KNOWN[kind].match)(span)
    context = -1 if _OTHER.search(before) else 1 if _CONTEXT[kind].search(before) else 0
    opening = _OPENINGS.index(span[0]) if span[0] in _OPENINGS else 3
    separator = next((i for i, s in enumerate(_SEPARATORS) if s in span), 3)
    last = before.rstrip()[-1:]
    surroundings = 0 if not last else 1 if last.isalpha() else 2 if last.isdigit() else 3
    return (_passes(kind, span), 1 if shape else -1, 1 if known else -1, context, min(size // 4, 4), opening, separator, surroundings)


@dataclass
class SpanModel:
    """The final classifier's weights, by kind."""

    weights: dict[str, np.ndarray]

    def accepts(self, kind: str, case: tuple[int, ...]) -> bool:
        """What its own check rules out never counts."""
        return case[0] >= 0 and float(_inputs([case])[0] @ self.weights[kind]) > 0


def _inputs(cases: list[tuple[int, ...]]) -> np.ndarray:
    """For each labeler whether it votes for and against, a constant, and each trait if cases have them."""
    rows = np.array(cases, int).reshape(len(cases), -1)
    votes, traits = rows[:, :len(LABELERS)], rows[:, len(LABELERS):]
    each = [traits[:, [i]] == np.arange(TRAITS[i]) for i in range(traits.shape[1])]
    return np.hstack([votes > 0, votes < 0, np.ones((len(rows), 1)), *each]).astype(float)


def estimate_reliability(votes: list[tuple[int, ...]], counts: list[int], settled: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation: the chance that each vote combination marks a true span.

    ``settled`` gives the chance where it is known already, and NaN elsewhere.

    Votes are taken as independent given the truth.  One made-up span for each answer keeps
    rates away from 0 and 1.
    """
    v, n = np.array(votes).reshape(-1, len(LABELERS)), np.array(counts, float)
    truth = np.clip(0.5 + 0.2 * v.sum(1), 0.05, 0.95)
    settled = np.full(len(v), np.nan) if settled is None else settled
    truth = np.where(np.isnan(settled), truth, settled)
    options = np.stack([v == 1, v == 0, v == -1])
    for _ in range(rounds):
        score = np.log([(truth @ n + 1) / (n.sum() + 2), ((1 - truth) @ n + 1) / (n.sum() + 2)])[:, None] + np.zeros(len(n))
        for side, share in enumerate((truth, 1 - truth)):
            rates = (options * (share * n)[:, None]).sum(1) + 1
            score[side] += (options * np.log(rates / rates.sum(0))[:, None]).sum((0, 2))
        truth = np.where(np.isnan(settled), 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500))), settled)
    return truth


def train_classifier(cases: list[tuple[int, ...]], counts: list[int], truth: np.ndarray) -> np.ndarray:
    """Logistic regression on the inferred labels, by Newton steps with a small ridge."""
    x, n = _inputs(cases), np.array(counts, float)
    n, w = n / max(1.0, n.sum()), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - truth)) + 1e-3 * w
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def fit_spans(docs: DataFrame) -> SpanModel:
    """Learn from the votes on all candidate spans of all documents.

    Certain spans count as true, those that their own check rules out as false; the votes tell
    about the rest.  Only counts of combinations of votes and traits are gathered: there are
    ``3 ** 4 * 5 * 4 ** 3`` for each kind at most, whatever the number of documents.
    """
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            seen = Counter()
            for text in filter(None, batch["text"].to_pylist()):
                certain = certain_spans(text)
                seen.update((kind, i < len(certain), case) for i, (kind, _, _, case) in enumerate(candidates(text, certain)))
            return pa.RecordBatch.from_pydict({"kind": pa.array([k[0] for k in seen], pa.string()),
                                               "certain": pa.array([k[1] for k in seen], pa.bool_()),
                                               "case": pa.array([k[2] for k in seen], pa.list_(pa.int32())),
                                               "n": pa.array(seen.values(), pa.int64())})

        return apply

    counted = map_slices(docs.select("text"), make, "kind string, certain boolean, case array<int>, n long")
    rows = counted.groupBy("kind", "certain", "case").agg(F.sum("n").alias("n")).collect()
    weights = {}
    for kind in KINDS:
        own = sorted((tuple(r.case), r.certain, r.n) for r in rows if r.kind == kind)
        cases, counts = [case for case, _, _ in own], [n for _, _, n in own]
        settled = np.array([1.0 if certain else 0.0 if case[0] < 0 else np.nan for case, certain, _ in own])
        truth = estimate_reliability([case[:len(LABELERS)] for case in cases], counts, settled) if own else settled
        weights[kind] = train_classifier(cases, counts, truth) if own else np.zeros(2 * len(LABELERS) + 1 + sum(TRAITS))
    return SpanModel(weights)


def find_spans(text: str, model: SpanModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Certain spans, and these with what the model adds, by kind as listed and start."""
    certain = certain_spans(text)
    spans = [(kind, a, b) for i, (kind, a, b, case) in enumerate(candidates(text, certain)) if i < len(certain) or model.accepts(kind, case)]
    return certain, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in each text: doc_id, the certain spans and all spans.

    Both columns list ``kind:start:end`` in code points, end exclusive, by kind and start,
    joined by commas.  Null and empty texts have none; repeated rows each get a row.  Other
    columns are left out.
    """
    rows = docs.select("doc_id", F.col("text").alias("spans"), F.lit("").alias("certain"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [find_spans(text or "", model) for text in batch["spans"].to_pylist()]
            return replace_column(replace_column(batch, "certain", [_listed(c) for c, _ in found]), "spans", [_listed(s) for _, s in found])

        return apply

    return map_slices(rows, make, rows.schema)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names the whole."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """All documents, with personal data in their texts masked and all other columns as they were."""
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch["text"].to_pylist()
            return replace_column(batch, "text", [mask(t, find_spans(t, model)[1]) if t else t for t in texts])

        return apply

    return map_slices(docs, make, docs.schema)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: certain spans by kind, their digest, and all spans found."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_spans(docs, fit_spans(docs))
    counts = [F.regexp_count("certain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("certain", 256).alias("base_sha256"), "spans")
