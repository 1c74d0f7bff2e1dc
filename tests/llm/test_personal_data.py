"""All personal data below is made up for the test."""
import hashlib
import re

import numpy as np

from marketlake.llm import personal_data as pd_

TEXTS = ["mail a.b+c@x-y.example.com, or @x.com, a@b, a@b.c@d.e.f now", "ip 1.2.3.4.5 and 256.1.1.1 and 10.0.0.255, v1.2.3",
         "card 4111 1111 1111 1111 and 4111-1111-1111-1112; 4111111111111111 22", "call +1 (415) 555-2671. or +49 30 1234",
         "phone: (415) 555-2671 today", "write to jane (at) example (dot) com", None, "", "é@é.com ü+49 151 12345678 ü", "1" * 60_000,
         "a" * 60_000 + "@", "@" * 5000, "1." * 20_000, "+1" * 9000 + "(" * 9000, "x@y.z" * 3]


def base(text):
    """The plain patterns, applied as they stand."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[^0-9]", "", m[0])][::-1]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_certain_spans_equal_the_plain_patterns():
    for text in TEXTS:
        if text and len(text) < 60_000:
            assert pd_.certain_spans(text) == base(text), text[:50]
    assert pd_.certain_spans("1" * 60_000) == [] == pd_.certain_spans("a" * 60_000 + "@")


def test_reliability_separates_agreeing_from_opposed_votes():
    votes = [(1, 1, 1, 1), (0, 1, 1, 1), (0, -1, -1, 0), (1, 1, 1, 0)]
    truth = pd_.estimate_reliability(votes, [500, 40, 300, 900])
    weights = pd_.train_classifier(votes, [500, 40, 300, 900], truth)
    assert truth[0] > 0.9 and truth[2] < 0.1
    assert np.array_equal(pd_._inputs(votes) @ weights > 0, truth > 0.5)


def test_spans_and_masking(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    model = pd_.fit_spans(docs)
    found = {r.doc_id: r for r in pd_.personal_spans(docs, model).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert set(filter(None, found[i].certain.split(","))) <= set(found[i].spans.split(","))
    masked = {r.doc_id: r for r in pd_.mask_personal_data(docs, model).collect()}
    assert masked[3].text == "call <phone>. or <phone>" and masked[6].text is None and masked[7].text == ""
    assert masked[0].spans == "s" and masked[0].text.startswith("mail <email>, or @x.com, a@b, ")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pd_.personal_spans(docs, pd_.fit_spans(docs)).count() == 0


def planted(rng):
    """Texts with personal data that no strict pattern finds, and with numbers that are none."""
    def digits(n):
        return "".join(map(str, rng.integers(0, 10, n)))

    def card():
        body = "4" + digits(14)
        return next(body + str(d) for d in range(10) if pd_.luhn(body + str(d)))

    def broken():
        number = card()
        return number[:-1] + str((int(number[-1]) + 1 + rng.integers(0, 8)) % 10)

    def phone():
        return f"({rng.integers(201, 989)}) {rng.integers(201, 989)}-{digits(4)}"

    name, ip = f"u{digits(3)}", ".".join(str(rng.integers(1, 224)) for _ in range(4))
    strict = [("", f"{name}@mail.example.com"), ("", ip), ("", card()), ("", f"+1 {phone()}")]
    hidden = [("email", f"{name} (at) example (dot) com"), ("email", f"{name} at example dot org"), ("ip", ip.replace(".", "[.]")),
              ("card", card()), ("phone", phone()), ("phone", f"+1 {phone()}")]
    other = [("", broken()), ("", f"on 2024-{rng.integers(10, 12)}-{rng.integers(10, 28)}"), ("", f"version {digits(1)}.{digits(2)}"),
             ("", f"order no. {rng.integers(201, 989)} {rng.integers(201, 989)} {digits(4)}"), ("", "300[.]2[.]3[.]4"), ("", f"{digits(4)} people at home")]
    groups = (strict, hidden, other)
    kind, span = (chosen := groups[rng.integers(3)])[rng.integers(len(chosen))]
    # A number right after one of its kind is lost to the strict patterns.
    before = {"card": f"{card()} ", "phone": ""}.get(kind, "")
    after = f" {ip}" if span.startswith("+1") and kind else ""
    return f"some words, {before}", span, f"{after} and more", kind


def test_recall_and_precision_of_added_spans(spark):
    rng = np.random.default_rng(7)
    rows = [planted(rng) for _ in range(3000)]
    docs = spark.createDataFrame([(i, a + b + c) for i, (a, b, c, _) in enumerate(rows)], "doc_id long, text string")
    model = pd_.fit_spans(docs)
    hits = added = wanted = 0
    for a, b, c, kind in rows:
        certain, spans = pd_.find_spans(a + b + c, model)
        new = set(spans) - set(certain)
        if kind == "card":  # its neighbour is lost as well
            new -= {s for s in new if s[2] <= len(a)}
        want = {(kind, len(a), len(a + b))} - set(certain) if kind else set()
        hits, added, wanted = hits + len(new & want), added + len(new), wanted + len(want)
    assert wanted > 900 and hits >= 0.95 * wanted and hits >= 0.95 * added, (hits, added, wanted)


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pd_.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        if text and len(text) > 5000:
            continue
        spans = base(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert [rows[i][f"n_{kind}"] for kind in pd_.KINDS] == [sum(k == kind for k, _, _ in spans) for kind in pd_.KINDS]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[len(TEXTS)].spans == rows[0].spans
