"""Pattern spans against plain regular expressions; spans that the field adds."""

import random
import re

from meterdrop.llm import personal_data as pd

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    out = []
    for k, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            ok = (True, all(int(p) <= 255 for p in m.group().split(".")) if k == 1 else True,
                  14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)[k]
            if ok:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_patterns_equal_plain_expressions():
    rnd = random.Random(8)
    # Made-up strings of the characters that matter, and a few near misses.
    for alphabet in ("ab@@..1-_ ", "0123. ", "0 1-23", "+12 ().-x", "a@b.c+1 é"):
        for _ in range(3000):
            text = "".join(rnd.choices(alphabet, k=rnd.randrange(60)))
            assert pd.pattern_spans(text) == plain_spans(text), text


# Made-up personal data.
CARD = "4539 1488 0343 6467"
TEXT = f"Ünal: call +1 (974) 555-3436 or pay {CARD}. Later 974-555-3436 again, mail x.y@mail.example.com"


def test_other_writings_of_a_found_number_are_added(spark):
    rows = [(i, f"{TEXT} n{i} 2024 page {i % 90}", "c") for i in range(300)]
    rows += [(900, "Clean text of 2024 with 17 numbers", "c"), (901, None, "c"), (None, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in pd.personal_data(docs).collect()}
    found = {(TEXT[s.start:s.end], s.kind, s.pattern) for s in got[5]}
    assert found == {("+1 (974) 555-3436", "phone", True), (CARD, "card", True),
                     ("974-555-3436", "phone", False), ("x.y@mail.example.com", "email", True)}
    assert got[900] == got[901] == got[None] == []
    masked = {r.doc_id: r.text for r in pd.mask_personal_data(docs).collect()}
    assert masked[5] == "Ünal: call [PHONE] or pay [CARD]. Later [PHONE] again, mail [EMAIL] n5 2024 page 5"
    assert masked[901] is None
    assert pd.personal_data(docs.limit(0)).count() == 0


def test_documents_without_a_match_are_read_too(spark):
    # Made-up addresses; the patterns take no host name with an underscore.
    rows = [(i, f"write to {'abcdefgh'[i % 8]}@mail.example.com on day {i % 28}") for i in range(300)]
    rows += [(900, "write to ops@mail_host.example on day 7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pd.personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end, s.pattern) for s in got[900]] == [("email", 9, 30, False)]
    masked = {r.doc_id: r.text for r in pd.mask_personal_data(docs).collect()}
    assert masked[900] == "write to [EMAIL] on day 7"


def test_numbers_in_short_groups_are_linked(spark):
    # Made-up numbers, each found once and repeated in another writing.
    pairs = [("+33 6 12 34 56 78", "06 12 34 56 78"), ("+1 974 555 3436", "974-555-3436"),
             ("+1 974 555 3436", "(974) 555 3436"), ("+49 1512 3456 789", "01512 3456 789"),
             ("+1 974-555-3436", "974 555 3436")]
    rows = [(i, f"call {pairs[i % 5][0]} in {i % 28} days, or later {pairs[i % 5][1]} of 2024 12 pages")
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in pd.personal_data(docs).collect():
        text, (found, again) = rows[r.doc_id][1], pairs[r.doc_id % 5]
        assert [(text[s.start:s.end], s.kind, s.pattern) for s in r.spans] == [
            (found, "phone", True), (again.lstrip("("), "phone", False)]
    tokens = [(0, 2, 0, "51"), *((3 + 3 * i, 5 + 3 * i, 0, d) for i, d in enumerate(("12", "34", "56", "78")))]
    text = "51 12 34 56 78 +9112345678"
    assert pd._join_groups(text, [*tokens, (15, 26, 4, "9112345678")]) == [
        tokens[0], (3, 14, 0, "12345678"), (15, 26, 4, "9112345678")]
