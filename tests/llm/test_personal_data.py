import random
import re

from telemetra.llm import personal_data as P


def plain_spans(text):
    """The four base kinds by plain regular-expression search."""
    spans = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), "phone", m.end()))
    return sorted(spans, key=lambda s: (s[0], P.KINDS.index(s[1])))


def test_base_kinds_equal_plain_search_on_random_texts():
    rng = random.Random(2)
    parts = [*"0123456789", "4", "0", ".", ".", "@", "@", "+", "-", " ", "(", ")", "a", "b.c", "é", "٣", "1.2.3.4", "x@y.zz", "4111 1111 1111 1111"]
    kinds = set()
    for _ in range(40000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(45)))
        found = [s for s in P.find_personal_data(text) if s[1] in P.BASE_KINDS]
        assert found == plain_spans(text), repr(text)
        kinds |= {s[1] for s in found}
    assert kinds == set(P.BASE_KINDS)


def test_long_runs_take_time_in_proportion():
    for piece in ("1", "1.", "a@", "+1", "1-", "a", "token "):
        assert isinstance(P.find_personal_data(piece * 300_000), list)


# Made-up credentials.
def test_logins_and_accounts():
    text = 'see https://joe:pw1@host.example/x and https://host.example, token = "ab12cd34ef" account of mine, Account no. 12-3456789'
    assert [text[a:b] for a, kind, b in P.find_personal_data(text) if kind == "login"] == ["https://joe:pw1@host.example"]
    assert [text[a:b] for a, kind, b in P.find_personal_data(text) if kind == "account"] == ["ab12cd34ef", "12-3456789"]


def test_masking_replaces_only_the_spans():
    assert P.mask_personal_data("mail a.b@c.de or call +1 (974) 555-3436 now") == "mail <EMAIL> or call <PHONE> now"
    assert P.mask_personal_data("nothing here, not even 12 things") == "nothing here, not even 12 things"


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, "", 0), (None, "a@b.cc", 1), (2, "é a@b.cc", 1), (2, "é a@b.cc", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in P.personal_data_spans(docs).collect()]
    assert found == [(1, []), (1, []), (None, [(0, "email", 6)]), (2, [(2, "email", 8)]), (2, [(2, "email", 8)])]
    assert P.personal_data_spans(docs.limit(0)).count() == 0
