"""All credentials here are made up for these tests."""

import random
import re
from hashlib import sha256
from zlib import crc32

from marketlens.llm.secret_scan import BASE58, BASE62, find_secrets, find_spans, keyword_automaton

PLAIN = {
    0: re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    1: re.compile(r"AKIA[A-Z0-9]+"),
    2: re.compile(r"[0-9a-f]+"),
}


def plain_spans(text):
    long_enough = {0: lambda m: len(m[2]) >= 8, 1: lambda m: len(m[0]) >= 16, 2: lambda m: len(m[0]) >= 32}
    return sorted((m.start(), kind, m.end()) for kind, p in PLAIN.items() for m in p.finditer(text) if long_enough[kind](m))


def with_crc(body):
    value, digits = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return body + digits


def test_base_kinds_match_plain_patterns():
    made = random.Random(2)
    parts = ["password", "PassWD", "secret", "toKen", "toKen", "API_KEY", "apikey", "=", ":", " ", "  ", "'", '"', "AKIA", "akia"]
    parts += ["0123456789abcdef", "DEADBEEF", "abcdef", "Zz9+/_.=-", "İ", "é", "\n", "A" * 12, "f" * 31, "0"]
    automaton = keyword_automaton()
    for _ in range(20_000):
        text = "".join(made.choices(parts, k=made.randrange(1, 14)))
        assert [s for s in find_spans(text, automaton) if s[1] < 3] == plain_spans(text), text


def test_only_right_checksums_count():
    automaton = keyword_automaton()
    good = with_crc("aB3" * 10)
    bad = good[:-1] + ("x" if good[-1] != "x" else "y")
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    value, key = int.from_bytes(raw + sha256(sha256(raw).digest()).digest()[:4], "big"), ""
    while value:
        value, digit = divmod(value, 58)
        key = BASE58[digit] + key
    text = f"ghp_{good} ghp_{bad} npm_{good} npm_{good}Z {key} {key[:-1]}{'2' if key[-1] != '2' else '3'}"
    assert key.startswith("xprv") and len(key) == 111
    assert [text[a:b] for a, number, b in find_spans(text, automaton) if number > 2] == [f"ghp_{good}", f"npm_{good}", key]


def test_documents(make_docs):
    rows = [(1, None), (2, ""), (3, "é password=abcdefgh"), (3, "é password=abcdefgh"), (None, "word " * 50_000 + "f" * 32)]
    found = {(r.doc.doc_id, tuple(tuple(s) for s in r.spans)) for r in find_secrets(make_docs(rows)).collect()}
    assert found == {(1, ()), (2, ()), (3, (("assign", 2, 19),)), (None, (("hex", 250_000, 250_032),))}
    assert find_secrets(make_docs([])).count() == 0
