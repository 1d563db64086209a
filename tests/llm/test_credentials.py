"""Credential spans.  All keys, passwords and addresses here are made up for the tests."""

import re

from workclock.llm.credentials import find_secrets, find_spans

ACCESS = "AKIA" + "Q7" * 8
BARE = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzEXAMPLEKE"


def base(text):
    kinds = {"assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
             "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    return sorted((m.start(), m.end(), k) for k, p in kinds.items() for m in re.finditer(p, text, re.ASCII) if least[k](m))


def test_strong_spans_follow_their_patterns():
    for text in ["", "password=hunter22", "PassWord : 'abc'", "secret=token: abcdefgh", "x_api_key='a.b-c=d+e'", ACCESS,
                 "AKIAAKIA" + "A" * 11, "AKIA1 " + ACCESS + "x", "f" * 23, "g" + "0a" * 12, "ü😀 token=12345678", "ſecret=1234567",
                 "password=" + "ab12" * 8]:
        assert sorted(s for s in find_spans(text) if s[2] in ("assign", "access", "hex")) == base(text)


def test_weak_parts_need_their_complements():
    address = "https://storage.example.com/bucket"
    kinds = lambda text: [k for _, _, k in find_spans(text)]
    assert kinds(f"{BARE} and {address}") == []
    assert kinds(f"{ACCESS} at {address}") == ["access"]
    assert kinds(f"{ACCESS} with {BARE}") == ["access", "bare"]
    assert kinds(f"{ACCESS} with {BARE} at {address}") == ["access", "bare", "endpoint"]
    assert kinds(f"{ACCESS} {'far ' * 400} {BARE} at {address}") == ["access"]


def test_a_secret_right_after_its_equals_sign_is_found():
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={BARE}\nAWS_ENDPOINT_URL=https://storage.example.com\n"
    assert [(k, text[s:e]) for s, e, k in find_spans(text)] == [
        ("access", ACCESS), ("bare", BARE), ("endpoint", "https://storage.example.com")]


def test_a_long_address_is_reported_to_its_end():
    address = "https://storage.example.com/bucket?signature=" + "0%2F" * 200
    text = f"{ACCESS} with {BARE} at {address} and more"
    assert [text[s:e] for s, e, k in find_spans(text) if k == "endpoint"] == [address]


def test_nulls_repeats_and_clashing_columns(documents):
    rows = [(1, None), (2, ""), (3, "token=abcdefgh"), (3, "token=abcdefgh"), (None, "x" * 200_000)]
    found = find_secrets(documents(rows).selectExpr("*", "1 as secrets", "2 as kind")).collect()
    assert sorted(len(r.secrets) for r in found) == [0, 0, 0, 1, 1]
    assert find_secrets(documents([])).count() == 0
