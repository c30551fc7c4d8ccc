"""Secrets against plain scans and hand-read snippets. All credentials are made up for the tests."""

import random
import re
import time

import pytest

from pricemart.llm import secret_scan as secrets

VALUE = "q7Rz" + "81kPw0"  # made up

SNIPPETS = [
    # text, names of the targets whose literals are reported
    (f'db_password = "{VALUE}"', ["db_password"]),
    (f"dbPassword := '{VALUE}';", ["dbPassword"]),
    (f'{{"clientSecret": "{VALUE}", "region": "{VALUE}x"}}', ["clientSecret"]),
    (f'config["signing_key"] = "{VALUE}"', ["signing_key"]),
    (f'private static final String ACCESS_KEY = "{VALUE}";', ["ACCESS_KEY"]),
    (f'passphrase: str = "{VALUE}"', ["passphrase"]),
    (f"export SMTP_PASS={VALUE}", ["SMTP_PASS"]),
    (f"<password>{VALUE}</password>", ["password"]),
    (f'<add key="DbPwd" value="{VALUE}" />', ["DbPwd"]),
    (f"run --auth-token {VALUE}", ["auth-token"]),
    (f'x = "{VALUE}"\ny = x\nlogin(user)\nself.password = y', ["self.password"]),
    (f'password = DEFAULT\nDEFAULT = "{VALUE}"', ["password"]),
    (f'BASE=k9\nURL="{VALUE}"\nSECRET=${{URL}}', ["SECRET"]),
    (f'password = "{VALUE}" + \n  "{VALUE}"', ["password", "password"]),
    ('password_field = "login_password_1"', []),
    ('password = "changeme123"', []),
    ('password = "<your password>"', []),
    ("password = getpass.getpass()", []),
    ('secret = os.environ["APP_SECRET_1"]', []),
    ('if password == "q7Rz81kPw0": pass', []),
    (f'colour = "{VALUE}"', []),
    ("The key: a good night's sleep. Her secret: she never told anyone.", []),
    ("He said the token economy grew: 'wonderful', they passed on.", []),
    ("monkey: 12345678a", []),
]


@pytest.mark.parametrize(("text", "names"), SNIPPETS)
def test_names_of_assigned_secrets(text, names):
    found = [f for f in secrets.find_secrets(text, 0.6) if f[0] == "literal"]
    assert [f[3] for f in found] == names
    assert all(text[start:end] == VALUE for _, start, end, _, _ in found)


def _plain(text):
    """The fixed patterns as stated: take every match, then drop those too short."""
    out = [("assign", *m.span()) for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out, key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))


def test_patterns_match_plain_scans_in_any_text(spark):
    dice = random.Random(2)
    bits = ["token", "Secret", "API_KEY", "apikey", "paſſword", "toKen", ":", "=", " ", "  ", '"', "'", "\n", "é😀", "AKIA", "AKIAAKIA", "Z9", "A" * 11, "deadbeef" * 4, "0af", "x", "-", "value123", "+", "${a}", "<a>", "</"]
    texts = ["".join(dice.choices(bits, k=dice.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", "secret: token = abcdefghij", "word " * 50_000 + "token=abcdefgh", "token=" * 30_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "token=abcdefgh", None, None), (3, texts[3], "clash", 1)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, id string, findings int")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(found) == len(rows)
    for r, (doc_id, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key), strict=True):
        assert r.id == doc_id
        assert [(f["kind"], f["start"], f["end"]) for f in r.findings if f["kind"] != "literal"] == _plain(text or "")
        assert all(0.6 <= f["score"] <= 1 for f in r.findings)
    assert secrets.scan_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("unit", ["a = a + a\n", "secret = x\nx = secret\n", "'", '"', 'token = """', "a.", "a-", "<a>", "\\", "pass" * 5, "key: ", "${", "x='", "key=", "a:", "'a':"])
def test_time_grows_with_the_text(unit):
    text = "secret " + unit * (200_000 // len(unit))
    start = time.perf_counter()
    secrets.find_secrets(text, 0.6)
    assert time.perf_counter() - start < 10
