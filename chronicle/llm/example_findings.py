"""Labelled findings for the secret scan: made-up credentials and look-alikes in typical surroundings.

Every value is random and belongs to nobody.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

HEX, ALNUM = "0123456789abcdef", string.ascii_letters + string.digits

#: Keys that are secrets by their format alone, whatever stands around them.
KEY_FORMAT = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])|(?:gh[oprsu]_|github_pat_|[rs]k_live_|xox[abeprs]-|glpat-)[\w-]{16,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}|-----BEGIN [A-Z ]*PRIVATE KEY-----)"
)
#: Lines that hold a secret.
SECRET_LINES = (
    'token = "{}"', "token={}", "api_key: {}", 'API_KEY="{}"', "export SECRET_KEY={}", "password = '{}'", "Authorization: Bearer {}", '"client_secret": "{}"',
    "https://api.example.com/v1?access_token={}", "aws_secret_access_key = {}", "auth_token: '{}'", "private key {}", "x-api-key: {}", 'credentials("{}")', "secret {}",
)
#: Lines that assign a value to a name that speaks of secrets, and values there that are none.
ASSIGNMENTS = ("password = '{}'", 'password: "{}"', "PASSWORD={}", "passwd: {}", "db_password = {}", "secret: {}", 'api_key = "{}"', "token: {}", "pwd={}", "auth_token = '{}'", "DB_PASS={}", "pass: {}")
#: Addresses with a user's password, and what stands there when it is none.
ADDRESSES = ("postgres://admin:{}@db.example.org/main", "mysql://root:{}@127.0.0.1:3306/shop", "redis://:{}@cache.example.org", "https://ci:{}@git.example.org/app.git", "mongodb://app:{}@mongo.example.org")
ADDRESS_PLACEHOLDERS = ("password", "<password>", "${{PASSWORD}}", "$PASS", "****", "PASSWORD", "{{password}}", "xxxx")
#: Words that names in program text are made of.
NAME_WORDS = (
    "get", "set", "user", "service", "request", "handler", "factory", "manager", "response", "builder", "default", "config", "event", "table", "index", "create", "update", "state",
    "component", "provider", "server", "client", "from", "with", "value", "error", "message", "number", "image", "window",
)
ORDINARY_VALUES = (
    "None", "null", "true", "false", "required", "optional", "string", "str", "getpass()", "get_token()", "request.token", "self.password", "os.environ.get(", "<password>", "********",
    "${{PASSWORD}}", "the", "your", "config.secret", "forgotten", "Please", "invalid", "expired", "...", "1", "0", "{{", "[", "input()",
)
#: Lines that hold a value of the same look which is no secret, unless its format is that of a key.
HARMLESS_LINES = (
    "commit {}", "sha256:{}", "md5 {}", "checksum = {}", 'integrity="{}"', "revision {}", "/static/js/main.{}.js", "uuid: {}", 'id = "{}"', "/usr/lib/cache/{}/index.html",
    "https://cdn.example.com/assets/{}.png", "digest: {}", "build {}", "image {}", "order {}", "{}", "{}.", "etag: {}", "blob {}", "data/{}.parquet",
)
#: Values that stand where a secret would but are none.
PLACEHOLDERS = ("your_{}_goes_here_{}", "example-{}-{}-placeholder", "changeme_{}_{}00", "test_{}_value_number_{}", "my-{}-for-environment-{}")


@dataclass(frozen=True)
class Finding:
    """A text, where the candidate lies in it, and whether it is a secret."""

    text: str
    start: int
    end: int
    is_secret: bool


def _random_value(rng: random.Random) -> str:
    def of(alphabet: str, n: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    value = rng.choice(
        [
            lambda: of(HEX, rng.choice([32, 40, 40, 64])),
            lambda: of(HEX.upper(), rng.choice([32, 40])),
            lambda: of(ALNUM, rng.randint(20, 64)),
            lambda: of(ALNUM + "+/", rng.choice([40, 44, 88])),
            lambda: "AKIA" + of(string.ascii_uppercase + string.digits, 16),
            lambda: f"eyJ{of(ALNUM, rng.randint(15, 40))}.eyJ{of(ALNUM, rng.randint(20, 120))}.{of(ALNUM + '_-', 43)}",
            lambda: rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + of(ALNUM, rng.randint(20, 40)),
        ]
    )()
    return value if any(c.isdigit() for c in value) else value[:-1] + "7"


def _password(rng: random.Random) -> str:
    """A short password with signs and digits, or a key of letters alone."""
    if rng.random() < 0.3:
        return "".join(rng.choice(string.ascii_letters) for _ in range(rng.randint(14, 40)))
    value = [rng.choice(ALNUM) for _ in range(rng.randint(5, 16))] + [rng.choice("!@$.:&#%*?^+-_") for _ in range(rng.randint(1, 3))] + [rng.choice(string.digits)]
    if rng.random() < 0.5:  # a word with some letters replaced
        value = [*_words(rng, 1).capitalize().replace("o", "0").replace("a", "4"), *value[-4:]]
    else:
        rng.shuffle(value)
    return "".join(value)


def _program_name(rng: random.Random) -> str:
    """A long name without digits, as program text has it."""
    parts = [rng.choice(NAME_WORDS) for _ in range(rng.randint(4, 7))]
    return parts[0] + "".join(p.capitalize() for p in parts[1:])


def _private_key(rng: random.Random) -> str:
    kind = rng.choice(["RSA ", "EC ", "OPENSSH ", ""])
    lines = ["".join(rng.choice(ALNUM + "+/") for _ in range(64)) for _ in range(rng.randint(3, 25))]
    return "\n".join([f"-----BEGIN {kind}PRIVATE KEY-----", *lines, f"-----END {kind}PRIVATE KEY-----"])


def _words(rng: random.Random, n: int) -> str:
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "it", "st", "io", "le", "is", "ou", "ar", "as", "de", "rt", "ve"]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 5))) for _ in range(n))


def example_findings(n: int = 4000, seed: int = 11) -> list[Finding]:
    """``n`` findings, over half of them secrets, between words of no meaning."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        is_secret = i % 2 == 0
        if is_secret:
            line, value = rng.choice(SECRET_LINES), _random_value(rng)
            kind = rng.random()
            if kind < 0.3:
                line, value = rng.choice(ASSIGNMENTS), _password(rng)
            elif kind < 0.35:
                line, value = rng.choice(["{}", 'key = "{}"', "private_key: {}"]), _private_key(rng)
            elif kind < 0.45:
                line, value = rng.choice(ADDRESSES), re.sub("[@/:?#]", "!", _password(rng))
            elif kind < 0.5:  # a key of letters alone, which nothing but its look gives away
                line, value = rng.choice(["{}", "{}.", "key {}", "use {}", '"{}"']), "".join(rng.choice(string.ascii_letters) for _ in range(rng.randint(20, 44)))
        elif rng.random() < 0.1:
            line, value = rng.choice(ADDRESSES), rng.choice(ADDRESS_PLACEHOLDERS)
        elif rng.random() < 0.12:
            line, value = rng.choice(["{}", "{}()", "class {}", "new {}", 'name = "{}"', "import {}"]), _program_name(rng)
        elif rng.random() < 0.25:  # an ordinary value or word after such a name
            line, value = rng.choice(ASSIGNMENTS), rng.choice([*ORDINARY_VALUES, *[_words(rng, 1)] * 15])
        elif rng.random() < 0.2:  # a placeholder in place of a secret
            word = rng.choice(["token", "secret", "password", "key"])
            line, value = rng.choice(SECRET_LINES), rng.choice(PLACEHOLDERS).format(word, rng.randint(1, 999))
        elif rng.random() < 0.3:  # numbers and long names in running text
            number = "".join(rng.choice(string.digits) for _ in range(rng.randint(16, 24)))
            name = "_".join(_words(rng, 3).split()) + f"_{rng.randint(1, 99)}_part_of"
            line, value = rng.choice(["{}", "{} ", "card {}", "phone {}", "see {}"]), rng.choice([number, number, name + "_series"])
        else:
            line, value = rng.choice(HARMLESS_LINES), _random_value(rng)
            is_secret = bool(KEY_FORMAT.search(value))
        if rng.random() < 0.15 and not KEY_FORMAT.search(value):
            line, value = line.upper(), value.upper()
        before = _words(rng, rng.randint(0, 6)) + rng.choice([" ", " ", "\n", ": ", "*** ", " | "])
        at = len(before) + line.index("{}")
        text = before + line.replace("{}", value) + rng.choice([" ", "\n", "### ", "!! ", ", "]) + _words(rng, rng.randint(0, 6))
        out.append(Finding(text, at, at + len(value), is_secret))
    return out
