"""Short passwords, keys of letters alone and private keys."""

from __future__ import annotations

import random
import string

from chronicle.llm.secrets_scan import MASK, redact_secrets

# All credentials are made up for this test.
_rng = random.Random(21)
BODY = "\n".join("".join(_rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(64)) for _ in range(12))
PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{BODY}\n-----END RSA PRIVATE KEY-----"
SECRETS = {
    "password = '{}'": "Tr0ub4dor&3",
    "smtp_password: {}": "x9!kQ$2v.L",
    'api_key = "{}"': "QmZxTrWvKpLsNhGdYbCfJe",
    "Here it is:\n{}\nKeep it.": PEM,
}
HARMLESS = ["The password: required for all users.", "token = None", "if password == getpass():"]


def test_assigned_values_and_private_keys_are_masked(spark):
    texts = [line.format(value) for line, value in SECRETS.items()] + HARMLESS
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == [line.format(MASK) for line in SECRETS] + HARMLESS
