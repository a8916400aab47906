"""Keys of known formats in surroundings that do not speak of secrets."""

from __future__ import annotations

from chronicle.llm.secrets_scan import redact_secrets

# All keys are made up for this test.
KEYS = ["AKIA" + "Q7ZK3MW9XB2LD5TR", "ghp_" + "a8Kd03LsmQ92xVbT71pRzYc4NfWe65", "sk_live_" + "4fGh7Jk2Lm9Np3Qr6St8Vw1X", "glpat-" + "x7Rt2Yp9Ws4Kd8Lm3QzB"]
LINES = ["We saw {} in the old wiki yesterday.", "git clone https://someone:{}@git.example.org/group/project.git", "The key for the build server is on the next line:\n{}\nPlease keep it.", "commit {}"]


def test_known_keys_are_masked_anywhere(spark):
    texts = [line.format(key) for line in LINES for key in KEYS]
    harmless = "commit 3f9a1c0b7d2e4f5a6b8c9d0e1f2a3b4c5d6e7f80 in the main branch"
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(list(enumerate([*texts, harmless])), "doc_id long, text string")).collect()}
    assert [t for i, t in found.items() if i < len(texts) and any(k in t for k in KEYS)] == []
    assert found[len(texts)] == harmless
