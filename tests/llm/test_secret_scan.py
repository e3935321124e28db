"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import re
from random import Random

from marketframe.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.support import collect_by_id, documents, with_clashing_columns

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FAKE_SECRET = "made_Up7fQ2xLm9ZrT4vBn8KpW3sYd"


def reference_scan(text, group=1):
    matches = [
        (match.start(group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_reference_scan(spark):
    fragments = [
        "ToKeN",
        "api_key",
        "passwd=",
        "= ",
        ":",
        "'",
        "AKIA",
        "Q7" * 4,
        "0a9f" * 3,
        " ",
        "😀",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        "é secret=a1b2c3d4 " * 5000,
        "f" * 100_000,
    ]
    rows = collect_by_id(scan_secrets(with_clashing_columns(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        pattern_spans = [
            secret[:3] for secret in rows[doc_id].secrets if secret.kind in PATTERNS
        ]
        assert pattern_spans == reference_scan(text)


def test_ownership_separates_examples_from_live_credentials(spark, no_broadcasts):
    rows = [(n, f"token=tutorial42 {FAKE_SECRET}", f"owner{n % 3}") for n in range(6)]
    rows += [(10 + n, f"token=ours4ever9 {FAKE_SECRET}2", "one") for n in range(6)]
    rows += [
        (20, "token=both9ofus", "a"),
        (21, "token=both9ofus", None),
        (22, "token=xxxxxxxx"),
    ]
    docs = documents(spark, rows)
    result = collect_by_id(scan_secrets(docs))
    verdicts = {
        i: [(s.kind, s.verdict, s.n_owners) for s in result[i].secrets] for i in result
    }
    assert verdicts[0] == [("assign", "example", 3)]
    assert verdicts[10] == [("assign", "live", 1), ("opaque", "live", 1)]
    assert verdicts[21] == [("assign", "shared", 2)]
    assert verdicts[22] == [("assign", "placeholder", 1)]
    by_source = collect_by_id(scan_secrets(docs, OwnershipConfig(repository="source")))
    assert by_source[0].secrets[0][-3:] == (3, 3, "shared")


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    leaked_text = f"ü token='{'0123456789abcdef' * 2}' at db://me:hunter2x@host é"
    rows = [(n, "token=tutorial42", f"owner{n}") for n in range(5)]
    rows += [
        (7, leaked_text),
        (7, leaked_text),
        (None, leaked_text),
        (8, None),
        (9, "token=abc"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = redact_secrets(docs, mask="#")
    redacted_text = "ü token='#' at db://me:#@host é"
    expected = [
        (i, redacted_text if text == leaked_text else text, *rest)
        for i, text, *rest in rows
    ]
    assert result.columns == docs.columns
    assert result.exceptAll(with_clashing_columns(documents(spark, expected))).isEmpty()
    assert result.count() == len(rows)


def test_secrets_shared_by_few_owners_are_reported_and_redacted(spark):
    # The password, key and token are fake values for this test.
    template = "db://me:{}@host -----BEGIN PRIVATE KEY-----\n{}-----END {} db://me:changeme@host"
    text = template.format("hunter2x", "madeupkey/" * 5, FAKE_SECRET)
    docs = documents(spark, [(0, text, "a"), (1, text, "b")])
    verdicts = [
        [(s.kind, s.verdict) for s in row.secrets]
        for row in scan_secrets(docs).collect()
    ]
    assert (
        verdicts
        == [[(kind, "shared") for kind in ("url_password", "private_key", "opaque")]]
        * 2
    )
    redacted_texts = [row.text for row in redact_secrets(docs, mask="#").collect()]
    assert redacted_texts == [template.format(*"###")] * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_case_folding_is_ascii_only_and_offsets_count_code_points(spark):
    special_chars = (
        "\0\r\x85\u0130\u0131\u017f\u0301\u2028\u212a\ufeff\uffff\U000e0001\U0010ffff"
    )
    template = "{0}ecret=abcdef to{0}en=abcdef ap{0}key=abcdef{0}token={1}{0}AKIA{2}{0}"
    texts = [template.format(char, "0a9f" * 6, "Q7" * 8) for char in special_chars]
    rows = collect_by_id(scan_secrets(documents(spark, texts)))
    expected = [("assign", 47, 71), ("hex", 47, 71), ("access", 72, 92)]
    assert [[secret[:3] for secret in row.secrets] for row in rows.values()] == [
        expected
    ] * 13
