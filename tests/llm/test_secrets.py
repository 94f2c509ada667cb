"""Test secret detection spans and guess cost estimates. All keys and passwords are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_lake.llm import queries
from registry_lake.llm.guess_cost import (
    SEGMENT_PENALTY,
    brute_force_cost,
    keyboard_walk_cost,
)
from registry_lake.llm.secret_scan import find_secrets, redact_secrets, scan_text
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import write_table

HEX = "0f3a9c27d1e84b65" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TEXTS_WITH_SECRETS = [
    f'é😀 Token = "{HEX}" and {ACCESS_KEY}, {ACCESS_KEY[:-1]} {HEX[:23]} {HEX[:24]}',
    f"API_KEY':'{ACCESS_KEY} apikey=short secret=token=abcdef password:\tnot_spaces",
    "paſſword=abcdefg to\u212aen=abcdefg passwd: token: abcdefg",
    "x " * 100_000 + "pwd: Summer2019! " + "f" * 50_000,
]


@pytest.fixture(scope="module")
def guesser():
    return queries.build_english_estimator()


def base_spans(text):
    name_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_document_spans_match_reference(spark, texts, tmp_path, guesser):
    texts = texts | dict(enumerate(TEXTS_WITH_SECRETS, 10_000))
    actual = queries.find_document_secrets(
        spark, write_table(tmp_path, "documents", list(texts.items()))
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        text = texts[row.doc_id] or ""
        expected_spans = base_spans(text)
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in scan_text(text, guesser)
        )


# These credentials are fake.
@pytest.mark.parametrize(
    ("text", "counts", "base", "masked"),
    [
        (
            f'é😀 Token = "{HEX}"',
            (1, 0, 1),
            "assign:3:44,hex:12:44",
            'é😀 Token = "[SECRET]"',
        ),
        (
            "token=no db_passwd: q7Zp2x",
            (1, 0, 0),
            "assign:12:26",
            "token=no db_passwd: [SECRET]",
        ),
        (
            f"{ACCESS_KEY}TOKEN=q7Zp2x",
            (1, 1, 0),
            "access:0:25,assign:20:32",
            "[SECRET]=[SECRET]",
        ),
    ],
)
def test_assignment_span_includes_name_but_only_value_is_redacted(
    spark, tmp_path, guesser, text, counts, base, masked
):
    data_dir = write_table(tmp_path, "documents", [(1, text)])
    [row] = queries.find_document_secrets(spark, data_dir).collect()
    assert re.sub(r",(strong|guessable):\d+:\d+", "", row.spans) == base
    assert row[1:5] == (*counts, hashlib.sha256(base.encode()).hexdigest())
    [row] = redact_secrets(
        queries.read_table(spark, data_dir, "documents"), guesser
    ).collect()
    assert row.text == masked


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Dr4gon1987", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("monkey31-12-1999q7Zp", ["word", "date", "brute_force"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_has_expected_patterns(guesser, value, patterns):
    assert [segment.pattern for segment in guesser.guess(value).segments] == patterns


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "qwe", "rty", "dsa", "19", "84", "0", "aa", "É", "#"]
        ),
        max_size=6,
    )
)
def test_segmentation_minimizes_guess_cost(guesser, parts):
    value = "".join(parts)
    matches = list(guesser.matches(value))

    @cache
    def min_cost_from(start):
        candidate_costs = [] if start < len(value) else [-SEGMENT_PENALTY]
        for end in range(start + 1, len(value) + 1):
            costs = [
                match.cost
                for match in matches
                if (match.start, match.end) == (start, end)
            ]
            costs += [(end - start) * brute_force_cost(value)]
            costs += [keyboard_walk_cost(value[start:end])] * (end - start >= 3)
            candidate_costs.append(min(costs) + SEGMENT_PENALTY + min_cost_from(end))
        return min(candidate_costs)

    guess = guesser.guess(value)
    assert guess.cost == pytest.approx(max(min_cost_from(0), 0))
    assert (
        "".join(value[segment.start : segment.end] for segment in guess.segments)
        == value
    )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("pwd: Summer2019!", [("guessable", "Summer2019!")]),
        ("My password is qwerty123.", [("guessable", "qwerty123")]),
        ("db://me:x#9Lq!27vRz&@host.example/db", [("strong", "x#9Lq!27vRz&")]),
        (
            "run --passphrase 'violet anchor mosaic tundra'",
            [("strong", "violet anchor mosaic tundra")],
        ),
        ("Authorization: Bearer k3J9xQ2mZ7pL5vB8", [("strong", "k3J9xQ2mZ7pL5vB8")]),
        (
            "The password is required. pwd=******** pwd: xxxxxx pwd=${DB_PWD} pwd=<your password>",
            [],
        ),
        ("x#9Lq!27vRz& stands in no credential's context", []),
    ],
)
def test_detects_credentials_by_context_and_classifies_strength(guesser, text, wanted):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in scan_text(text, guesser)
    ] == wanted


def test_redaction_removes_all_secrets_and_preserves_other_content(spark, guesser):
    rows = [
        (None, TEXTS_WITH_SECRETS[0], 1),
        (None, TEXTS_WITH_SECRETS[0], 1),
        (2, None, 1),
        (3, "", 1),
        (4, "clean", 1),
    ]
    redacted = redact_secrets(
        create_literal_df(spark, rows, "doc_id long, text string, secrets int"), guesser
    )
    masked = (
        f'é😀 Token = "[SECRET]" and [SECRET], {ACCESS_KEY[:-1]} {HEX[:23]} [SECRET]'
    )
    expected = [
        (None, masked, []),
        (None, masked, []),
        (2, None, []),
        (3, "", []),
        (4, "clean", []),
    ]
    assert find_secrets(redacted, guesser).orderBy("doc_id").collect() == expected


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.find_document_secrets(spark, empty_dir).collect() == []
