import re

from hypothesis import given, settings, strategies

from tallyfold.llm import queries, statements
from tallyfold.llm.licenses import RULES, Rule, scan_licenses
from tests.dataset import assert_rows_equal
from tests.llm import corpus

# Synthetic notices mapped to their expected licenses.
LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY-NC-SA, text: CC BY.": ["cc-by", "cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero\nGeneral Public License": ["agpl"],
    "Dual: GPLv2 or the MIT License": ["gpl-2.0", "mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Copyright (c) 2019 Nobody. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "This is not licensed under the GNU General Public License.": [],
    "Er kam mit dem Zug; an Apache helicopter; acc by; cc byte; all rights reservedé": [],
}


def brute_force_licenses(text: str | None) -> list[tuple]:
    """Apply every rule without keyword prefiltering, then compare detections pairwise to flag suppressed ones."""
    normalized = " ".join(corpus.split_alphanumeric(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(left, right):
        left_priority = RULES[left[2]].priority
        right_priority = RULES[right[2]].priority
        if left[0] > right[1] or right[0] > left[1] or left_priority != right_priority:
            return (
                left[0] <= right[1]
                and right[0] <= left[1]
                and left_priority > right_priority
            )
        return (
            left[2] < right[2]
            if left[:2] == right[:2]
            else left[0] <= right[0] and right[1] <= left[1]
        )

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def scan_texts(spark, texts, rules=RULES):
    return (
        scan_licenses(corpus.create_df(spark, list(enumerate(texts))), rules)
        .orderBy("doc_id")
        .collect()
    )


def test_notices_resolve_to_the_most_specific_license(spark):
    rows = scan_texts(
        spark,
        [
            *LICENSES_BY_NOTICE,
            " ".join(LICENSES_BY_NOTICE),
            " ".join(reversed(LICENSES_BY_NOTICE)),
        ],
    )
    assert {row.text: row.licenses for row in rows[:-2]} == LICENSES_BY_NOTICE
    for row in rows:
        assert [
            (*detection[:3], detection.is_suppressed) for detection in row.detections
        ] == brute_force_licenses(row.text)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(strategies.sampled_from(RULES), strategies.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    match = data.draw(strategies.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) & set(match.split(" "))


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    priorities = {"a b": 1, "a b c": 1, "(?:a) b c": 1, "c d": 1, "x y z": 1, "z q": 2}
    rules = [
        Rule(pattern, tuple("acz"), pattern, priority, 0.1 * priority)
        for pattern, priority in priorities.items()
    ]
    first, second = scan_texts(spark, ["a b c d", "x y z q"], rules)
    assert (first.licenses, second.licenses, second.license_confidence) == (
        ["a b c", "c d"],
        ["z q"],
        0.2,
    )


def test_handles_edge_case_rows(spark):
    long_text = corpus.generate_text(50_000, 1) + " cc by sa" * 20_000
    rows = [
        (None, "cc by"),
        (None, "cc by"),
        (1, None),
        (2, ""),
        (3, "<$0> \\1"),
        (4, long_text),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "words", "licenses"
    )
    result_df = scan_licenses(docs_df).selectExpr(
        "doc_id", "words", "n_words", "size(detections)", "licenses"
    )
    unlicensed = [(1, "kept", 0, 0, ()), (2, "kept", 0, 0, ()), (3, "kept", 2, 0, ())]
    licensed = [
        *[(None, "kept", 2, 1, ("cc-by",))] * 2,
        (4, "kept", 110_000, 40_000, ("cc-by-sa",)),
    ]
    assert_rows_equal(result_df, unlicensed + licensed)
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_license_notices(spark, capsys):
    report_df = queries.license_notices(spark, corpus.get_data_dir())
    corpus.assert_matches_sql(report_df, statements.BASE_LICENSE_PHRASES)
    for row in report_df.select("base_labels", "labels", "score").distinct().collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)
    report_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
