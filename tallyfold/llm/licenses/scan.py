"""Apply ordered signature rules to each text using column expressions, without a shuffle."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import let, pack_columns, tokenize_words, unpack_columns
from tallyfold.llm.licenses.rules import RULES, Rule

_RULES_SCHEMA = """
    array<struct<number: int, label: string, keywords: array<string>, pattern: string, priority: int,
                 confidence: double>>
"""


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules with a keyword in ``words``. Most texts contain none and skip regex matching entirely."""
    rule_records = [
        asdict(rule)
        | {"number": index, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    rules_array = F.from_json(F.lit(json.dumps(rule_records)), _RULES_SCHEMA)
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def select_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules_array, lambda rule: F.arrays_overlap(rule.keywords, matched_keywords)
        )
        return F.when(F.size(matched_keywords) > 0, candidate_rules).otherwise(
            F.array()
        )

    return let(
        F.array_distinct(F.filter(words, lambda word: word.isin(keywords))),
        select_candidate_rules,
    )


def _find_rule_matches(normalized_text: Column, rule: Column) -> Column:
    """Return the word spans where ``rule`` matches. Inserting markers around matches keeps this linear in text length."""

    def find_marker_positions(marked_words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(
                marked_words, lambda word, index: F.when(word.contains(marker), index)
            )
        )

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = (
            rule[field].alias(field) for field in ("label", "priority", "confidence")
        )
        return F.struct(
            first_word.alias("first_word"),
            last_word.alias("last_word"),
            rule.number.alias("rule"),
            *rule_fields,
        )

    def extract_detections(marked_words: Column) -> Column:
        return F.zip_with(
            find_marker_positions(marked_words, "<"),
            find_marker_positions(marked_words, ">"),
            build_detection,
        )

    detections = let(
        F.split(F.regexp_replace(normalized_text, rule.pattern, F.lit("<$0>")), " "),
        extract_detections,
    )
    return F.when(F.rlike(normalized_text, rule.pattern), detections).otherwise(
        F.array()
    )


def _takes_precedence(detection: Column, other: Column) -> Column:
    """Check whether ``detection`` overlaps and outranks ``other``, by priority, then containment, then rule order."""
    overlaps = (detection.first_word <= other.last_word) & (
        other.first_word <= detection.last_word
    )
    contains = (detection.first_word <= other.first_word) & (
        other.last_word <= detection.last_word
    )
    is_longer = (
        detection.last_word - detection.first_word > other.last_word - other.first_word
    )
    wins_tie = (
        (detection.priority == other.priority)
        & contains
        & (is_longer | (detection.rule < other.rule))
    )
    return overlaps & ((detection.priority > other.priority) | wins_tie)


def _resolve_overlaps(ordered: Column) -> Column:
    """Set ``is_suppressed`` on each detection that an overlapping detection outranks.

    A rule starts at most one match per word, so overlapping detections are at most (longest span * number of rules)
    positions apart in the sorted array. Searching only that radius keeps the cost linear, even for a text with
    thousands of notices.
    """
    max_span = F.array_max(
        F.transform(
            ordered, lambda detection: detection.last_word - detection.first_word + 1
        )
    )

    def flag_suppressed(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                ordered, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "is_suppressed",
                F.exists(neighbors, lambda other: _takes_precedence(other, detection)),
            )

        return F.transform(ordered, flag_detection)

    return let(max_span * F.size(F.array_distinct(ordered.rule)), flag_suppressed)


def _find_detections(words: Column, rules: Sequence[Rule]) -> Column:
    def apply_rules(candidate_rules: Column) -> Column:
        normalized_text = F.when(F.size(candidate_rules) > 0, F.array_join(words, " "))
        return let(
            normalized_text,
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )

    return let(
        F.sort_array(let(_filter_rules_by_keyword(words, rules), apply_rules)),
        _resolve_overlaps,
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license notices in the full ``text`` of each row.

    Adds the following columns:

    - ``n_words``: the word count.
    - ``detections``: all matches in text order, each with zero-based ``first_word`` and ``last_word`` positions,
      the ``rule`` index, ``label``, ``priority``, ``confidence`` and an ``is_suppressed`` flag.
    - ``licenses``: the sorted, distinct labels of the unsuppressed detections.
    - ``license_confidence``: the highest confidence among those detections, or 0 if there are none.

    Null and empty texts have no words and no detections. Rows are scanned independently, so ids are ignored and
    duplicate rows get the same result. If two rules of equal priority match the same words, the earlier rule takes
    precedence. Empty input produces empty output.
    """
    tokenized_df = pack_columns(docs, words=tokenize_words(F.col("text")))
    scanned_df = tokenized_df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        _find_detections(F.col("words"), rules).alias("detections"),
    )
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection.is_suppressed & detection.label.isNotNull(),
    )
    summary_columns = {
        "licenses": F.sort_array(F.array_distinct(active_detections.label)),
        "license_confidence": F.coalesce(
            F.array_max(active_detections.confidence), F.lit(0.0)
        ),
    }
    return unpack_columns(
        scanned_df.withColumns(summary_columns),
        "n_words",
        "detections",
        *summary_columns,
    )
