"""Tests for license detection against known notices and a brute-force reference scanner."""

import random
import re

import pytest

from aisleflow.llm.license_rules import PHRASES, RULES, Rule
from aisleflow.llm.licenses import scan_licenses
from aisleflow.llm.queries import document_licenses
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_text_df,
    get_physical_plan,
    generate_prose,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or the MIT license": ["lgpl-2.1", "mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Neither the name of the copyright holder nor the names of its\n * contributors may be used "
    "to endorse": ["bsd-3-clause"],
    "© 2020. Tous droits réservés. ALL RIGHTS RESERVED": ["proprietary", "proprietary"],
    "Er kam mit Lizenzen. The Apache helicopter, all right? Submit license plates.": [],
}


def words_of(text):
    words = re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )
    return [word.decode() for word in words]


def find_reference_mentions(words):
    return [
        (label, start)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]


def find_reference_detections(words):
    matches = []
    for start in range(len(words)):
        rule_results = [
            (rule, re.match(rule.pattern, " ".join(words[start:]))) for rule in RULES
        ]
        candidates = [
            (rule.priority, len(match[0].split()), rule.label)
            for rule, match in rule_results
            if match
        ]
        if candidates:
            priority, length, label = max(candidates, key=lambda match: match[:2])
            matches.append((label, start, start + length, priority / 100))

    def supersedes(other, match):
        overlaps = other[1] < match[2] and match[1] < other[2]
        contains = other[1] < match[1] and other[2] >= match[2]
        return overlaps and (other[3] > match[3] or (other[3] == match[3] and contains))

    return [
        match
        for match in matches
        if not any(supersedes(other, match) for other in matches)
    ]


def test_known_notices_get_most_specific_label(spark):
    scanned_df = scan_licenses(make_text_df(spark, list(NOTICES)))
    assert collect_sorted_by_id(scanned_df, "licenses.label") == list(NOTICES.values())


def test_keyword_prefilter_does_not_change_results(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *PHRASES,
        *(rule.keyword for rule in RULES[::7]),
        "2.0",
        "v3",
        "nc",
        "É",
    ]
    texts = [rng.choice(" \n-").join(rng.choices(fragments, k=8)) for _ in range(40)]
    texts += [
        None,
        "",
        "cc cc by by",
        "mit",
        "MIT_LICENSE",
        "mit\xa0license",
        "émit license",
    ]
    expected = [
        (len(words), find_reference_mentions(words), find_reference_detections(words))
        for words in map(words_of, texts)
    ]
    scanned_df = scan_licenses(make_text_df(spark, texts))
    assert (
        collect_sorted_by_id(scanned_df, "n_words", "mentions", "licenses") == expected
    )


def test_resolves_overlaps_by_priority_and_containment(spark):
    rules = [
        Rule("outer", "a b c", 50),
        Rule("inner", "b c", 50),
        Rule("late", "c d", 50),
    ]
    rules += [Rule("strong", "c e", 90), Rule("second", "a b c", 50)]
    scanned_df = scan_licenses(
        make_text_df(spark, ["a b c", "a b c d", "a b c e", "b c"]), rules, {}
    )
    assert collect_sorted_by_id(scanned_df, "licenses.label") == [
        ["outer"],
        ["outer", "late"],
        ["strong"],
        ["inner"],
    ]


def test_finds_all_notices_in_long_text(spark):
    text = f"{generate_prose(0, 100_000)} {'MIT license. ' * 5_000}"
    ((mentions, licenses),) = collect_sorted_by_id(
        scan_licenses(make_text_df(spark, [text])), "mentions", "licenses"
    )
    assert len(mentions) == len(licenses) == 5_000 and mentions[-1].start == 109_998


def test_corpus_report_counts_all_phrases_without_udfs_or_shuffle(
    spark, corpus, corpus_texts
):
    report_df = document_licenses(spark, corpus)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    for text, row in zip(
        corpus_texts,
        collect_sorted_by_id(report_df, *report_df.columns[1:]),
        strict=True,
    ):
        mentions = find_reference_mentions(words := words_of(text))
        starts = [start for _, start in mentions]
        labels = {label for label, _ in mentions}
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[:5] == (
            len(words),
            len(starts),
            first,
            last,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row[5].split(",")) and (row[6] > 0) == bool(row[5])


def test_rejects_rule_without_literal_keyword(spark):
    with pytest.raises(ValueError, match="literal word"):
        scan_licenses(make_text_df(spark, []), [Rule("vague", "licen[cs]e", 10)])
