"""Tests that license notices are detected in longer texts, with no false positives on prose."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from hazardgrid.llm import queries
from hazardgrid.llm.license_templates import LicenseTemplate, standard_templates
from hazardgrid.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

# BSD conditions with the line wrapping used by protobuf and numpy. Line 7 adds no new bigram.
BSD_LINES = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:
    * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
"""
PROTOBUF_LINES = f"""{BSD_LINES}\
    * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
NUMPY_LINES = f"""{BSD_LINES}\
    * Neither the name of the NumPy Developers nor the names of any
contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
""".replace(" disclaimer\nin", "\ndisclaimer in").replace(" with the\n", "\nwith the ")


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_detects_every_template_embedded_in_prose(spark):
    templates = standard_templates()
    texts = [
        f"{prose(1, 30)}\n{template.text}\n{prose(2, 30)}" for template in templates
    ]
    result_df = scan_licenses(make_documents_df(spark, texts)).select(
        "license", "license_dice"
    )
    assert collect_tuples(result_df) == [
        (template.license, 1.0) for template in templates
    ]


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    vocabulary = [f"w{number}" for number in range(30)]
    template_words = [rng.choices(vocabulary, k=size) for size in range(3, 40)]
    templates = [
        LicenseTemplate(f"t{len(words)}", " ".join(words)) for words in template_words
    ]
    texts = [
        " ".join(words[rng.randrange(1 + len(words) // 2) :] + vocabulary[:n_added])
        for words in template_words
        for n_added in (0, 2, 5, 12)
    ]

    def find_best_match(text):
        pairs = list(pairwise(text.split()))
        candidates = []
        bigrams_by_span = {
            span: set(pairs[slice(*span)])
            for span in combinations(range(len(pairs) + 1), 2)
        }
        for words, template in zip(template_words, templates):
            template_bigrams = bigrams(template.text)
            for (start, end), span_bigrams in bigrams_by_span.items():
                matched = 2 * len(span_bigrams & template_bigrams)
                total = len(span_bigrams) + len(template_bigrams)
                if matched / total >= 0.7 and (
                    end - start == len(pairs) or tuple(words[-2:]) in span_bigrams
                ):
                    candidates.append(
                        (
                            0.7 * total - matched,
                            start,
                            template.license,
                            matched / total,
                        )
                    )
        return min(candidates, default=(0, 0, None, None))[2:]

    result_df = scan_licenses(make_documents_df(spark, texts), templates, min_dice=0.7)
    assert collect_tuples(result_df.select("license", "license_dice")) == list(
        map(find_best_match, texts)
    )


def test_detects_rewrapped_reworded_and_multiple_notices(spark):
    mit_text = next(
        template.text for template in standard_templates() if template.license == "MIT"
    )
    commented = "".join(f"\n# {line}" for line in textwrap.wrap(mit_text, 45))
    texts = [
        f"Copyright 2001 Nobody. ALL RIGHTS RESERVED{commented.replace('merge', 'blend')}",
        f"{prose(1, 20_000)}. This work is licenced under CC BY-SA 4.0. {prose(2)}",
    ]
    result_df = scan_licenses(make_documents_df(spark, texts)).select(
        "license_matches.license"
    )
    assert collect_tuples(result_df) == [
        (["MIT", "LicenseRef-All-Rights-Reserved"],),
        (["CC-BY-SA-4.0"],),
    ]


def test_detects_every_occurrence_of_repeated_notice(spark):
    result_df = scan_licenses(
        make_documents_df(spark, ["Released under the MIT License.\n" * 5_000])
    )
    assert [match.sentence for match in result_df.first().license_matches] == list(
        range(5_000)
    )


def test_match_extends_past_lines_without_new_bigrams(spark):
    repeated_line = BSD_LINES.splitlines(keepends=True)[6]
    # Synthetic corrupted notice with one line repeated 500 times.
    corrupted_text = PROTOBUF_LINES.replace(repeated_line, repeated_line * 500)
    texts = [BSD_LINES, PROTOBUF_LINES, NUMPY_LINES, corrupted_text]
    bsd3_templates = [
        template
        for template in standard_templates()
        if template.license == "BSD-3-Clause"
    ]
    result_df = scan_licenses(make_documents_df(spark, texts[1:]), bsd3_templates)
    assert collect_tuples(result_df.select("license")) == [("BSD-3-Clause",)] * 3
    result_df = scan_licenses(make_documents_df(spark, texts)).select(
        "license_matches.license"
    )
    assert collect_tuples(result_df) == [
        (["BSD-2-Clause"],),
        *[(["BSD-3-Clause"],)] * 3,
    ]


def test_detects_notices_within_longer_sentences(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    filler = "kalo mine suta " * 40
    expected = {
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Acme, all rights reserved.": [reserved],
        f"Part of the {filler} is released under the MIT License {filler} of the rest": [
            "MIT"
        ],
        "Art: all rights reserved, code: released under the ISC License": [
            "ISC",
            reserved,
        ],
        "This work is licensed under an agreement with Acme.": [],
        "The money was distributed under the terms of the will.": [],
    }
    result_df = scan_licenses(make_documents_df(spark, expected))
    rows = collect_tuples(
        result_df.select("license_matches.license", "license_matches.dice")
    )
    assert rows == [(licenses, [1.0] * len(licenses)) for licenses in expected.values()]


@pytest.mark.parametrize("templates", [None, [], [LicenseTemplate("short", "a")]])
def test_texts_without_license_have_no_matches(spark, templates):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1),
        "My license was under the car.",
        "Of the.\n" * 300,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts), "license"), templates
    )
    rows = collect_tuples(
        result_df.select("license", "license_dice", "license_matches", "`odd.name`")
    )
    assert rows == [(None, None, [], "extra")] * len(texts)
    assert scan_licenses(make_documents_df(spark, []), templates).collect() == []
    assert (
        scan_licenses(make_documents_df(spark, [None]), templates).first().license
        is None
    )


def test_declared_licenses_query(spark, sample_dir):
    license_ids = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    license_ids |= {
        "GNU General": "GPL-3.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    results_by_id = collect_by_id(queries.declared_licenses(spark, sample_dir))
    for row in queries.read_documents(spark, sample_dir).collect():
        expected = sorted(
            license_id
            for phrase, license_id in license_ids.items()
            if phrase in row.text
        )
        assert results_by_id[row.doc_id].licenses == ",".join(expected)
