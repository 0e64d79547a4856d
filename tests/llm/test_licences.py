"""Test licence detection using public licence texts embedded in synthetic documents."""

from __future__ import annotations

import re
import textwrap
from itertools import combinations, combinations_with_replacement, pairwise
from random import Random

import pytest

from renown.llm import queries
from renown.llm.licence_templates import APACHE_HEADER, MIT, TEMPLATES, LicenceTemplate
from renown.llm.licences import PassageExtractor, normalised_words, scan_licences
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, read_table_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(normalised_words(text)))


def dice(left: str, right: str) -> float:
    left_bigrams = bigrams(left)
    right_bigrams = bigrams(right)
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def brute_force_licence_matches(
    text: str, templates: list[LicenceTemplate], min_dice: float
) -> list[tuple]:
    """Find licence matches in one normalised line by scoring every window against every template."""
    bigrams_by_licence = {
        licence: bigrams(template_text) for licence, template_text in templates
    }
    best_matches = {}
    windows = combinations(re.finditer(r"\S+", text), 2)
    for start, end in [
        (0, len(text)),
        *((first.start(), last.end()) for first, last in windows),
    ]:
        window_bigrams = list(pairwise(text[start:end].split()))
        for licence, template_bigrams in bigrams_by_licence.items():
            overlap, total_size = template_bigrams.intersection(window_bigrams), len(
                set(window_bigrams)
            ) + len(template_bigrams)
            if (score := 2 * len(overlap) / total_size) < min_dice:
                continue
            is_unambiguous = (
                overlap == template_bigrams
                or sum(overlap <= other for other in bigrams_by_licence.values()) == 1
            )
            if end - start == len(text) or (
                is_unambiguous
                and {window_bigrams[0], window_bigrams[-1]} <= template_bigrams
            ):
                candidate = (
                    total_size - 3 * len(overlap),
                    start,
                    -end,
                    licence,
                    score,
                    start,
                    end,
                )
                best_matches[licence] = min(
                    candidate, best_matches.get(licence, candidate)
                )
    return [
        match[3:]
        for match in best_matches.values()
        if not any(
            other < match and other[5] < match[6] and match[5] < other[6]
            for other in best_matches.values()
        )
    ]


def test_distinguishes_similar_licence_templates(spark):
    texts = [
        f"{generate_text(n, 20)}.\n{text}\n{generate_text(-n, 20)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    matches_df = scan_licences(documents(spark, enumerate(texts)))
    expected = [(n, template.licence, 1.0) for n, template in enumerate(TEMPLATES)]
    assert_rows_equal(matches_df.select("doc_id", "licence", "dice"), expected)
    assert "NestedLoop" not in get_executed_plan(matches_df)


def test_detects_rewrapped_commented_and_edited_licences_with_offsets(spark):
    edited = MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "OWNERS").replace(
        "sublicense", "sublet"
    )
    commented = textwrap.indent(textwrap.fill(edited, 60), " * ")
    combined_notices = f"All rights reserved.\n{APACHE_HEADER}"
    rows = [
        (1, f"/*\n{commented}\n */\nx;"),
        (2, combined_notices),
        (3, "So. Released under MIT licence! Go"),
    ]
    rows += [
        (4, "The MIT campus is by the river. Some rights are reserved."),
        (5, MIT[:300]),
    ]
    matches = {row[:2]: row for row in scan_licences(documents(spark, rows)).collect()}
    assert set(matches) == {
        (1, "MIT"),
        (2, "All-Rights-Reserved"),
        (2, "Apache-2.0"),
        (3, "MIT"),
    }
    assert matches[1, "MIT"].dice == pytest.approx(dice(edited, MIT))
    assert matches[2, "Apache-2.0"][3:] == (21, len(combined_notices)) and matches[
        3, "MIT"
    ][3:] == (4, 31)


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_size_filter_has_no_false_negatives(spark, min_dice):
    rng = Random(4)
    template_texts = [
        " ".join(rng.choices("bcdefghijk", k=size)) for size in range(3, 60, 2)
    ]
    templates = [
        LicenceTemplate(f"L{n:02}", text) for n, text in enumerate(template_texts)
    ]
    suffixes = ["", " z", " z y x"]
    texts = [
        text[: rng.randint(3, len(text))] + suffix
        for text in template_texts
        for suffix in suffixes
    ]
    similar_doc_ids = {
        n
        for n, text in enumerate(texts)
        if max(dice(text, t) for t in template_texts) >= min_dice
    }
    matches = scan_licences(
        documents(spark, enumerate(texts)), templates, min_dice
    ).collect()
    assert similar_doc_ids <= {row.doc_id for row in matches} and 0 < len(
        similar_doc_ids
    ) < len(texts)
    expected = [
        brute_force_licence_matches(text, templates, min_dice) for text in texts
    ]
    assert sorted(matches) == sorted(
        (n, *row) for n, rows in enumerate(expected) for row in rows
    )


def test_detects_inline_notices_only_when_unambiguous(spark):
    # The company name and sentences are synthetic test data.
    texts = [
        "Copyright 2020 İzmir Acme Corp, all rights reserved.",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "We hear that this file is available under the downloads tab of the old site.",
    ]
    matches = scan_licences(documents(spark, enumerate(texts))).collect()
    excerpts = [
        (n, licence, score, texts[n][start:end])
        for n, licence, score, start, end in matches
    ]
    assert sorted(excerpts) == [
        (0, "All-Rights-Reserved", 1.0, "all rights reserved"),
        (1, "MIT", 1.0, "This project is licensed under the MIT License"),
    ]


def test_detects_licence_despite_unrelated_and_repeated_lines(spark):
    # The inserted lines are synthetic test data.
    noise_lines = ["<p>", "Advertisement", "Advertisement\n" * 500]
    texts = [MIT.replace("\n\n", f"\n{noise}\n") for noise in noise_lines]
    expected = [
        (n, "MIT", dice(text, MIT), 0, len(text)) for n, text in enumerate(texts)
    ]
    assert_rows_equal(scan_licences(documents(spark, enumerate(texts))), expected)


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_candidates_include_every_line_span_meeting_threshold(min_dice):
    rng, noisy_match_count = Random(7), 0
    template_texts = [
        " ".join(rng.choices("bcdefgh", k=size)) for size in (4, 9, 20, 40)
    ]
    template_bigrams = [
        (template_text, bigrams(template_text)) for template_text in template_texts
    ]
    extractor = PassageExtractor(template_bigrams, min_dice / (2 - min_dice) - 1e-9)
    separators = [" "] * 20 + ["\n"] * 6 + ["\nz\n", "\ny y y y y y y y\n"]
    for template_text in template_texts * 25:
        text = "".join(
            word + rng.choice(separators) for word in f"x {template_text} x".split()
        )
        candidates = {(row[0], frozenset(row[2])) for row in extractor.passages(text)}
        for first, last in combinations_with_replacement(re.finditer(".+", text), 2):
            passage = text[first.start() : last.end()]
            if max(dice(passage, other) for other in template_texts) >= min_dice:
                assert (
                    first.start(),
                    frozenset(map(" ".join, bigrams(passage))),
                ) in candidates
                noisy_match_count += "z" in passage
    assert noisy_match_count


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    padding = generate_text(1, 70_000)
    rows = [(1, notice), (1, notice), (None, notice), (2, f"{padding}\n{notice}")]
    rows += [(3, f"{notice}\n" * 5_000), *make_edge_case_documents()]
    matches_df = scan_licences(documents(spark, rows)).select("doc_id", "start_char")
    assert_rows_equal(matches_df, [(1, 0), (None, 0), (2, len(padding) + 1), (3, 0)])
    assert scan_licences(documents(spark, [])).isEmpty()


def test_query_detects_notices_in_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        (n, NOTICES[line]) for n in texts for line in NOTICES if line in texts[n]
    }
    matches = queries.licence_findings(spark, sample_dir).collect()
    assert expected and expected <= {row[:2] for row in matches}
    for doc_id, licence, score, start, end in matches:
        template_texts = [text for name, text in TEMPLATES if name == licence]
        assert score in [
            dice(texts[doc_id][start:end], text) for text in template_texts
        ]
