import random
from fractions import Fraction

import pytest

from cloakroom.llm.licenses import scan_licenses
from tests.llm.helpers import get_final_plan


@pytest.mark.parametrize("containment", [0.5, 0.7, 0.9, 1.0])
def test_candidate_filters_keep_all_matching_blocks(documents, containment):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    templates = [
        rng.choices(vocabulary, weights, k=length)
        for length in (1, 2, 3, 5, 8, 10, 10, 12, 14, 14)
    ]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(0, 90)) for _ in range(200)]
    expected = {
        (
            doc_id,
            start,
            template_id,
            len(set(template) & set(words[start : start + 28])) / len(set(template)),
        )
        for doc_id, words in enumerate(texts)
        for start in range(0, max(len(words) - 14, 1), 14)
        for template_id, template in enumerate(templates)
        if len(set(template) & set(words[start : start + 28]))
        >= Fraction(str(containment)) * len(set(template))
    }
    docs = documents((doc_id, " ".join(words)) for doc_id, words in enumerate(texts))
    scan_df = scan_licenses(
        docs,
        templates={" ".join(template): "x" for template in templates},
        containment=containment,
    )
    actual = [
        (row.id, match.word, match.template, match.containment)
        for row in scan_df.collect()
        for match in row.matches
    ]
    assert len(expected) > 100 and sorted(actual) == sorted(expected)


def test_detects_license_notices_and_mentions_including_edge_cases(documents):
    wrapped_bsd_notice = (
        "/* Redistribution and use in source and\n * binary form, with or without\n * modification, are permitted\n"
        " * provided that the following conditions are met: */"
    )
    cases = [
        (None, 0, [], []),
        ("", 0, [], []),
        (
            "MIT-License, the mit\nLICENSE; apache_license",
            7,
            [0, 3, 5],
            ["apache", "mit"],
        ),
        ("🙂mit license\0mit\x7flicense\xa0 a\\b", 6, [], []),
        ("permit license, MİT license, mit licenses, license mit", 8, [], []),
        ("filler " * 300_000 + "General Public License", 300_003, [300_000], ["gpl"]),
        ("filler " * 27 + wrapped_bsd_notice, 48, [], ["bsd"]),
        ("Licensed under CC BY-NC 4.0.", 7, [], ["cc-by-nc"]),
        ("Licensed under CC BY 4.0.", 6, [], ["cc-by"]),
        (
            "Ein Satz mit Worten.\nLicensed under the Apache License, Version 2.0.",
            12,
            [7],
            ["apache"],
        ),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    scan_df = scan_licenses(documents([*rows, rows[6], (None, cases[0][0])]))
    results = scan_df.collect()
    assert len(results) == len(cases) + 2
    for row in results:
        assert (
            row.n_words,
            [mention.word for mention in row.mentions],
            row.labels,
        ) == cases[row.id or 0][1:]
    assert "Python" not in get_final_plan(scan_df)


def test_rejects_template_without_words(documents):
    with pytest.raises(ValueError):
        scan_licenses(documents([]), templates={"...": "x"})
