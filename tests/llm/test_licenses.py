import math
import re
from collections import Counter

import pytest

from hemarisk.llm import jobs, licenses
from hemarisk.llm.license_texts import TEMPLATES
from hemarisk.llm.licenses import LicenseScanner, choose_lsh_bands, standard_templates
from tests.llm.support import (
    create_edge_case_documents,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    get_physical_plan,
    prose,
    read_table_rows,
)

PERMISSION_NOTICE = next(
    text for _, text in TEMPLATES if text.startswith("Permission is hereby")
)


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner(standard_templates(spark))


def shingle_set(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


TEMPLATE_SHINGLES = [
    (
        name,
        shingles,
        {
            shingle
            for shingle in shingles
            if re.search(licenses.VERSION_PATTERN, " ".join(shingle))
        },
    )
    for name, shingles in ((name, shingle_set(text)) for name, text in TEMPLATES)
]


def reference_license_matches(text):
    """Return (license, containment) for each template meeting the threshold over the full text."""
    text_shingles = shingle_set(text)
    return sorted(
        (name, len(shingles & text_shingles) / len(shingles))
        for name, shingles, version_shingles in TEMPLATE_SHINGLES
        if all(
            len(required & text_shingles) >= 0.8 * len(required)
            for required in (shingles, version_shingles)
        )
    )


def found(row):
    return sorted((match.license, match.containment) for match in row.matches)


@pytest.mark.parametrize("size", range(1, licenses.CHUNK_SIZE + 1))
def test_lsh_bands_meet_target_recall_at_minimum_similarity(size):
    rows_per_band, n_bands = choose_lsh_bands(size, 0.8, 0.9999)
    n_shared = math.ceil(0.8 * size)
    jaccard = n_shared / (licenses.WINDOW_SIZE + size - n_shared)
    assert (
        1 - (1 - jaccard**rows_per_band) ** n_bands >= 0.9999
        and rows_per_band * n_bands <= licenses.N_HASHES
    )


def test_every_template_matches_at_every_offset_and_outranks_similar_licenses(
    spark, scanner
):
    cases = [
        (name, text, offset) for name, text in TEMPLATES for offset in range(0, 12)
    ]
    texts = [
        f"{prose(n, i)} {text} {prose(2 * n, -i)}"
        for i, (_, text, n) in enumerate(cases)
    ]
    rows = collect_by_doc_id(
        scanner.scan(create_documents_df(spark, texts).repartition(4))
    )
    for i, (name, _, offset) in enumerate(cases):
        assert rows[i].licenses == [name]
        assert found(rows[i]) == reference_license_matches(texts[i])
        assert offset in {match.first_word for match in rows[i].matches}


def test_notice_requires_matching_version_and_ties_use_first_occurrence(spark, scanner):
    notice = "the GNU General Public License as published by the Free Software Foundation; either"
    texts = [f"{notice} version {n} of the License" for n in (1, 2, 3, 7)]
    texts += [
        f"# SPDX-License-Identifier: {name}"
        for name in ("GPL-3.0-or-later", "BSD-3-Clause")
    ]
    texts.append(
        f"{prose(5, 0)} {PERMISSION_NOTICE} {prose(500, 1)} {PERMISSION_NOTICE}"
    )
    rows = collect_by_doc_id(scanner.scan(create_documents_df(spark, texts)))
    expected = [
        ["GPL-1.0"],
        ["GPL-2.0"],
        ["GPL-3.0"],
        [],
        ["GPL-3.0"],
        ["BSD-3-Clause"],
        ["MIT"],
    ]
    assert [rows[i].licenses for i in range(7)] == expected
    assert rows[6].matches[0][3:] == (5, 4 + len(re.findall(r"\w+", PERMISSION_NOTICE)))


def test_long_custom_templates_outrank_other_versions_and_mentioned_licenses(
    spark, tmp_path
):
    # Two synthetic licenses that differ in 1% of their words and both mention a real license.
    base_text = f"{prose(2500, 1)} or else under the MIT License {prose(2500, 2)}"
    texts = {
        "Own-1.0": base_text,
        "Own-2.0": replace_words(base_text, range(50, 5000, 100)),
    }
    (tmp_path / "licenses").mkdir()
    for name, text in texts.items():
        (tmp_path / "licenses" / f"{name}.txt").write_text(text)
    noisy_copies = [
        f"{prose(30, 3)} {replace_words(text, [7, 4000], 'typo')}"
        for text in texts.values()
    ]
    create_documents_df(spark, [*noisy_copies, base_text[:9000]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_by_doc_id(
        jobs.license_scan(spark, str(tmp_path), str(tmp_path / "licenses"))
    )
    assert [rows[i].licenses for i in range(3)] == [["Own-1.0"], ["Own-2.0"], []]
    assert {match.license for match in rows[0].matches} == {"MIT", *texts}


def test_scan_returns_one_result_per_edge_case_row(spark, scanner):
    docs = create_edge_case_documents(spark).replace(
        prose(60, 1), "All rights reserved", "text"
    )
    docs = docs.replace(prose(60, 3), "under the MIT license", "text")
    rows = scanner.scan(docs).collect()
    assert len(rows) == docs.count()
    license_counts = Counter((row.doc_id, *row.licenses) for row in rows if row.matches)
    assert license_counts == {(20, "All-Rights-Reserved"): 2, (None, "MIT"): 1}
    assert scanner.scan(docs.limit(0)).count() == 0


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="3 words"):
        LicenseScanner(spark.sql("SELECT 'MIT' AS license, 'MIT License' AS text"))


def test_job_is_native_and_matches_brute_force(spark, corpus_dir):
    result = jobs.license_scan(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result))
    rows = collect_by_doc_id(result)
    assert {i: found(row) for i, row in rows.items()} == {
        doc["doc_id"]: reference_license_matches(doc["text"])
        for doc in read_table_rows(corpus_dir)
    }
    assert any(row.licenses for row in rows.values())
