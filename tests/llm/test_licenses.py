import textwrap

from plumecast.llm.license_texts import FULL_TEXTS, MIT, ZLIB
from plumecast.llm.licenses import known_licenses, scan_licenses
from tests.llm.support import (
    collect_by_id,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)


def test_matches_equivalent_license_texts_but_not_modified_terms(spark, prose):
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR")
    for number in "123":
        bsd = bsd.replace(f"{number}. ", "* ")
    # The copyright holders are fictional.
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Acme\r\n\r\n{MIT.upper()}",
            ["MIT"],
            True,
            "permissive",
        ),
        (
            textwrap.indent(
                "© Acme\n" + textwrap.fill(MIT.replace('"', "“"), 37), " // "
            ),
            ["MIT"],
            True,
            "permissive",
        ),
        (
            f"Copyright 2020 Acme, Inc. All rights reserved.\n{bsd}",
            ["BSD-3-Clause"],
            True,
            "permissive",
        ),
        (
            ZLIB.replace("acknowledgment", "acknowledgement"),
            ["Zlib"],
            True,
            "permissive",
        ),
        (
            MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
            ["MIT"],
            True,
            "permissive",
        ),
        (MIT.replace("free of charge", "for a fee"), [], False, "unknown"),
        (f"{MIT}The Software shall be used for Good, not Evil.", [], False, "unknown"),
        (
            f"{textwrap.indent(FULL_TEXTS['MPL-2.0'], '# ')}\nimport os",
            ["MPL-2.0"],
            False,
            "copyleft",
        ),
        (
            f"{prose.text(50)}\nThis project is released under the GPLv3.",
            ["GPL-3.0-only"],
            False,
            "copyleft",
        ),
        (
            "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT",
            ["CC-BY-NC-4.0", "MIT"],
            False,
            "restricted",
        ),
        ("This is not released under the MIT License.", [], False, "unknown"),
        (
            "News.\n(c) 1999 Acme. All Rights Reserved",
            ["LicenseRef-All-Rights-Reserved"],
            False,
            "reserved",
        ),
    ]
    result = scan_licenses(
        create_df(spark, [(i, case[0]) for i, case in enumerate(cases)]),
        known_licenses(spark),
    )
    actual = collect_by_id(result)
    assert [
        (actual[i].licenses, actual[i].is_license, actual[i].terms)
        for i in sorted(actual)
    ] == [case[1:] for case in cases]
    assert actual[1].digest == actual[4].digest != actual[5].digest
    assert not uses_python_udf(result)


def test_each_known_text_matches_only_its_own_license(spark):
    licenses = known_licenses(spark)
    license_rows = licenses.collect()
    actual = collect_by_id(
        scan_licenses(
            create_df(spark, [(i, row.text) for i, row in enumerate(license_rows)]),
            licenses,
        )
    )
    assert [actual[i].licenses for i in range(len(license_rows))] == [
        [row.license_id] for row in license_rows
    ]


def test_handles_edge_case_rows_and_custom_licenses(spark, prose):
    custom_rows = [("Own-1", "restricted", "Ask first."), ("Own-2", None, "ask FIRST")]
    custom_rows += [("Blank", "permissive", "..."), ("None", None, None)]
    licenses = create_df(
        spark, custom_rows * 2, "license_id STRING, terms STRING, text STRING"
    )
    long_text = "\n".join(
        [
            *(prose.text(9) for _ in range(30_000)),
            "-" * 100_000,
            "\n" * 100_000,
            "Ask first!",
        ]
    )
    docs = with_conflicting_columns(
        create_df(
            spark,
            [(1, None), (2, ""), (3, "?"), (None, long_text), *[(4, "Ask first")] * 2],
        )
    )
    actual = collect_by_id(scan_licenses(docs, licenses))
    assert [tuple(actual[doc_id])[1:] for doc_id in (1, 2, 3)] == [
        (None, [], False, "unknown")
    ] * 3
    assert (
        actual[None].licenses == actual[4].licenses == ["Own-1", "Own-2"]
        and actual[4].terms == "restricted"
    )
    assert scan_licenses(docs, licenses.limit(0)).filter("size(licenses) > 0").isEmpty()
    assert scan_licenses(docs.limit(0), licenses).isEmpty()
