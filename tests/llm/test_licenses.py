import re

from lossrun.llm import licenses, queries
from lossrun.llm.license_rules import ALL_RIGHTS_RESERVED
from tests.llm.support import (
    documents,
    executed_plan,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

# Standard license notices with fictitious copyright holders.
BSD_GRANT = """Copyright (c) 2020 Example Ltd. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
"""
GPL = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 2 of the License, or
 * (at your option) any later version. */"""
CASES = [
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"]),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [ALL_RIGHTS_RESERVED]),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "This software must not be used for evil. "
        + BSD_BINARY_CLAUSE,
        [ALL_RIGHTS_RESERVED],
    ),
    (MIT, ["MIT"]),
    (MIT.replace("\n", "\r\n") + GPL + "\n\n" + MIT, ["GPL-2.0-or-later", "MIT"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("Distributed under the GNU Lesser General Public Licence v2.1", ["LGPL-2.1-only"]),
    (
        "a | b | not\nLicensed under the Apache License, Version 2.0.\nmore",
        ["Apache-2.0"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "available under a Creative Commons Attribution-ShareAlike 3.0 license",
        ["CC-BY-SA-3.0"],
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["MIT OR Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0-only"]),
    ("See https://creativecommons.org/licenses/by-nd/4.0/", ["CC-BY-ND-4.0"]),
    ("Apache 2.4 is a web server. The MIT license is short.", []),
    ("ALL RIGHTS\nRESERVED", [ALL_RIGHTS_RESERVED]),
    ("This is not licensed under the MIT License.", []),
    ("You may combine it with software that is released under the GPL.", []),
    ("She studied at MIT and lost her driving licence.", []),
    (f"{generate_text(0, 200_000)}. Released under the MIT License.", ["MIT"]),
    ("", []),
    (None, []),
]


def test_detects_licenses_by_sentence_sequence(spark):
    df = with_clashing_columns(documents(spark, [text for text, _ in CASES]))
    results = licenses.scan_licenses(df).orderBy("doc_id").collect()
    assert [row.licenses for row in results] == [names for _, names in CASES]
    expected_sentence_ids = [
        "Copyright",
        "RightsReserved",
        "BsdGrant",
        "BsdSource",
        "Unknown",
        "BsdBinary",
    ]
    assert (results[3].sentence_ids, results[3].unknown_sentences) == (
        expected_sentence_ids,
        1,
    )
    assert tuple(results[-1])[1:] == ([], [], 0)


def test_scans_rows_with_duplicate_or_null_ids(spark):
    result_df = licenses.scan_licenses(documents(spark, [MIT] * 3, [1, 1, None]))
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == [
        (1, ["MIT"]),
        (1, ["MIT"]),
        (None, ["MIT"]),
    ]
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_scans_corpus_without_shuffle(spark, medium_tables):
    result_df = queries.license_scan(spark, medium_tables)
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", executed_plan(result_df)
    )
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
        ALL_RIGHTS_RESERVED: "All rights reserved",
    }
    texts = collect_sorted_tuples(
        queries.read_corpus(spark, medium_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (i, [name for name, phrase in notices.items() if phrase in text])
        for i, text in texts
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == expected
