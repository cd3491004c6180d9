"""Test licence detection on real notice wording, with synthetic copyright holders and surrounding text."""

import re

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.licence_rules import RULES, SENTENCE_PATTERNS
from tillroll.llm.licences import detect_licences
from tillroll.llm.queries import document_licences, read_table

BSD_2 = """/* Copyright (c) 2001 Ann Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_3 = f"{BSD_2} * 3. The author's name may not be used to endorse or promote products derived from this software."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""

LICENCE_CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_3, ["BSD-3-Clause"], "permissive"),
    (BSD_2.replace("must retain", "may drop"), ["All-Rights-Reserved"], "proprietary"),
    (MIT, ["MIT"], "permissive"),
    ("\n\n".join(reversed(MIT.split("\n\n"))), [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        GPL.replace("GNU", "GNU Lesser").replace("n 2", "n 2.1"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (APACHE, ["Apache-2.0"], "permissive"),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "License: MIT\nPictures: CC BY-NC 3.0\nLicense: MIT",
        ["MIT", "CC-BY-NC-3.0"],
        "non_commercial",
    ),
    ("All rights reserved. Released under the MIT License.", ["MIT"], "permissive"),
    (
        "Released under the MIT License. Logo: all rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Made-Up Public License 7.", [], "unknown"),
    ("Turn right at MIT, and ask permission to see the Apache helicopter.", [], "none"),
    (
        f"{generate_text(1, 200_000)}\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
]


def test_detects_licences_and_categories(spark):
    result_df = detect_licences(
        create_documents_df(spark, [text for text, _, _ in LICENCE_CASES])
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", "licences", "licence_category")
    )
    assert actual == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(LICENCE_CASES)
    ]


def test_lists_known_and_unknown_licence_sentences_in_order(spark):
    text = f"{BSD_2} * 3. This license ends on Fridays."
    expected = [
        "copyright",
        "all_rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "unknown",
    ]
    assert (
        detect_licences(create_documents_df(spark, [text])).first().licence_sentences
        == expected
    )


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name
        for _, _, rule_pattern in RULES
        for name in re.findall(r"\w+", rule_pattern)
    } <= set(SENTENCE_PATTERNS)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, MIT)] * 2]
    result_df = detect_licences(
        with_extra_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA),
            ["licences", "licence_sentences", "at"],
        )
    )
    actual = collect_sorted_rows(result_df.select("licences", "licence_category", "at"))
    assert (
        actual
        == [([], "none", "at")] * len(EDGE_CASE_TEXTS)
        + [(["MIT"], "permissive", "at")] * 2
    )
    assert detect_licences(create_documents_df(spark, [])).collect() == []


def test_detects_licences_in_sample_corpus(spark, sample):
    phrase_by_licence = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    result_df = document_licences(spark, sample)
    assert_no_python_udfs(result_df)
    doc_rows = collect_sorted_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, [name for name, phrase in phrase_by_licence.items() if phrase in text])
        for doc_id, text in doc_rows
    ]
    assert collect_sorted_rows(result_df.select("doc_id", "licences")) == expected
