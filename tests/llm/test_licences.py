"""Test licence detection. The notices are synthetic, based on the text of public licences."""

import re

from materia.llm.licences import scan_licences
from materia.llm.queries import document_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.data import assert_rows_equal, get_executed_plan

BSD = [
    "Copyright (c) 2020 Example Ltd.\n * All rights reserved.",
    "Redistribution and use in source and binary forms, with or\n * without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example nor its contributors may be used to endorse or promote\n * "
    "products derived from this software without specific prior written permission.",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    "software.\n#\n# The above copyright notice and this permission notice shall be included in\n"
    "# all copies."
)
GNU = (
    "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your "
    "option) any later version."
)

CASES = {
    "\n * ".join(BSD): ("BSD-3-Clause", "permissive"),
    "\n * ".join(BSD[:4]): ("BSD-2-Clause", "permissive"),
    "\n * ".join(reversed(BSD[1:])): ("", "unknown"),
    MIT: ("MIT", "permissive"),
    GNU.format("", "2"): ("GPL-2.0-or-later", "copyleft"),
    GNU.format("Lesser ", "2.1"): ("LGPL-2.1-or-later", "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": ("Apache-2.0,MIT", "permissive"),
    "RELEASED UNDER THE MIT LICENCE. Licensed under CC BY-NC 4.0.": (
        "CC-BY-NC-4.0,MIT",
        "restricted",
    ),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        "CC-BY-SA",
        "copyleft",
    ),
    "© 2021 Example. All rights reserved.": (
        "LicenseRef-all-rights-reserved",
        "reserved",
    ),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "She lost her driving licence near MIT.": ("", "unknown"),
    "Er kam mit dem Apache.": ("", "none"),
    "Words. " * 200_000
    + "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ("", "none")),
}


def test_detects_licences_by_sentence_sequence(spark):
    rows = [*enumerate(CASES), (None, MIT), (3, MIT)]
    result_df = scan_licences(table(spark, rows))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "array_join(licenses, ',')", "category"),
        [(doc_id, *CASES[text]) for doc_id, text in rows],
    )


def test_returns_sentence_ids_and_unknown_count(spark):
    text = "Copyright 2020 Example. Hello. Licensed under the Apache License 2. Ask for a licence."
    (result,) = scan_licences(table(spark, [(1, text)])).collect()
    assert (result.sentence_ids, result.n_unknown) == (
        ["Copyright", "Apache@2.0", "Unknown"],
        1,
    )


def test_scans_corpus_without_shuffle_or_python_udfs(spark, sample):
    licences_df = document_licences(spark, sample.path)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(licences_df))
    texts = {doc["doc_id"]: doc["text"] or "" for doc in sample.rows("documents")}
    phrases = {
        "MIT": "Released under the MIT",
        "Apache-2.0": "under the Apache",
        "GPL-3.0": "GNU Gen",
    }
    for doc in licences_df.collect():
        words = " ".join(re.findall(r"\w+", texts[doc.doc_id]))
        assert all(
            (name in doc.licenses) == (phrase in words)
            for name, phrase in phrases.items()
        )


def test_empty_table(spark):
    assert scan_licences(table(spark, [])).collect() == []
