"""Licence notices among invented paragraphs."""

from __future__ import annotations

from metrolens.llm.licenses import NOTICES, examples, license_notices, train, words_of

PLAIN = [f"the {a} of {b} was under a {a} and is {b}" for a in ("house", "tree", "road") for b in ("stone", "work", "light")] * 9


def test_held_out_examples():
    model = train(PLAIN)
    rows = examples([words_of(p) for p in PLAIN], NOTICES, seed=99)
    right = 0
    for words, family in rows:
        chances = model.chances(words)
        right += family == (len(NOTICES) if chances is None else chances.argmax())
    assert right >= 0.95 * len(rows)


def test_documents_with_odd_rows(spark):
    texts = [None, "", "Some text.\nReleased under the MIT License.\nMore.", "licensed under cc by-nc 4.0", "All rights reserved.",
             "He licensed the work under a name.", "x " * 300_000 + "Licensed under the Apache License, Version 2.0.", "All rights."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + PLAIN)], "doc_id long, text string, license string")
    got = sorted((r.doc_id, r.line, r.license) for r in license_notices(docs).collect())
    assert got == [(2, 1, "MIT"), (3, 0, "CC-BY-NC-4.0"), (4, 0, "all rights reserved"), (6, 0, "Apache-2.0")]
    assert license_notices(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""


def test_notices_wrapped_over_lines(spark):
    texts = [f"A title\n\n{MIT}\n\nMore.", f"{PLAIN[0]}\n{BSD}\n{PLAIN[1]}", GPL, f"{MIT}\n{PLAIN[2]}\n{MIT}\n{GPL}",
             "Permission is hereby granted, free of charge,\n\nto any person obtaining a copy of this software"]
    docs = spark.createDataFrame(list(enumerate(texts + PLAIN)), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.license.split("-")[0]) for r in license_notices(docs).collect())
    assert got == [(0, 2, "MIT"), (1, 1, "BSD"), (2, 0, "GPL"), (3, 0, "MIT"), (3, 7, "MIT"), (3, 13, "GPL")]


def test_families_and_versions(spark):
    gnu = lambda name, version: GPL.replace("General", name).replace("version 3", f"version {version}")
    conditions = """
1. Redistributions of source code must retain the above copyright notice.

2. Redistributions in binary form must reproduce the above copyright notice."""
    third = "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or\npromote products."
    texts = {
        gnu("General", 3): "GPL-3.0", gnu("General", 2): "GPL-2.0", " ".join(gnu("General", 2).split()): "GPL-2.0",
        gnu("Lesser General", 2.1): "LGPL-2.1", gnu("Affero General", 3): "AGPL-3.0",
        "Licensed under the GNU General Public License.": "GPL", "Licensed under the GPLv2.": "GPL-2.0",
        "These 3 are version 2. Licensed under the GNU General Public License. See version 3.": "GPL",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        f"{BSD}\n{conditions}": "BSD-2-Clause", f"{BSD}\n{conditions}{third}": "BSD-3-Clause",
        "Licensed under the BSD 2-Clause License.": "BSD-2-Clause", "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    docs = spark.createDataFrame(list(enumerate([*texts, *PLAIN])), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_notices(docs).collect())
    assert got == list(enumerate(texts.values()))
