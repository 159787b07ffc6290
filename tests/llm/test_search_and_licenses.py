import random

from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS, documents, sentence
from threadsieve.llm.contamination import benchmark_passages
from threadsieve.llm.licenses import known_licenses, scan_licenses


def test_passages_equal_a_search_of_every_pair(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (1, 4, 5, 6, 9, 17, 33, 60, 150)] + [None, "", "!!"]
    texts = ODD_TEXTS + [sentence(rng, 3000)]
    for item in items[2:9]:
        words = item.split()
        part = " ".join(words[:max(5, len(words) * 2 // 3)])
        texts += [f"{sentence(rng, 500)} {item.upper().replace(' ', ', ')} {sentence(rng, 700)}", f"{sentence(rng, 90)} {part} {sentence(rng, 9)}"]
    texts.append(items[1] + "!")

    def shingles(text):
        words = "".join(c.lower() if c.isascii() and c.isalnum() or not c.isascii() else " " for c in text or "").split(" ")
        words = [w for w in words if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
                if shingles(item) and 100 * len(shingles(item) & shingles(t)) >= 80 * len(shingles(item))}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = benchmark_passages(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected
    assert benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_licences_whatever_their_layout(spark):
    text = known_licenses(spark).where("license = 'BSD-2-Clause'").first()["text"]
    relaid = "Copyright (c) 2020 Someone\nAll rights reserved.\n" + text.replace("\n\n", "\n * ").upper()
    texts = [relaid, "x\n ** This work is LICENCED under the GNU General Public License version 3 **\ny", "Released under the MIT licence",
             text + " And more.", *ODD_TEXTS]
    got = sorted(tuple(r) for r in scan_licenses(documents(spark, texts)).collect())
    assert got == [(0, "BSD-2-Clause", "text", 0), (1, "GPL-3.0-only", "line", 2), (2, "MIT", "text", 0)]


def test_long_licences_headers_and_identifiers(spark):
    known = {r["license"]: r["text"] for r in known_licenses(spark).orderBy(F.length("text")).collect()}
    long = ["Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    header = """# Copyright 2020 X
# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU General Public License as published by the Free Software Foundation, either
# version 3 of the License, or (at your option) any later version.
#
import x"""
    texts = [*(known[name] for name in long), header, 'x\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may',
             "// SPDX-License-Identifier: (EPL-2.0 OR GPL-2.0+) */\nx", "Copyright (c) 2020 X. Licensed under the MIT License.",
             "Copyright (c) 2020 J. Smith, Inc. All rights reserved.\n\n" + known["MIT"]]
    got = sorted(tuple(r) for r in scan_licenses(documents(spark, texts)).collect())
    assert [g for g in got if g[2] == "text" and g[0] < 6] == [(i, name, "text", 0) for i, name in enumerate(long)]
    assert [g for g in got if g[0] >= 6] == [
        (6, "GPL-3.0-or-later", "paragraph", 2), (7, "Apache-2.0", "line", 2), (8, "EPL-2.0", "line", 1), (8, "GPL-2.0-or-later", "line", 1),
        (9, "MIT", "text", 0), (10, "MIT", "text", 0)]
