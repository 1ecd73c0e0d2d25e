"""Finds licence notices in documents, also edited and partial ones.

Texts are cut into shingles of SHINGLE consecutive words. Every shingle of a
document is looked up among those of the templates, so the containment is
exact: the share of the template's different shingles that the document holds.
It must reach CONTAINMENT. A template with fewer words is a single shingle of
as many words as it has.

Everything runs as DataFrame operations; the templates are a short list that
the caller gives, and are broadcast up to TEMPLATE_SHINGLES shingles only.

Defined cases: templates without words match nothing; null texts have no
words; rows that share a doc_id count as one document, also those without one;
empty tables give an empty result.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.llm.tables import saved

SHINGLE = 5
CONTAINMENT = 0.8
TEMPLATE_SHINGLES = 100_000

# Notices by which common licences are declared, as their publishers word them.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction",
    "MIT (named)": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (header)": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "GPL-3.0": "GNU General Public License, version 3",
    "GPL (header)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All rights reserved": "All rights reserved.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
    "for any damages arising from the use of this software",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
}

# Names by which texts declare a licence, with their versions. They are short
# enough that a name with another version stays below CONTAINMENT.
NAMES = {
    "GPL": ("GNU General Public License", ["1", "2"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "LGPL (library)": ("GNU Library General Public License", ["2"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "MPL": ("Mozilla Public License", ["1.0", "1.1", "2.0"]),
    "CDDL": ("Common Development and Distribution License", ["1.0", "1.1"]),
    "EUPL": ("European Union Public Licence", ["1.1", "1.2"]),
    "AFL": ("Academic Free License", ["2.1", "3.0"]),
    "OSL": ("Open Software License", ["2.1", "3.0"]),
    "Artistic": ("Artistic License", ["1.0", "2.0"]),
}
VERSION_WORDS = {"": "version ", " (v)": "v"}
UNVERSIONED = {"ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "CC0": "CC0", "WTFPL": "WTFPL"}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
TEXTS = Path(__file__).parent / "license_texts"


def known_templates() -> dict[str, str]:
    """Notices, names with versions, and whole licence texts, by the name that the result gives them."""
    found = {f"{name} (name)": text for name, text in UNVERSIONED.items()}
    for kind, (name, versions) in NAMES.items():
        found |= {f"{kind}-{v} (name){way}": f"{name} {word}{v}" for v in versions for way, word in VERSION_WORDS.items()}
    for short, name in CREATIVE_COMMONS.items():
        for v in CREATIVE_COMMONS_VERSIONS:
            found |= {f"CC-{short}-{v} (name)": f"Creative Commons {name} {v}", f"CC-{short}-{v} (short)": f"CC {short} {v}"}
    return NOTICES | found | {f"{file.stem} (text)": file.read_text("utf-8") for file in sorted(TEXTS.glob("*.txt"))}


def word_hashes() -> Column:
    """Hashes of the lower-case words of the column ``text``."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, at, size, shingle) for every ``size`` consecutive words of the column ``w``; ``at`` counts words from 0."""
    starts = F.when(F.size("w") >= min(sizes), F.sequence(F.lit(0), F.size("w") - min(sizes)))
    places = texts.select("id", "w", F.explode(starts).alias("at"))
    each = [
        F.struct(
            F.lit(size).alias("size"),
            F.when(F.size("w") - F.col("at") >= size, F.xxhash64(*(F.get("w", F.col("at") + k) for k in range(size)))).alias("shingle"),
        )
        for size in sizes
    ]
    return places.select("id", "at", F.explode(F.array(*each)).alias("s")).select("id", "at", "s.*").filter("shingle is not null")


def scan(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and template found in it: doc_id, license, containment, first_word.

    ``templates`` has the columns license and text; ``first_word`` is the place
    of the first shingle that the document shares with the template.
    """
    named = templates.select("license", word_hashes().alias("w"))
    named = named.select(F.struct("license", F.least(F.size("w"), F.lit(SHINGLE)).alias("size")).alias("id"), "w")
    wanted = shingles(named, [*range(1, SHINGLE + 1)]).filter("size = id.size").select("id.license", "size", "shingle").distinct()
    wanted = saved(wanted, "license-shingles")
    small = F.broadcast if wanted.limit(TEMPLATE_SHINGLES + 1).count() <= TEMPLATE_SHINGLES else lambda df: df
    totals = wanted.groupBy("license").agg(F.count(F.lit(1)).alias("total"))

    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect()) or [SHINGLE]
    texts = docs.select(F.col("doc_id").alias("id"), word_hashes().alias("w"))
    held = shingles(texts, sizes).join(small(wanted), ["size", "shingle"])
    shared = held.groupBy("id", "license", "size", "shingle").agg(F.min("at").alias("at"))
    found = shared.groupBy("id", "license").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first_word"))
    share = found.join(small(totals), "license").withColumn("containment", F.col("n") / F.col("total"))
    return share.filter(F.col("containment") >= containment).select(F.col("id").alias("doc_id"), "license", "containment", "first_word")


def document_licenses(spark, folder: str) -> DataFrame:
    """The licence notices found in each document."""
    templates = spark.createDataFrame(list(known_templates().items()), "license string, text string")
    return scan(spark.read.parquet(f"{folder}/documents.parquet"), templates)
