"""Licence notices are found whole, edited and inside long texts, and nowhere else."""

from __future__ import annotations

from factflow.llm import license_scan
from tests.llm.corpus import SCHEMA, odd_texts, table, words


def test_notices(spark):
    notices = license_scan.NOTICES
    templates = spark.createDataFrame(list(notices.items()), "license string, text string")
    rows, want = odd_texts(), set()
    for i, (name, text) in enumerate(notices.items()):
        for shift in range(3):
            doc_id = 100 + 10 * i + shift
            rows.append((doc_id, " ".join([*words(doc_id, 40 + shift), text.upper(), *words(doc_id, 300)])))
            want.add((doc_id, name))
    long = notices["BSD"].split()
    rows += [(900, " ".join(long[:-2] + ["changed"])), (901, " ".join(long[:8])), (902, "the mit license is released under")]
    found = license_scan.scan(table(spark, rows), templates).collect()
    assert want | {(900, "BSD")} == {(r.doc_id, r.license) for r in found}
    assert all(r.containment == 1 for r in found if r.doc_id != 900)


def test_no_notice_is_missed(spark):
    """Each notice stands once among other words, in many documents."""
    rows = [(i, " ".join([*words(i, 9 + i % 4), "Released under the MIT License.", *words(-i, 9)])) for i in range(1, 2001)]
    templates = spark.createDataFrame([("MIT", "Released under the MIT License.")], "license string, text string")
    found = license_scan.scan(table(spark, rows), templates).collect()
    assert {(r.doc_id, r.first_word) for r in found} == {(i, 9 + i % 4) for i in range(1, 2001)}


def test_short_templates(spark):
    templates = spark.createDataFrame([("reserved", "All rights reserved."), ("CC0", "CC0"), ("none", " . ")], "license string, text string")
    rows = [(1, "(c) A. Body. ALL RIGHTS\nRESERVED"), (2, "all rights are reserved"), (3, "cc0"), (4, "All rights reserved, not CC0")]
    found = license_scan.scan(table(spark, rows), templates).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(1, "reserved", 1), (3, "CC0", 1), (4, "reserved", 1), (4, "CC0", 1)}


def test_common_licenses(spark):
    known = license_scan.known_templates()
    templates = spark.createDataFrame(list(known.items()), "license string, text string")
    declared = {
        "GPL-2.0": ("Licensed under the GNU General Public License, version 2.", "GPL-2 (name)"),
        "GPL-3.0": ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        "LGPL": ("Under the GNU Lesser General Public License v2.1 or later", "LGPL-2.1 (name) (v)"),
        "AGPL": ("See the GNU Affero General Public License, version 3", "AGPL-3 (name)"),
        "ISC": ("Published under the ISC license", "ISC (name)"),
        "CC BY-SA": ("This text is available under CC BY-SA 3.0", "CC-BY-SA-3.0 (short)"),
        "CC0": ("Dedicated by CC0", "CC0 (name)"),
        "EPL": ("Terms of the Eclipse Public License, Version 2.0, apply", "EPL-2.0 (name)"),
        "none": ("All rights reserved.", "All rights reserved"),
    }
    rows = list(enumerate(text for text, _ in declared.values()))
    found = license_scan.scan(table(spark, rows + [(100, "x " + known["GPL-2.0 (text)"])]), templates).collect()
    assert {(r.doc_id, r.license) for r in found if r.doc_id < 100} == {(i, name) for i, (_, name) in enumerate(declared.values())}
    assert (100, "GPL-2.0 (text)", 1) in {(r.doc_id, r.license, r.containment) for r in found}


def test_empty_tables(spark):
    templates = spark.createDataFrame([], "license string, text string")
    assert license_scan.scan(table(spark, odd_texts()), templates).count() == 0
    some = spark.createDataFrame([("x", "a b c d e f")], "license string, text string")
    assert license_scan.scan(spark.createDataFrame([], SCHEMA), some).count() == 0
