"""License notices as authors write them, and a comparison with all blocks."""

from __future__ import annotations

import textwrap

import pytest

from chainlens.llm.licenses import scan_licenses

FREE = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
COMMONS = "This work is licensed under a Creative Commons Attribution{} 4.0 International License. To view a copy of this license, visit the site."
NOTICES = {
    FREE.format("program", "General Public License", 3): "gpl",
    FREE.format("program", "General Public License", 2): "gpl",
    FREE.format("library", "Lesser General Public License", "2.1"): "lgpl",
    FREE.format("program", "Lesser General Public License", 3): "lgpl",
    FREE.format("program", "Affero General Public License", 3): "agpl",
    COMMONS.format(""): "cc-by",
    COMMONS.format("-ShareAlike"): "cc-by-sa",
    COMMONS.format("-NonCommercial"): "cc-by-nc",
    COMMONS.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
}


def labels(row):
    return set(row.notices) | {p.label for p in row.places}


@pytest.mark.parametrize("width", [0, 40])
def test_each_notice_gets_only_its_own_label(make_docs, width):
    texts = [f"intro words {i} " * 90 + (textwrap.fill(n, width) if width else n) + " and more text" * 60 for i, n in enumerate(NOTICES)]
    found = {r.doc_id: labels(r) for r in scan_licenses(make_docs(texts)).collect()}
    assert found == {i: {label} for i, label in enumerate(NOTICES.values())}


def test_two_notices_in_one_block_both_count(make_docs):
    gpl, agpl, *_ = (n for n, label in NOTICES.items() if label in ("gpl", "agpl") and "version 3" in n)
    (row,) = scan_licenses(make_docs([f"{gpl}\n{agpl}"])).collect()
    assert labels(row) == {"gpl", "agpl"} and row.containment == 1
    (row,) = scan_licenses(make_docs(["alpha beta gamma delta"]), templates={"x": "alpha beta gamma delta zeta eta", "y": "beta gamma delta"}).collect()
    assert row.notices == ["y"]
