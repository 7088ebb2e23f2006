"""Delimited export round trip, numbered text lines, labelled lines and whole-file reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from tablecraft.sources.files import read_text_files


def test_read_text_files_with_empty_and_hidden(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "en"))
    os.makedirs(os.path.join(root, "fr"))
    with open(os.path.join(root, "en", "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("hé\r\nllo\n")
    open(os.path.join(root, "fr", "b.txt"), "w").close()
    with open(os.path.join(root, "fr", ".hidden.txt"), "w") as fh:
        fh.write("x")
    got = sorted((r.doc_name, r.label, r.text) for r in read_text_files(spark, root).collect())
    assert got == [("a", "en", "hé\r\nllo\n"), ("b", "fr", "")]


def test_file_inventory_flags_missing_and_unexpected(spark):
    from tablecraft.sources.files import file_inventory

    root = tempfile.mkdtemp(prefix="inventory-")
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(root, name), "w") as fh:
            fh.write(name)
    expected = spark.createDataFrame([("a.txt",), ("c.txt",)], "name string")
    got = {r.name: (r.expected, r.missing, r.length) for r in file_inventory(spark, root, expected).collect()}
    assert got == {"a.txt": (True, False, 5), "b.txt": (False, False, 5), "c.txt": (True, True, None)}
