"""Scanning documents for license notices.

Notices are short templates; documents are searched for them through
overlapping windows with the MinHash containment search of
``collospark.llm.containment``, so a notice is found anywhere in a text of any
length and in spite of small edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.llm.containment import MIN_CONTAINMENT, find_contained


def gnu_notices(license: str, name: str, version: str) -> list[tuple[str, str]]:
    """The notices of one version of a GNU license.

    They are cut so that another name or version costs more than a fifth of the
    five-word shingles: no notice is found in the text of its sisters.
    """
    opening = "under the" if name == "General" else "the"
    return [
        (license, f"{opening} GNU {name} Public License, version {version}"),
        (license, f"of the GNU {name} Public License version {version} as published by"),
        (license, f"terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or"),
    ]


#: License identifier and the wording of a notice that puts a text under it.
#: An identifier without a version stands for wording that several versions share.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *gnu_notices("GPL-2.0", "General", "2"),
    *gnu_notices("GPL-3.0", "General", "3"),
    *gnu_notices("LGPL-2.0", "Library General", "2"),
    *gnu_notices("LGPL-2.1", "Lesser General", "2.1"),
    *gnu_notices("LGPL-3.0", "Lesser General", "3"),
    *gnu_notices("AGPL-3.0", "Affero General", "3"),
    *[(license, f"{opening} GNU {name} Public License{end}")
      for license, name in (("GPL", "General"), ("LGPL", "Library General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General"))
      for opening, end in (("licensed under the", ""), ("under the terms of the", " as published by the Free Software Foundation"))],
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, doc_id: str = "doc_id",
                  text: str = "text", min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and notice that it holds.

    A license without a version is left out where the document names its version.
    Returns ``doc_id``, ``license``, ``notice``, ``n_shingles``, ``n_found`` and
    ``containment``. Documents without a notice, and null or very short texts,
    have no row; see ``find_contained`` for repeated rows and null ids.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame([(f"{name}: {wording}", wording) for name, wording in notices], "notice string, wording string")
    found = find_contained(docs, templates, doc_id, text, "notice", "wording", min_containment)
    named = found.selectExpr(f"`{doc_id}`", "substring_index(notice, ': ', 1) AS license",
                             "substr(notice, instr(notice, ': ') + 2) AS notice", "n_shingles", "n_found", "containment")
    beside = named.withColumn("beside", F.collect_set("license").over(Window.partitionBy(doc_id)))
    return beside.where("NOT exists(beside, other -> startswith(other, concat(license, '-')))").drop("beside")
