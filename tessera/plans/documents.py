"""Notebook document jobs: removing an injected script tag from HTML outputs
and detecting real content changes between two snapshots.

Documents are JSON texts in a ``doc`` column.  The tags are cut out of the text
where they stand, so numbers, spacing and key order stay as they were written;
that is a small Arrow-batched function, and everything around it (hashing,
joins, status) is Spark SQL.  Canonical forms use Spark's VARIANT type, whose
JSON rendering sorts object keys and drops insignificant white space.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The injected tag: a script loaded from this address prefix (any 2.x version),
# optionally followed by this fixed configuration script.
MATHJAX_SCRIPT_PREFIX = '<script src="https://cdnjs.cloudflare.com/ajax/libs/mathjax/2.'
MATHJAX_CONFIG_SCRIPT = ('<script type="text/javascript">if (window.MathJax && window.MathJax.Hub && '
                         'window.MathJax.Hub.Config) {window.MathJax.Hub.Config({SVG: {font: "STIX-Web"}});}'
                         '</script>')
INJECTED_TAG = re.compile(re.escape(MATHJAX_SCRIPT_PREFIX) + r'[^"]*">[^<]*</script>'
                          + r"(?:\s*" + re.escape(MATHJAX_CONFIG_SCRIPT) + ")?")


#: Where HTML outputs stand in a notebook; 0 stands for any place in a list.
HTML_PATH = ("cells", 0, "outputs", 0, "data", "text/html")
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],]', re.DOTALL)
_CHARACTER = re.compile(r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\?.", re.DOTALL)


def strings_at(doc: str, path: tuple) -> Iterator[tuple[int, int]]:
    """Spans of the string literals that stand at ``path``, or in a list there, in a well-formed JSON text."""
    here: list = []
    for token in _TOKEN.finditer(doc):
        mark = token[0]
        if mark in "{[":
            here.append(None if mark == "{" else 0)
        elif mark in "}]":
            here.pop()
        elif mark == ",":
            if here[-1] != 0:
                here[-1] = None
        elif here and here[-1] is None:
            here[-1] = json.loads(mark, strict=False)
        elif tuple(here) in (path, (*path, 0)):
            yield token.span()


def without_tags(literal: str) -> str:
    """A JSON string literal without the injected tags in its value; all other characters stay written as they were."""
    written = _CHARACTER.findall(literal[1:-1])
    value = "".join(c if len(c) == 1 else json.loads(f'"{c}"') for c in written)
    kept, at = [], 0
    for tag in INJECTED_TAG.finditer(value):
        kept += written[at:tag.start()]
        at = tag.end()
    return f'"{"".join(kept + written[at:])}"'


def strip_tags(doc: str) -> tuple[str, bool]:
    """A notebook without injected tags in its HTML outputs, and whether it had any; a text that is no JSON stays as it is."""
    try:
        json.loads(doc)
    except (ValueError, RecursionError):
        return doc, False
    parts, at = [], 0
    for start, end in strings_at(doc, HTML_PATH):
        if "script" in doc[start:end] or "\\u" in doc[start:end]:
            parts += [doc[at:start], without_tags(doc[start:end])]
            at = end
    new = "".join(parts) + doc[at:]
    return new, new != doc


_STRIP_SCHEMA = T.StructType([T.StructField("doc", T.StringType()), T.StructField("modified", T.BooleanType())])


@F.pandas_udf(_STRIP_SCHEMA)
def _strip_udf(docs: pd.Series) -> pd.DataFrame:
    out = [strip_tags(d) if d is not None else (None, None) for d in docs]
    return pd.DataFrame(out, columns=["doc", "modified"])


def strip_scripts_frame(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, modified): documents with the injected tags removed from HTML outputs."""
    s = docs.select("doc_id", _strip_udf(F.col("doc")).alias("_s"))
    return s.select("doc_id", F.col("_s.doc").alias("doc"), F.col("_s.modified").alias("modified"))


def canonical_json(doc: F.Column) -> F.Column:
    """Key-sorted, compact JSON rendering of a document; a text that cannot be read as JSON stands for itself."""
    return F.coalesce(F.to_json(F.try_parse_json(doc)), doc)


def content_signature_frame(old: DataFrame, new: DataFrame) -> DataFrame:
    """Status of every document between two snapshots, ignoring key order,
    formatting and injected scripts, with a SHA-256 signature of the new form."""
    def canon(d: DataFrame, name: str) -> DataFrame:
        s = strip_scripts_frame(d)
        return s.select("doc_id", canonical_json(F.col("doc")).alias(name))

    j = canon(old, "_old").join(canon(new, "_new"), "doc_id", "full_outer")
    status = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.col("_old") == F.col("_new"), "same").otherwise("changed"))
    return j.select("doc_id", status.alias("status"), F.sha2(F.col("_new"), 256).alias("signature"))
