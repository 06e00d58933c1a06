"""Licences of documents, by digests of canonical text.

Texts are brought to one form before they are compared: lower case, no
punctuation, no copyright lines, one spelling of words that are written in
several ways.  Digests of whole texts, and of single lines for the short
notices that stand in other texts, are joined with the digests of known ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import one_row_per_id

#: Words and phrases that mean the same in a licence: the left one is read as the right one.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "cancelled": "canceled", "catalogue": "catalog", "centre": "center",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "favour": "favor", "fulfil": "fulfill",
    "judgement": "judgment", "labelled": "labeled", "licence": "license", "licences": "licenses", "licenced": "licensed",
    "non commercial": "noncommercial", "organisation": "organization", "per cent": "percent", "practise": "practice",
    "programme": "program", "recognised": "recognized", "sub license": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
    # addresses that copies of one licence give differently
    "https": "http", "51 franklin st": "51 franklin street",
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
    "675 mass ave cambridge ma 02139": "51 franklin street fifth floor boston ma 02110 1301",
}
_SPELLED = re.compile(r"\b(?:%s)\b" % "|".join(sorted(SPELLINGS, key=len, reverse=True)))
_GAPS = re.compile(r"[\W_]+")
#: What follows "copyright" or "(c)" in the running text of licences, whose lines may be broken before it.
_RUNNING = ("also means|and license|and related|are not|disclaimer|doctrines|holders?|if you|interest in|laws?|licen[cs]es?|like laws|line and|notices?|of this|"
            "on the|or copyrights|owners?|ownership|patent|permission|representations|resulting|statement|the library|the licenses|the software|those thus|"
            "treaty|under patent|you must")
_COPYRIGHT = re.compile(r"\W*(?:copyright\b|\(c\)|©)(?!\W*(?:%s)\b).*|\W*all rights reserved\W*" % _RUNNING)
#: Some licences go on after these words with advice on using them, which copies often leave out.
_END = " end of terms and conditions"


def canonical_lines(text: str | None) -> list[str]:
    """The lines of a text in canonical form; lines without words and copyright lines are left out."""
    lines = (text or "").lower().split("\n")
    plain = (_GAPS.sub(" ", line).strip() for line in lines if not (("copyright" in line or "(c)" in line or "©" in line or "all rights" in line)
                                                                    and _COPYRIGHT.fullmatch(line)))
    return [line for line in plain if line]


def _digest(canonical: str) -> str:
    spelled = _SPELLED.sub(lambda m: SPELLINGS[m[0]], canonical)
    return hashlib.sha256(spelled.encode()).hexdigest()


def _forms(text: str, titles: list[str]) -> set[str]:
    """The canonical forms in which a licence's text is in use: under each title or none, and with or without what follows its terms."""
    whole = " ".join(canonical_lines(text))
    heads = ["", *(article + " ".join(canonical_lines(t)).removeprefix("the ") + " " for t in titles for article in ("", "the "))]
    body = whole.removeprefix(max((h for h in heads if whole.startswith(h)), key=len))
    terms, end, _ = body.partition(_END)
    return {head + form for head in heads for form in (body, terms, terms + end)}


def known_licenses() -> list[tuple[str, str, bool]]:
    """(digest, licence, is_notice) from the texts in ``license_texts``.

    Lines of titles.txt and notices.txt are a licence's name and a title that
    its text may stand under, or a notice of it.
    """
    folder = files(__package__) / "license_texts"
    titles, notices = ([line.split("\t") for line in (folder / name).read_text("utf-8").splitlines()] for name in ("titles.txt", "notices.txt"))
    texts = {f.name[:-4]: f.read_text("utf-8") for f in folder.iterdir() if f.name not in ("titles.txt", "notices.txt")}
    known = [(_digest(form), name, False) for name, text in texts.items() for form in _forms(text, [t for n, t in titles if n == name])]
    return sorted({*known, *((_digest(" ".join(canonical_lines(text))), name, True) for name, text in notices)})


def license_scan_frame(docs: DataFrame, known: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """One row per document: digest of its canonical text, the licence it is the text of, and licences its lines give notice of.

    ``license`` is null and ``notices`` empty where nothing is known.  Null
    texts are empty texts.  Rows without a doc_id are left out; rows sharing
    one are one document (its greatest text).  No rows give no rows, and other
    columns are ignored.  ``known`` is a short fixed list and is broadcast.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    known = known_licenses() if known is None else known

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lines = [canonical_lines(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "text_digest": [_digest(" ".join(x)) for x in lines],
                                "line_digests": [[_digest(y) for y in dict.fromkeys(x)] for x in lines]})

    scanned = docs.mapInPandas(digests, "doc_id bigint, text_digest string, line_digests array<string>")
    table = docs.sparkSession.createDataFrame(known, "digest string, name string, is_notice boolean")
    texts = F.broadcast(table.where("not is_notice").groupBy(F.col("digest").alias("text_digest")).agg(F.min("name").alias("license")))
    names = F.create_map(*[F.lit(x) for digest, name, is_notice in known if is_notice for x in (digest, name)])
    named = F.array_sort(F.array_distinct(F.array_compact(F.transform("line_digests", lambda d: F.try_element_at(names, d)))))
    return scanned.join(texts, "text_digest", "left").select("doc_id", "text_digest", "license", named.alias("notices"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are licence texts or carry licence notices."""
    return license_scan_frame(read_table(spark, sf_dir, "documents"))
