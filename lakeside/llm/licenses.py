"""Finding files that are nothing but a known licence.

Texts are brought to a canonical form that ignores what may differ between copies of a licence:
case, punctuation, white space, copyright notices and equivalent spellings.  A file is a licence
if the digest of its canonical form is the digest of a known one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved, side

#: Spellings that count as equal in licence texts: British and other forms, and the one kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorise": "authorize", "catalogue": "catalog", "favour": "favor",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling",
    "licence": "license", "modelling": "modeling", "organisation": "organization", "organise": "organize",
    "programme": "program", "recognise": "recognize", "sublicence": "sublicense", "utilisation": "utilization",
    "ß": "ss",  # as in upper case
}


_SIGN = r"(?:\bcopyright\b|©|\(c\))"
_GAP = r"[^\p{L}\p{N}]"
_YEAR = rf"{_SIGN}(?:[\s,:]*(?:{_SIGN}|by\b))*[\s,:]*(?:\d{{4}}\b|[\[<{{(]\s*(?:yyyy|year))"
#: A holder without a year, which only counts at the start of a paragraph or after a title.
_HOLDER = (rf"(?<=\A{_GAP}{{0,99}}|\n[^\p{{L}}\p{{N}}\n]{{0,99}}\n{_GAP}{{0,99}}|licen[cs]e(?: \(\w{{1,20}}\))?{_GAP}{{0,9}})"
           rf"(?:copyright|©)(?:\s*{_SIGN})*(?:\s+by)?\s+"
           r"(?!(?:holders?|owners?|notices?|licen[cs]es?|laws?|and|or|in|is|to|of|as)\b)\p{L}")
_TERMS = r"\b(?:permission (?:is|to)|redistributions?\b|everyone is permitted|(?:licen[cs]ed|released) under|this (?:work|software|program|file|licen[cs]e)\b)"
#: What follows in a notice: the holder, up to the end of the line or the first words of the terms.
_REST = rf"[^\n]{{0,200}}?(?=\n|\z|{_TERMS})(?:\s*all rights reserved\b)?"
#: Notices among the first words of a text, and those that are a paragraph of their own further on.
HEAD_NOTICES = rf"\A((?:{_GAP}*+[\p{{L}}\p{{N}}]++){{0,30}}?)(?:{_GAP}*?(?:{_YEAR}|{_HOLDER}){_REST})+"
OWN_NOTICES = rf"(?s)\n[^\p{{L}}\p{{N}}\n]*\n[^\p{{L}}\p{{N}}\n]*?{_YEAR}.{{0,200}}?(?=\n[^\p{{L}}\p{{N}}\n]*(?:\n|\z)|\z|{_TERMS})"


def canonical(text: Column) -> Column:
    """The words of a text in their kept spelling, with single spaces, without copyright notices.

    A notice is the sign or the word with a year or a holder, before the terms begin or in a
    paragraph of its own.  Terms that speak of copyright stay, wherever their lines break."""
    plain = F.regexp_replace(F.lower(text), HEAD_NOTICES, "$1 ")
    plain = F.regexp_replace(plain, OWN_NOTICES, "\n")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    for other, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    return F.trim(plain)


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for texts without words, which match nothing."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def match_licenses(spark: SparkSession, files: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``files`` without its text, with ``license_digest`` and ``license_id``.

    ``known`` has ``license_id`` and ``license_text``; of known licences with equal canonical forms
    the smallest id is given.  ``license_id`` is null for a file that isn't a known licence as a whole.
    Columns of ``files`` with one of the two new names are replaced.
    """
    digests = known.select(canonical_digest(F.col("license_text")).alias("_known"), "license_id").where("_known is not null")
    digests = saved(spark, digests.groupBy("_known").agg(F.min("license_id").alias("license_id")), "known-licenses")
    files = files.drop("license_digest", "license_id").withColumn("license_digest", canonical_digest(F.col(text))).drop(text)
    return files.join(side(digests, 500_000), F.col("license_digest") == F.col("_known"), "left").drop("_known")
