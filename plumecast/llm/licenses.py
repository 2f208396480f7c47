"""Detect licenses by hashing normalized text, using only Spark SQL functions.

Copies of a license differ in legally insignificant ways: case, punctuation, line breaks, comment markers, list numbers,
copyright lines and spelling. Normalization removes these differences, so a hash join against the digests of known
licenses finds every equivalent copy. Any other change in wording prevents a match, so matches need no manual review.

The full text is looked up, along with each complete paragraph and line to detect notices in longer documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm.corpus import with_document_key, stored, sanitized_text
from plumecast.llm.license_texts import LICENSE_CATEGORIES, iter_license_templates
from plumecast.operators.skew import join_lookup
from plumecast.sources.tables import create_local_df

# Line prefixes to strip, along with any leading punctuation: a copyright statement (up to "all rights reserved" or the
# end of the line) or a list number.
COPYRIGHT_STATEMENT = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*?(?=all rights reserved|$)"
LIST_NUMBER = r"(?:\d{1,2}|[a-h])[.)]\h"
LINE_PREFIX_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{COPYRIGHT_STATEMENT}|{LIST_NUMBER})"
)
PUNCTUATION = r"[^a-z \n\p{L}\p{N}]+"

# Variant -> canonical spelling, for words that are equivalent in license text.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "merchantibility": "merchantability",
    "noderivs": "noderivatives",
    "owner": "holder",
    "https": "http",
}
# Articles and version prefixes ("version", "v"), which are ignored when matching.
OPTIONAL_WORDS = (
    r"(?<![^ \n])(?:(?:the|an?|version|v)(?![^ \n])|v(?=\d))|(?<=gpl)v(?=\d)"
)
ALL_RIGHTS_RESERVED = "allrightsreserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license_id``, ``terms`` and ``text``. Add custom licenses with a union."""
    columns = ("license_id", "terms", "text")
    records = [dict(zip(columns, template)) for template in iter_license_templates()]
    return create_local_df(
        spark, records, "license_id STRING, terms STRING, text STRING"
    )


def scan_licenses(docs_df: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id``, normalized text ``digest`` and sorted matching ``licenses``.

    ``is_license`` is true when the full text matches a license. ``terms`` is the most restrictive matched category,
    or ``unknown``. "All rights reserved" counts only when no other license matches, since it is boilerplate in
    copyright statements. Documents and templates with no alphanumeric characters never match. If several licenses
    share the same text, all are listed.
    """
    templates_df = licenses_df.select(
        "license_id", "terms", canonical_lines(sanitized_text()).alias("lines")
    )
    lookup_df = templates_df.select(
        _digest(F.col("lines")).alias("part"), "license_id", "terms"
    ).dropna(subset="part")

    parts = F.array_union(F.split("lines", "\n"), F.split("lines", "\n\n+"))
    digests = F.transform(F.array_prepend(parts, F.col("lines")), _digest)
    part_digests_df = (
        with_document_key(docs_df)
        .select("doc", canonical_lines(F.col("text")).alias("lines"))
        .select("doc", F.posexplode(digests).alias("part_no", "part"))
    )
    restrictiveness = F.array_position(F.lit(list(LICENSE_CATEGORIES)), F.col("terms"))
    license_match = F.when(
        F.col("license_id").isNotNull(),
        F.struct(restrictiveness, "terms", "license_id"),
    )
    granted_licenses = F.filter(
        "found", lambda match: ~match.terms.eqNullSafe("reserved")
    )
    return (
        join_lookup(part_digests_df, stored(lookup_df.distinct()), ["part"], "left")
        .groupBy("doc")
        .agg(
            F.expr("max(part) FILTER (WHERE part_no = 0) AS digest"),
            F.expr("any(part_no = 0 AND license_id IS NOT NULL) AS is_license"),
            F.collect_set(license_match).alias("found"),
        )
        .withColumn(
            "found",
            F.when(F.size(granted_licenses) > 0, granted_licenses).otherwise(
                F.col("found")
            ),
        )
        .select(
            "doc.doc_id",
            "digest",
            F.sort_array(F.array_distinct("found.license_id")).alias("licenses"),
            "is_license",
            F.coalesce(F.array_max("found").terms, F.lit("unknown")).alias("terms"),
        )
    )


def canonical_lines(text: Column) -> Column:
    """Normalize text to its significant letters and digits, in lowercase and canonical spelling, keeping newlines."""
    text = F.regexp_replace(F.lower(text), LINE_PREFIX_PATTERN, "")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit(" and ")), PUNCTUATION, " "
    )
    text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return F.replace(F.regexp_replace(text, OPTIONAL_WORDS, ""), F.lit(" "))


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of the concatenated normalized lines, or null if they are all empty.

    Within a longer text, "all rights reserved" is treated as part of the copyright statement and removed.
    """
    joined = F.replace(lines, F.lit("\n"))
    joined = F.when(joined == ALL_RIGHTS_RESERVED, joined).otherwise(
        F.replace(joined, F.lit(ALL_RIGHTS_RESERVED))
    )
    return F.when(F.btrim(lines, F.lit("\n")) != "", F.sha2(joined, 256))
