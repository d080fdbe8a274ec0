"""Detect each file's licence from its own notice or the nearest licence file up the directory tree.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors of
unigrams and bigrams. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.functions.documents import bind_once
from wardwatch.llm.corpus import hide_partitioning, checkpoint_df, sanitize_text
from wardwatch.llm.license_texts import PROPRIETARY, TEMPLATES

# Reported for a licence file that matches no template.
UNKNOWN_LICENSE = "NOASSERTION"

# Matches LICENSE, LICENSE.md, LICENSE-MIT and COPYING.LESSER, but not license.py.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

# Substrings that mark a sentence as legal text.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "permission",
    "redistribut",
    "warrant",
    "conditions",
    "software",
)

# Maximum distance, in sentences or lines, between consecutive keyword matches in the same notice.
_MAX_SENTENCE_DISTANCE = 3

_TEMPLATE_TEXTS_TYPE = (
    "array<struct<template: struct<license: string, number: int>, text: string>>"
)


def _contains_keyword(text: Column, cues: Sequence[str]) -> Column:
    return bind_once(
        F.lower(text),
        lambda lower_text: F.exists(F.lit(list(cues)), lower_text.contains),
    )


def _extract_notices(text: Column, cues: Sequence[str]) -> Column:
    """Return candidate notices: sentences containing a keyword, plus spans of nearby matches."""

    def build_candidates(sentences: Column, match_indices: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def is_boundary(sentence_idx: Column, i: Column) -> Column:
                distance = F.abs(F.get(match_indices, i + direction) - sentence_idx)
                return distance.isNull() | (distance > _MAX_SENTENCE_DISTANCE)

            return F.filter(match_indices, is_boundary)

        def get_span_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(sentences, start + 1, end - start + 1), " ")

        matched_sentences = F.transform(match_indices, lambda i: F.get(sentences, i))
        return F.array_union(
            matched_sentences,
            F.zip_with(find_boundaries(-1), find_boundaries(1), get_span_text),
        )

    def extract_from_sentences(sentences: Column) -> Column:
        indices = F.transform(
            sentences, lambda sentence, i: F.when(_contains_keyword(sentence, cues), i)
        )
        return bind_once(
            F.array_compact(indices),
            lambda match_indices: build_candidates(sentences, match_indices),
        )

    segments = F.split(text, r"\n|(?<=\w\w\.)\s+(?=\p{Lu})")
    return bind_once(
        F.filter(segments, lambda segment: segment.rlike(r"\p{L}")),
        extract_from_sentences,
    )


def _compute_term_frequencies(texts: DataFrame, key_col: str) -> DataFrame:
    """Return the sublinear `tf` of the unigrams and bigrams in `text`, by `key_col` and `term`."""

    def build_terms(words: Column) -> Column:
        def build_bigram(word: Column, i: Column) -> Column:
            return F.concat(word, F.lit(" "), F.get(words, i + 1))

        return F.concat(words, F.array_compact(F.transform(words, build_bigram)))

    normalized_text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalized_text, F.lit(r"\p{L}++|\d++(?:\.\d++)*+"), 0)
    return (
        texts.select(key_col, F.explode(bind_once(words, build_terms)).alias("term"))
        .groupBy(key_col, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of `term`, `idf` and `postings` of L2-normalised template weights."""
    template_records = [
        {"template": {"license": license_id, "number": i}, "text": text}
        for license_id, variants in templates.items()
        for i, text in enumerate([f"SPDX-License-Identifier: {license_id}", *variants])
    ]
    texts = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(template_records)), _TEMPLATE_TEXTS_TYPE))
    )
    term_frequencies = _compute_term_frequencies(texts, "template")
    idf = 1 + F.log(
        (1 + len(template_records))
        / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    weight = F.col("tf") * F.col("idf")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    return (
        term_frequencies.withColumn("idf", idf)
        .withColumn("unit_weight", unit_weight)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "unit_weight")).alias("postings"))
    )


def _match_notices(
    notices: DataFrame, template_index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template match for each distinct notice, if it meets `min_similarity`.

    Out-of-vocabulary terms, such as the copyright holder's name, get the minimum IDF. `evidence` is
    the scalar projection of the notice vector onto the template, so it favours fuller notices.
    """
    weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("notice_id")))
    match = F.struct(
        F.round(F.col("evidence") / F.col("norm"), 9).alias("similarity"),
        F.round("evidence", 9).alias("evidence"),
        "template.license",
    )
    # The index is safe to broadcast: its size depends on the templates, not on the input data.
    return (
        _compute_term_frequencies(notices.dropDuplicates(["notice_id"]), "notice_id")
        .join(F.broadcast(template_index), "term", "left")
        .select("notice_id", "postings", weight.alias("weight"), norm.alias("norm"))
        .select("notice_id", "weight", "norm", F.inline("postings"))
        .groupBy("notice_id", "norm", "template")
        .agg(F.sum(F.col("weight") * F.col("unit_weight")).alias("evidence"))
        .groupBy("notice_id")
        .agg(F.max(match).alias("match"))
        .select("notice_id", "match.*")
        .filter(F.col("similarity") >= min_similarity)
    )


def _detect_file_licenses(
    files: DataFrame,
    template_index: DataFrame,
    cues: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Return the highest-evidence match (`own`) per `file`. Any licence outranks `PROPRIETARY`."""
    text = F.col("text")
    license_file_passages = F.when(
        F.col("is_license_file"), F.array_append(F.split(text, r"\n\s*\n"), text)
    )
    passages = F.array_union(
        _extract_notices(text, cues), F.coalesce(license_file_passages, F.array())
    )
    notices = checkpoint_df(
        files.filter(F.col("is_license_file") | _contains_keyword(text, cues))
        .select("file", F.explode(passages).alias("text"))
        .withColumn("notice_id", F.xxhash64("text"))
    )
    grants_license = (F.col("license") != PROPRIETARY).alias("granted")
    matches = _match_notices(notices.drop("file"), template_index, min_similarity)
    return (
        notices.drop("text")
        .join(hide_partitioning(matches), "notice_id")
        .groupBy("file", "license")
        .agg(
            F.max("evidence").alias("evidence"), F.max("similarity").alias("similarity")
        )
        .groupBy("file")
        .agg(
            F.max(F.struct(grants_license, "evidence", "similarity", "license")).alias(
                "own"
            )
        )
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the licence file for each `folder`, falling back to its nearest ancestor with one."""
    license_match = F.struct(
        "own.granted",
        "own.evidence",
        F.coalesce("own.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        "own.similarity",
        "path",
    )
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max(license_match).alias("inherited"))
    )
    ancestors = F.transform("folder", lambda _, depth: F.slice("folder", 1, depth + 1))
    return (
        files.select("folder")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
        .join(folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.size("ancestor")).alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.65,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licence for each row of `files` (`doc_id`, `repository`, `path`, `text`).

    The result has the first three columns plus `license` (a key of `templates`), the template
    `similarity`, `origin` and `license_path` (the file declaring the licence). `origin` is
    `notice`, `license_file` (for a licence file itself) or `inherited`. All four are null if no
    licence applies. A notice is a sentence or span anywhere in a file that contains a keyword from
    `cues`; it takes precedence over inheritance. A licence file that matches no template yields
    `NOASSERTION` and still overrides those in ancestor folders. If a file or folder has several
    licences, the one with the highest evidence score is reported, and ties go to the name that
    sorts last.

    A file with null or empty text can only inherit a licence, and one with a null path cannot
    inherit. A null repository is treated as a separate repository. Null IDs and duplicate rows are
    preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    folder_parts = F.slice(
        path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
    )
    keyed_files = files.select(
        "doc_id",
        "repository",
        "path",
        sanitize_text().alias("text"),
        F.struct(
            "doc_id", F.xxhash64("repository", "path", "text").alias("content")
        ).alias("file"),
        F.concat(F.array(F.col("repository").cast("string")), folder_parts).alias(
            "folder"
        ),
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
    )
    template_index = _build_template_index(files.sparkSession, templates)
    file_matches = _detect_file_licenses(
        keyed_files, template_index, cues, min_similarity
    )
    scanned_files = checkpoint_df(
        keyed_files.drop("text").join(file_matches, "file", "left")
    )

    def build_result(origin: str, match_col: str, path_col: str) -> Column:
        return F.struct(
            F.coalesce(f"{match_col}.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
            f"{match_col}.similarity",
            F.lit(origin).alias("origin"),
            F.col(path_col).alias("license_path"),
        )

    resolved_license = (
        F.when(F.col("is_license_file"), build_result("license_file", "own", "path"))
        .when(F.col("own").isNotNull(), build_result("notice", "own", "path"))
        .when(
            F.col("inherited").isNotNull(),
            build_result("inherited", "inherited", "inherited.path"),
        )
    )
    return (
        scanned_files.join(
            checkpoint_df(_resolve_inherited_licenses(scanned_files)), "folder", "left"
        )
        .withColumn("verdict", resolved_license)
        .select("doc_id", "repository", "path", "verdict.*")
    )
