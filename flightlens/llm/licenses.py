"""License detection by exact phrase matching and a containment join of text blocks with templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. The join follows PPJoin (Xiao et al., 2008): words are sorted by ascending corpus frequency,
blocks and templates are joined only on their rare prefix tokens, and length and positional filters
prune candidate pairs before the overlap is computed. The filters produce no false negatives.
Everything runs as Spark SQL expressions, and texts are read once and never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.scratch import intermediates, materialize

# Excludes ASCII controls, punctuation and uppercase letters; text is lowercased before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases mapped to license labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard license notices mapped to license labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan the full ``text`` of each document for licenses, returning one row per input row.

    ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are their minimum
    and maximum start offsets (0-based, in words; null if there are none), and ``base_labels`` holds
    their labels. ``labels`` also includes the labels of matched templates. ``score`` is the highest
    containment: 1 for a phrase match and 0 if nothing matches.

    Blocks are twice as long as the longest template and overlap by 50%, so a notice always fits in
    one block regardless of line wrapping. Null text is treated as empty. Duplicate rows and null
    ids are scanned normally; columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenized_templates = [
        (_split(template), label) for template, label in templates.items()
    ]
    if (
        not 0 < threshold <= 1
        or not tokenized_templates
        or not all(words for words, _ in tokenized_templates)
    ):
        raise ValueError("Give a threshold in (0, 1] and templates that have words")
    vocabulary = sorted({word for words, _ in tokenized_templates for word in words})
    stride = max(len(words) for words, _ in tokenized_templates)
    min_overlap = min(
        _required_overlap(words, threshold) for words, _ in tokenized_templates
    )

    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    tokenized_df = documents.select(
        "doc_id", F.xxhash64(text).alias("digest"), words.alias("words")
    )
    with intermediates(documents.sparkSession) as store:
        scanned_df = store(
            tokenized_df.select(
                F.struct("doc_id", "digest").alias("row"),
                F.size("words").cast("bigint").alias("n_words"),
                _find_phrase_positions(F.col("words"), phrases).alias("places"),
                _build_candidate_blocks(
                    F.col("words"), vocabulary, stride, min_overlap
                ).alias("blocks"),
            )
        )
        blocks_df = scanned_df.select("row", F.explode("blocks").alias("tokens"))
        matches_df = _containment_join(
            blocks_df,
            tokenized_templates,
            _sort_by_block_frequency(blocks_df, vocabulary),
            threshold,
        )
        match_summary_df = matches_df.groupBy("row").agg(
            F.collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
        return materialize(
            _build_report(scanned_df.join(match_summary_df, "row", "left"))
        )


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _required_overlap(words: Sequence[str], threshold: float) -> int:
    return max(1, math.ceil(threshold * len(set(words)) - 1e-9))


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the offset and label of each phrase match, skipping texts missing any of its words."""

    def find_matches(phrase: list[str], label: str) -> Column:
        has_all_words = F.lit(True)
        for word in phrase:
            has_all_words &= F.array_contains(words, word)
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase),
        )
        positions = F.when(has_all_words, starts).otherwise(F.array())
        return F.transform(
            positions,
            lambda pos: F.struct(pos.alias("at"), F.lit(label).alias("label")),
        )

    empty_matches = F.array().cast("array<struct<at: int, label: string>>")
    return F.concat(
        empty_matches,
        *(find_matches(_split(phrase), label) for phrase, label in phrases.items()),
    )


def _build_candidate_blocks(
    words: Column, vocabulary: list[str], stride: int, min_overlap: int
) -> Column:
    """Return the distinct template words of each block that has at least ``min_overlap`` of them."""

    def get_block_tokens(start: Column) -> Column:
        block = F.slice(words, start, 2 * stride)
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - stride, F.lit(1)), F.lit(stride)
    )
    return F.filter(
        F.transform(starts, get_block_tokens),
        lambda block: F.size(block) >= min_overlap,
    )


def _sort_by_block_frequency(blocks_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency. Collects one row per word to the driver."""
    counts_df = (
        blocks_df.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _containment_join(
    blocks_df: DataFrame,
    tokenized_templates: list[tuple[list[str], str]],
    token_order: list[str],
    threshold: float,
) -> DataFrame:
    """Return ``row``, ``label`` and ``containment`` for each match, once per shared prefix token."""
    rank = {token: i for i, token in enumerate(token_order)}
    entries = []
    for words, label in tokenized_templates:
        template = sorted(set(words), key=rank.get)
        required_overlap = _required_overlap(words, threshold)
        for position, token in enumerate(
            template[: len(template) - required_overlap + 1]
        ):
            entries.append(
                (token, len(template) - position, required_overlap, template, label)
            )
    prefix_index = F.inline(
        F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
    )
    index_cols = ("token", "left_in_template", "needed", "template", "label")
    prefixes_df = blocks_df.sparkSession.range(1, numPartitions=1).select(
        prefix_index.alias(*index_cols)
    )

    num_tokens = F.size("tokens")
    min_overlap = min(entry[2] for entry in entries)
    probes_df = (
        blocks_df.filter(
            F.arrays_overlap("tokens", F.lit(sorted({entry[0] for entry in entries})))
        )
        .select("row", F.array_intersect(F.lit(token_order), "tokens").alias("tokens"))
        .select("*", F.posexplode(F.slice("tokens", 1, num_tokens - min_overlap + 1)))
        .withColumnRenamed("col", "token")
    )
    length_filter = num_tokens >= F.col("needed")
    positional_filter = F.least(
        num_tokens - F.col("pos"), F.col("left_in_template")
    ) >= F.col("needed")
    overlap = F.size(F.array_intersect("template", "tokens"))
    return (
        probes_df.join(F.broadcast(prefixes_df), "token")
        .filter(length_filter & positional_filter & (overlap >= F.col("needed")))
        .select("row", "label", (overlap / F.size("template")).alias("containment"))
    )


def _build_report(scanned_df: DataFrame) -> DataFrame:
    base_labels = F.sort_array(F.array_distinct("places.label"))
    return scanned_df.select(
        "row.doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.at").cast("bigint").alias("first_word"),
        F.array_max("places.at").cast("bigint").alias("last_word"),
        base_labels.alias("base_labels"),
        F.sort_array(
            F.array_union(base_labels, F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.coalesce(F.when(F.size("places") > 0, 1.0), "containment", F.lit(0.0)).alias(
            "score"
        ),
    )
