"""License detection with an exact set-similarity join, using only DataFrame operations.

Each text is split into blocks. A block matches a license if it contains enough of the distinct words
in one of that license's templates. Words are sorted by ascending block frequency across the corpus.
Any block that meets the threshold must then share a prefix word with the template, so the prefix,
length and positional filters prune nearly all pairs with no false negatives.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from chatmood.llm.columns import ascii_lower, literal_table
from chatmood.operators.joins import with_join_hint
from chatmood.scratch import materialize

CONTAINMENT_PERCENT = 90

# Phrases that identify a license when their words appear consecutively, mapped to license labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, sentence) pairs taken from the standard license notices.
LICENSE_TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC."),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA."),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation.",
    ),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Split on blank lines and after sentence-ending lines, so that line-wrapped sentences stay in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold_percent: int = CONTAINMENT_PERCENT,
    block_end_pattern: str = BLOCK_END_PATTERN,
) -> DataFrame:
    """Detect the licenses in each input row.

    ``n_base`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are the word offsets of
    the first and last occurrence, and ``base_labels`` holds their labels. ``matches`` lists each ``block``
    containing at least ``threshold_percent`` of a template's words, and ``labels`` combines phrase and
    template labels. ``score`` is 1 if a phrase occurs, otherwise the highest containment, or 0 with no match.

    Null text is treated as empty, and long texts are not truncated. Rows are scored independently, even
    with null or duplicate IDs. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("The containment threshold is a percentage from 1 to 100.")
    template_sets = _build_template_sets(
        docs.sparkSession, templates, threshold_percent
    )
    vocabulary = _collect_vocabulary(
        template_sets.select(explode("words").alias("word"))
    )
    features = materialize(
        _extract_text_features(docs, vocabulary, phrases, block_end_pattern)
    )
    blocks = features.select("row", posexplode("blocks").alias("block", "words"))

    matches = _containment_join(blocks, template_sets).groupBy("row")
    matches = matches.agg(
        sort_array(collect_list(struct("block", "label", "containment"))).alias(
            "matches"
        )
    )
    docs_with_matches = (
        features.drop("blocks")
        .join(matches, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
    )
    return docs_with_matches.select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", "matches.label")).alias("labels"),
        when(size("places") > 0, 1.0)
        .otherwise(zeroifnull(array_max("matches.containment")))
        .alias("score"),
        "matches",
    )


def _extract_words(lowercase_text: Column) -> Column:
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _collect_vocabulary(template_words: DataFrame) -> list[str]:
    """Collect the distinct template words. Templates originate on the driver, so they fit in its memory."""
    return sorted({row.word for row in template_words.select("word").collect()})


def _build_template_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold_percent: int
) -> DataFrame:
    """Return ``template, label, words`` and ``needs``, the minimum word overlap for a block to match."""
    rows = (
        (template_id, label, text)
        for template_id, (label, text) in enumerate(templates)
    )
    templates_df = literal_table(spark, "template int, label string, text string", rows)
    word_sets = templates_df.select(
        "template",
        "label",
        array_distinct(_extract_words(ascii_lower("text"))).alias("words"),
    )
    return word_sets.where("size(words) > 0").withColumn(
        "needs", expr(f"int((size(words) * {threshold_percent} + 99) div 100)")
    )


def _extract_text_features(
    docs: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    block_end_pattern: str,
) -> DataFrame:
    """Reduce each text to its word count, phrase positions and the template words in each block."""
    blocks = transform(
        split(ascii_lower(coalesce("text", lit(""))), block_end_pattern), _extract_words
    )
    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    empty_positions = array().cast("array<struct<word: bigint, label: string>>")

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        concat(
            empty_positions,
            *(
                _phrase_positions(phrase.split(), label)
                for phrase, label in phrases.items()
            ),
        ).alias("places"),
        transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _phrase_positions(phrase: list[str], label: str) -> Column:
    def is_phrase_start(start: Column) -> Column:
        return reduce(
            and_,
            (
                get("words", start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        )

    starts = when(
        array_contains("words", phrase[-1]),
        F.filter(sequence(lit(0), size("words")), is_phrase_start),
    )
    return transform(
        coalesce(starts, array()),
        lambda start: struct(
            start.cast("bigint").alias("word"), lit(label).alias("label")
        ),
    )


def _containment_join(blocks: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return ``row, block, label, containment`` for each block-template pair that meets the threshold."""
    word_counts = (
        blocks.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("frequency"))
    )
    frequencies = with_join_hint(materialize(word_counts))

    templates = _sort_words_by_frequency(template_sets, frequencies).withColumnRenamed(
        "words", "wanted"
    )
    template_prefix = F.slice("wanted", 1, size("wanted") - col("needs") + 1)
    prefix_index = materialize(
        templates.select(
            "*", posexplode(template_prefix).alias("wanted_position", "word")
        )
    )
    prefix_words = _collect_vocabulary(prefix_index)
    min_overlap = prefix_index.agg(F.min("needs")).first()[0] or 1

    # Filter before sorting: only blocks containing a word from some template's prefix can match.
    candidate_blocks = blocks.where(
        (size("words") >= min_overlap) & exists("words", lambda w: w.isin(prefix_words))
    )
    block_prefix = F.slice("words", 1, size("words") - min_overlap + 1)
    probes = _sort_words_by_frequency(candidate_blocks, frequencies).select(
        "*", posexplode(block_prefix).alias("position", "word")
    )
    length_filter = size("words") >= col("needs")
    max_overlap = least(
        size("words") - col("position"), size("wanted") - col("wanted_position")
    )
    candidate_pairs = probes.join(with_join_hint(prefix_index), "word").where(
        length_filter & (max_overlap >= col("needs"))
    )

    # A pair can join on several words; deduplicate by keeping only the row for its first common word.
    common_words = array_intersect("words", "wanted")
    verified_pairs = candidate_pairs.where(
        (size(common_words) >= col("needs")) & (common_words[0] == col("word"))
    )
    return verified_pairs.select(
        "row",
        "block",
        "label",
        (size(common_words) / size("wanted")).alias("containment"),
    )


def _sort_words_by_frequency(word_sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Sort each ``words`` array by ascending corpus frequency. Array size is bounded by the template vocabulary."""
    key_columns = [name for name in word_sets.columns if name != "words"]
    words = word_sets.select(*key_columns, explode("words").alias("word")).join(
        frequencies, "word", "left"
    )
    sorted_words = sort_array(collect_list(struct(zeroifnull("frequency"), "word")))
    return words.groupBy(*key_columns).agg(sorted_words["word"].alias("words"))
