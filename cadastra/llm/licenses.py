"""License scan with a positional index of rare words.

Every template is a known notice, cut into words.  Of each template the words
that the fewest documents hold go into the index, with their position in the
template.  A file is read once: each indexed word found at some place suggests
that the template starts a fixed number of words earlier, and places that
enough of these words agree on are candidates.  A short phrase must then stand
there word for word; a long notice must hold its key phrases and a large part
of its indexed words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A word is a run of these after A-Z is lower-cased: digits, a-z and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

#: Phrases that count word for word, with their label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of well-known notices: label, notice, phrases that must stand in it.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", ["permission is hereby granted free of charge", "without restriction"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     ["permission to use copy modify", "with or without fee"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", ["redistribution and use in source and binary forms", "conditions are met"]),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
     ["apache license version 2", "in compliance with the license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation", ["gnu general public license", "free software foundation"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license v 2 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["released into the public domain"]),
]

#: Indexed words a template has at most, and the part of them that must agree on a place.
INDEXED = 6
AGREEING = 0.6

#: Words that a notice may have more than its template.
DRIFT = 4


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key_phrases: tuple[tuple[str, ...], ...]
    exact: bool


TEMPLATES = ([Template(label, tuple(words_of(phrase)), (), True) for phrase, label in PHRASES.items()]
             + [Template(label, tuple(words_of(notice)), tuple(tuple(words_of(p)) for p in keys), False) for label, notice, keys in NOTICES])


def word_spread(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How many documents hold each of a fixed list of words (one count per word reaches the driver)."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(words_of(text.as_py() or "")))
        yield pa.RecordBatch.from_pylist([{"word": w, "n": n} for w, n in found.items()],
                                         schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counted = docs.select("text").mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counted.collect()}


def rare_word_index(templates: list[Template], spread: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Indexed word to (template number, position) pairs: the rarest words of each template, one for an exact phrase."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        first = {word: at for at, word in reversed(list(enumerate(template.words)))}
        rarest = sorted(first, key=lambda w: (spread.get(w, 0), first[w]))[:1 if template.exact else INDEXED]
        for word in rarest:
            index.setdefault(word, []).append((number, first[word]))
    return index


def stands_at(words: list[str], start: int, phrase: tuple[str, ...]) -> bool:
    return start >= 0 and tuple(words[start:start + len(phrase)]) == phrase


def find_templates(words: list[str], templates: list[Template], index: dict[str, list[tuple[int, int]]]) -> list[tuple[int, int, float]]:
    """(template number, first word, part of its indexed words found there) for every verified place."""
    votes: Counter = Counter()
    for at, word in enumerate(words):
        if word in index:
            votes.update((number, at - position) for number, position in index[word])
    sizes = Counter(number for posts in index.values() for number, _ in posts) if votes else {}
    found = []
    for (number, start), agreed in list(votes.items()):
        template = templates[number]
        if not template.exact:
            agreed = sum(votes[number, start + shift] for shift in range(DRIFT + 1))
        share = min(1.0, agreed / sizes[number])
        if template.exact:
            if stands_at(words, start, template.words):
                found.append((number, start, 1.0))
        elif share >= AGREEING:
            area = words[max(0, start):start + len(template.words) + DRIFT]
            if all(any(stands_at(area, i, key) for i in range(len(area))) for key in template.key_phrases):
                found.append((number, max(0, start), share))
    return found


SCAN_SCHEMA = ("doc_id BIGINT, n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, base_labels STRING, labels STRING, "
               "score DOUBLE")
_SCANNED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """License phrases and notices in every whole text, one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe
    the exact phrases; ``labels`` adds those of the longer notices, and
    ``score`` is the best match (1 for an exact phrase, 0 without any).  A
    null or empty text has no words and no labels (an empty string).  Only
    doc_id and text are read; other columns may have any name.
    """
    spread = word_spread(docs, sorted({w for t in templates for w in t.words}))
    index = rare_word_index(templates, spread)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py() or "")
                found = find_templates(words, templates, index)
                base = [start for number, start, _ in found if templates[number].exact]
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(base),
                    "first_word": min(base, default=None), "last_word": max(base, default=None),
                    "base_labels": ",".join(sorted({templates[n].label for n, _, _ in found if templates[n].exact})),
                    "labels": ",".join(sorted({templates[n].label for n, _, _ in found})),
                    "score": max((share for _, _, share in found), default=0.0)})
            yield pa.RecordBatch.from_pylist(rows, schema=_SCANNED)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, SCAN_SCHEMA)


def license_report(spark: SparkSession, area: str) -> DataFrame:
    """License phrases, notices and labels of all documents."""
    return scan_licenses(read_documents(spark, area))
